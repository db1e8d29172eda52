"""Tests that query results remain readable after executor loss."""

from __future__ import annotations

import pytest

from reviewsurge.queries import bombing, clusters, games
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark):
    """Simulate executor loss by dropping all cached blocks and unregistering shuffle outputs."""
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query", [games.game_kpis, bombing.bombing_review_profile, clusters.project_2d]
)
def test_results_with_truncated_lineage_survive_executor_loss(
    spark, sample_tables, query
):
    result_df = query(spark, sample_tables)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
