"""Tests for connected components and aggregates over skewed groups."""

from __future__ import annotations

import random
from itertools import pairwise

from pyspark.sql import functions as F

from reviewsurge.llm.components import connected_components
from reviewsurge.llm.groups import with_group_aggregates
from tests.comparison import values
from tests.llm.made_up import smallest_reachable


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(-50, 50), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
        (900, 901),
    ] * 2
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    )
    assert values(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_skewed_group_is_distributed_across_all_partitions(spark, many_partitions):
    df = spark.range(30_000).withColumn("key", F.greatest("id", F.lit(9_999)))
    result = with_group_aggregates(df, ["key"], salt_by="id", size=F.count("*"))
    partitions = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert max(partition[1] for partition in partitions) < 6_000
    assert {partition[2] for partition in partitions} == {10_000}
