"""Test that the code paths for large or skewed tables match the naive implementations."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewsurge.operators import cleaning, joins, profiling, ranking, selection
from reviewsurge.sources.tables import create_key_table, collect_distinct_values
from tests.comparison import assert_same_rows, physical_plan, values
from tests.made_up import create_df, review

pytestmark = pytest.mark.usefixtures("many_partitions")

N_ROWS = 6_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows share one game and some have a null game."""
    row_id = F.col("id")
    game = F.when(row_id % 2 == 0, "hot").when(
        row_id % 7 > 0, (row_id % 50).cast("string")
    )
    amount = row_id * 37 % 101
    return spark.range(0, N_ROWS, 1, 5).select(
        "id", game.alias("game"), amount.alias("n")
    )


def max_partition_size(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


def test_row_numbers_are_consecutive_across_partitions(lopsided):
    sort_cols = [F.desc("n"), "id"]
    ranked_df = ranking.with_position(lopsided, sort_cols)
    position = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")

    assert_same_rows(ranked_df, lopsided.withColumn("position", position))
    assert max_partition_size(ranked_df) < N_ROWS / 4


def test_running_totals_split_hot_key_across_partitions(lopsided):
    actual_df = ranking.with_running_totals(lopsided, ["n"], ["game"], ["id"])
    window = Window.partitionBy("game")
    totals = {
        "running_n": F.sum("n").over(window.orderBy("id")),
        "total_n": F.sum("n").over(window),
    }

    assert_same_rows(actual_df, lopsided.withColumns(totals))
    assert max_partition_size(actual_df) < N_ROWS / 2


def test_medians_from_histograms_are_exact(lopsided):
    stats_df = profiling.centres(lopsided, {"n": "n"}, ["game"])
    medians_df = stats_df.select(
        "game", (F.col("n.middles").cast("double") / 2).alias("median")
    )
    assert_same_rows(
        medians_df, lopsided.groupBy("game").agg(F.median("n").alias("median"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_salted_join_instead_of_broadcast(lopsided, how):
    sizes_df = lopsided.groupBy("game").agg(F.count("*").alias("size"))
    lookup_df = sizes_df.filter("game != '1'")
    limits = {"max_broadcast_rows": 5, "rows_per_salt": 50}
    joined_df = joins.join_skewed(
        lopsided,
        lookup_df,
        ["game"],
        key_sizes=sizes_df,
        salt_by="id",
        how=how,
        **limits,
    )

    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "game", how))
    assert max_partition_size(joined_df) < N_ROWS / 3


@pytest.mark.parametrize("limit", [2, 3])
def test_keys_are_broadcast_only_up_to_the_limit(spark, lopsided, limit):
    keys_df = spark.createDataFrame([("hot",), ("hot",), (None,)], "game string")
    matched_df = joins.keep_matching(lopsided, keys_df, limit)

    assert ("BroadcastHashJoin LeftSemi" in physical_plan(matched_df)) == (limit == 3)
    assert_same_rows(matched_df, lopsided.filter("game = 'hot' OR game IS NULL"))
    assert_same_rows(
        joins.drop_matching(lopsided, keys_df, limit), lopsided.filter("game != 'hot'")
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_hot_key_is_salted_when_keys_exceed_broadcast_limit(spark, hot):
    game = F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(0, N_ROWS, 1, 40).select(game.alias("game"))
    matched_df = joins.keep_matching(df, df, max_broadcast_rows=5, rows_per_salt=50)

    assert_same_rows(matched_df, df)
    assert max_partition_size(matched_df) < N_ROWS / 4


@pytest.mark.parametrize("hot", [7, None])
def test_deduplicate_and_cluster_avoids_skew_on_hot_id_game_or_timestamp(spark, hot):
    # Replicate one synthetic review. Half of the rows also share the same ID.
    n_rows = 4 * cleaning.SMALL_BUCKET_ROWS
    review_id = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id"))
    df = spark.range(0, n_rows, 1, 5).join(F.broadcast(create_df(spark, [review()])))
    raw_df = df.withColumn("recommendationid", review_id).drop("id")
    with patch.object(
        cleaning, "distinct_reviews", wraps=cleaning.distinct_reviews
    ) as dedup_spy:
        clean_df = cleaning.deduplicate_and_cluster(raw_df)

    assert_same_rows(clean_df.drop("shelf"), cleaning.distinct_reviews(raw_df))
    assert max_partition_size(dedup_spy.call_args.args[0]) < n_rows / 8


@pytest.mark.parametrize("max_inline", [1, 10])
def test_filter_by_games_returns_same_rows_regardless_of_inline_limit(
    spark, lopsided, max_inline
):
    games_df = spark.createDataFrame(
        [("hot",), ("hot",), ("3",), (None,)], "game string"
    )
    filtered_df = selection.filter_by_games(lopsided, games_df, max_inline)
    assert_same_rows(filtered_df, lopsided.filter("game IN ('hot', '3')"))


def test_collect_distinct_values_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2"):
        collect_distinct_values(create_key_table(spark, "abc"), "game", limit=2)
