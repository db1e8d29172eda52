"""Test that estimates stay within their error bounds, even when input exceeds sketch capacity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewsurge.operators import sketches
from reviewsurge.queries import profile
from reviewsurge.queries.shared_sql import CREATED_MONTH
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql, values


def assert_near_the_median(estimate, observations):
    sorted_values = np.sort(observations[~np.isnan(observations)])
    if len(sorted_values) == 0:
        assert estimate is None
    else:
        min_rank = max(math.floor(0.49 * len(sorted_values)), 1)
        max_rank = min(math.ceil(0.51 * len(sorted_values) + 1), len(sorted_values))
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_frequent_terms(actual_df, counts):
    total = counts.total()
    estimates = dict(values(actual_df, "term", "n_occurrences"))
    assert set(values(actual_df, "total_occurrences")) == {total}
    assert {
        term for term in counts if counts[term] >= 0.001 * total
    } <= estimates.keys()
    assert all(counts[term] >= 0.0008 * total for term in estimates)
    assert all(
        abs(counts[term] - estimates[term]) <= 0.0001 * total for term in estimates
    )


def test_game_medians(spark, corpus):
    games = corpus.sql("""
        SELECT game, length(review)::DOUBLE AS chars, author_playtime_at_review::DOUBLE AS played
        FROM raw_reviews
    """).groupby("game")
    actual = profile.approx_game_medians(spark, corpus.folder).collect()

    assert {row.game: row.n_reviews for row in actual} == games.size().to_dict()
    for row in actual:
        assert_near_the_median(
            row.median_length, games.get_group(row.game).chars.to_numpy()
        )
        assert_near_the_median(
            row.median_minutes, games.get_group(row.game).played.to_numpy()
        )


def test_game_medians_on_large_group(spark):
    reviews_df = spark.range(0, 300_000, 1, 16).select(
        F.lit("Huge").alias("game"),
        (F.col("id") ** 2).alias("review_length"),
        F.lit(None).cast("bigint").alias("author_playtime_at_review"),
    )
    actual = sketches.game_medians(reviews_df).first()
    assert_near_the_median(actual.median_length, np.arange(300_000.0) ** 2)
    assert actual.median_minutes is None


def test_small_distinct_counts_are_exact(spark, corpus):
    exact_sql = f"""
        SELECT {CREATED_MONTH} AS month, count(*) AS n_rows, count(DISTINCT game) AS n_games,
               count(DISTINCT recommendationid) AS n_ids,
               count(DISTINCT author_steamid) AS n_authors
        FROM raw_reviews GROUP BY month
    """
    actual_df = profile.approx_monthly_distincts(spark, corpus.folder)
    assert_same_rows(actual_df, run_sql(corpus.folder, exact_sql))


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    reviews_df = spark.range(300_000).select(
        F.timestamp_seconds(F.lit(0)).alias("created_at"),
        (F.col("id") % 50_000).cast("string").alias("game"),
        F.col("id").alias("recommendationid"),
        F.lit(None).cast("bigint").alias("author_steamid"),
    )
    dup_df = reviews_df.union(
        reviews_df.filter("recommendationid < 100000")
    ).repartition(3)
    counts, dup_counts = (
        sketches.monthly_distincts(df).first()[2:] for df in (reviews_df, dup_df)
    )

    assert counts == pytest.approx((50_000, 300_000, 0), rel=0.03)
    assert dup_counts == counts


def test_frequent_terms(spark, corpus):
    english = corpus.sql(
        "FROM raw_reviews WHERE language = 'english' AND review IS NOT NULL"
    )
    terms = brute_force.terms(" ".join(english.review))
    counts = Counter(term for term in terms if term not in corpus.stop_words)
    assert_frequent_terms(profile.approx_frequent_terms(spark, corpus.folder), counts)


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    words = [f"w{rank}" for rank in np.random.default_rng(0).zipf(1.05, 600_000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    reviews_df = spark.createDataFrame(pa.table({"review": texts})).repartition(3)
    assert_frequent_terms(sketches.frequent_terms(reviews_df, []), Counter(words))


@pytest.mark.parametrize(
    "query",
    [
        profile.approx_game_medians,
        profile.approx_monthly_distincts,
        profile.approx_frequent_terms,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
