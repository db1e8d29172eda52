"""Single-pass approximate aggregations using mergeable sketches, where exact ones are costly."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.text import terms
from reviewsurge.functions.times import utc_month
from reviewsurge.schema import REVIEW_ID

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000

# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14

FREQUENT_TERM_SHARE = 0.001

# Number of intermediate groups that per-partition term sketches merge into before the final merge.
SKETCH_MERGE_GROUPS = 256


def game_medians(reviews: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Return the exact count and approximate median text length and playtime per non-null game."""

    def approx_median(col_name: str) -> Column:
        return F.percentile_approx(F.col(col_name).cast("double"), 0.5, accuracy)

    return (
        reviews.dropna(subset="game")
        .groupBy("game")
        .agg(
            F.count("*").alias("n_reviews"),
            approx_median("review_length").alias("median_length"),
            approx_median("author_playtime_at_review").alias("median_minutes"),
        )
    )


def monthly_distincts(
    reviews: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS
) -> DataFrame:
    """Return the exact row count and approximate distinct games, ids and authors per UTC month.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """

    def approx_distinct(col_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, sketch_bits))

    return reviews.groupBy(utc_month("created_at").alias("month")).agg(
        F.count("*").alias("n_rows"),
        approx_distinct("game").alias("n_games"),
        approx_distinct(REVIEW_ID).alias("n_ids"),
        approx_distinct("author_steamid").alias("n_authors"),
    )


def frequent_terms(
    reviews: DataFrame,
    stop_words: Collection[str],
    min_share: float = FREQUENT_TERM_SHARE,
) -> DataFrame:
    """Find all terms with at least ``min_share`` of total occurrences, using fixed memory.

    Counts are overestimated by less than a tenth of that share, so terms just below the threshold
    may be included.
    """
    max_error = min_share / 10
    max_tracked = F.lit(math.ceil(3 / max_error))
    top_k = F.lit(math.ceil(1 / (min_share - 2 * max_error)))
    sketch = F.call_function("approx_top_k_accumulate", F.col("term"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_terms = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        reviews.select(F.explode(terms("review")).alias("term"))
        .filter(~F.col("term").isin(list(stop_words)))
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant: otherwise empty partitions merge zero sketches, which fails in Spark.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("total_occurrences"))
        .select(F.inline(top_terms).alias("term", "n_occurrences"), "total_occurrences")
        .filter(
            F.col("n_occurrences")
            >= (min_share - max_error / 2) * F.col("total_occurrences")
        )
    )
