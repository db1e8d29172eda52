"""Class distribution, train/test split and sampling queries for the labeled reviews.

Samples are deterministic and have an exact size, so results are comparable across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.operators import evaluation, sampling
from reviewsurge.operators.cleaning import drop_null_text
from reviewsurge.queries import shared_sql as sql
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.tables import read_table

SAMPLE_SIZE = 25_000


def _read_labeled_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labeled_reviews")


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, null text count and balanced class weight for each label."""
    return evaluation.class_balance(_read_labeled_reviews(spark, sf_dir))


CLASS_BALANCE_SQL = f"""
    WITH classes AS (
        SELECT label, count(*) AS n_rows, count(*) - count(review) AS n_null_text,
               count(review) AS n_used, nullif(n_used, 0) AS used
        FROM labeled_reviews GROUP BY label
    )
    SELECT * EXCLUDE (used), {sql.rounded("used", "sum(used) OVER ()", 4)} AS share,
           sum(used) OVER () / (count(used) OVER () * used) AS class_weight
    FROM classes
"""


def group_composition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each game's labeled review count and label 1 rate, along with the overall rate."""
    return evaluation.group_composition(
        drop_null_text(_read_labeled_reviews(spark, sf_dir)), "game"
    )


GROUP_COMPOSITION_SQL = f"""
    WITH {sql.TEXTS}
    SELECT game, count(*) AS size, {sql.rounded("sum(label)", "count(*)", 4)} AS label_rate,
           (SELECT {sql.rounded("sum(label)", "count(*)", 4)} FROM texts) AS overall_label_rate
    FROM texts GROUP BY game
"""


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign 20% of the reviews with non-null text to the test set, stratified by label."""
    return sampling.stratified_split(
        drop_null_text(_read_labeled_reviews(spark, sf_dir))
    ).drop("review")


def sample_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 25,000 reviews with non-null text."""
    return sampling.sample_exact(
        drop_null_text(_read_labeled_reviews(spark, sf_dir)), SAMPLE_SIZE
    )


def example_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three reviews per label for spot-checking a model."""
    examples_df = sampling.sample_per_class(_read_labeled_reviews(spark, sf_dir))
    return examples_df.select("label", "position", REVIEW_ID, "review", "game", "day")
