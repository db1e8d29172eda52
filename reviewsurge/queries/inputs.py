"""Input readers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reviewsurge.models.text_model import TextModel
from reviewsurge.operators.cleaning import (
    select_deduplicated_measures,
    distinct_reviews,
    convert_timestamps,
    drop_null_text,
)
from reviewsurge.operators.detection import ACTIVITY_COLUMNS
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import stage
from reviewsurge.sources.tables import read_table, collect_distinct_values

# Logistic regression intercept for the model_terms table, which has no intercept row.
MODEL_TERMS_INTERCEPT = -0.8


def read_timestamped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw reviews, including duplicates, and convert Unix seconds to timestamps."""
    return convert_timestamps(read_table(spark, data_dir, "raw_reviews"))


def clean_activity(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Return game, creation time, vote and any extra columns of deduplicated, non-blank reviews."""
    raw = read_table(spark, data_dir, "raw_reviews")
    return select_deduplicated_measures(raw, [*ACTIVITY_COLUMNS, *extra_columns])


def staged_clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``clean_activity`` with IDs and text, staged for jobs that read it more than once."""
    raw = read_table(spark, data_dir, "raw_reviews")
    return stage(
        distinct_reviews(raw, [*ACTIVITY_COLUMNS, REVIEW_ID, "review"]), "clean"
    )


def labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled reviews with non-null text, ready for tokenization."""
    return drop_null_text(read_table(spark, data_dir, "labeled_reviews", spread=True))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the stop words to exclude from text features."""
    return collect_distinct_values(read_table(spark, data_dir, "stop_words"), "word")


def stored_model(
    spark: SparkSession, data_dir: str, intercept: float = MODEL_TERMS_INTERCEPT
) -> TextModel:
    """Load the pretrained text model bundled with the dataset."""
    return TextModel.from_frame(read_table(spark, data_dir, "model_terms"), intercept)
