"""Descriptive statistics of a review table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.columns import as_column, inline_rows
from reviewsurge.functions.numeric import (
    WIDE_INTEGER,
    rounded_ratio,
    has_multiple_values,
)
from reviewsurge.functions.text import is_blank, trim_spaces
from reviewsurge.functions.times import utc_day, utc_month
from reviewsurge.operators.ranking import with_position, with_running_totals
from reviewsurge.schema import ENGLISH, REVIEW_ID

MINUTES_PER_HOUR = 60

# A full download has more well-formed records than this; fewer suggest that it was truncated.
MIN_EXPECTED_RECORDS = 50_000_000

# Metadata that might correlate with voting behavior.
CORRELATION_PAIRS = {
    "playtime_vote": ("author_playtime_at_review", "voted_up"),
    "length_helpful": ("review_length", "votes_up"),
    "score_helpful": ("weighted_vote_score", "votes_up"),
    "history_vote": ("author_num_reviews", "voted_up"),
}


def text_length() -> Column:
    """Return the text length in code points as ``review_length``."""
    return F.length("review").alias("review_length")


def replace_text_with_length(reviews: DataFrame) -> DataFrame:
    """Replace the text column, if present, with its length, which is all the statistics need."""
    if "review" not in reviews.columns:
        return reviews
    return reviews.select("*", text_length()).drop("review")


def review_attributes(reviews: DataFrame) -> DataFrame:
    """Derive each review's analysis columns: time buckets, lengths, hours played and sentiment."""
    vote = F.col("voted_up")
    return reviews.select(
        REVIEW_ID,
        "created_at",
        utc_day("created_at").alias("day"),
        utc_month("created_at").alias("month"),
        F.lower("game").alias("game_lower"),
        F.length("review").alias("review_length"),
        F.length(trim_spaces("review")).alias("trimmed_length"),
        (F.col("author_playtime_at_review") / MINUTES_PER_HOUR).alias(
            "hours_at_review"
        ),
        is_blank("review").alias("is_blank"),
        F.when(vote == 1, "positive").when(vote == 0, "negative").alias("verdict"),
    )


def count_download_records(
    parse_results: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Count the output of ``try_parse_records`` by ``well_formed``, ``in_language`` and game.

    Both the audit and the game counts are derived from this table, so the download is parsed once.
    """
    in_language = F.col("language").eqNullSafe(language)
    return parse_results.groupBy(
        "well_formed",
        in_language.alias("in_language"),
        F.when(in_language, F.col("game")).alias("game"),
    ).agg(F.count("*").alias("review_count"))


def audit_download(
    record_counts: DataFrame, min_records: int = MIN_EXPECTED_RECORDS
) -> DataFrame:
    """Return a one-row completeness report from the output of ``count_download_records``."""

    def count_records(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("review_count"))))

    well_formed = F.col("well_formed")
    in_language = F.col("in_language")
    return record_counts.agg(
        count_records(F.lit(True)).alias("n_records"),
        count_records(well_formed).alias("n_good"),
        count_records(~well_formed).alias("n_skipped"),
        (count_records(well_formed) < min_records).alias("too_few_rows"),
        count_records(in_language).alias("n_english"),
        F.count_if(in_language).alias("n_game_groups"),
        F.count_if(in_language & F.col("game").isNull())
        .cast("int")
        .alias("n_null_name_groups"),
    )


def overview(reviews: DataFrame) -> DataFrame:
    """Return one row with the review count, distinct game count and creation time range."""
    return reviews.agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("game").alias("n_games"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def sentiment_ratio(reviews: DataFrame) -> DataFrame:
    """Return one row with positive and negative review counts and the mean vote as a percentage."""
    vote = F.col("voted_up")
    return reviews.agg(
        F.count_if(vote == 1).alias("n_positive"),
        F.count_if(vote == 0).alias("n_negative"),
        rounded_ratio(F.sum(vote) * 100, F.count(vote), 2).alias("percent_positive"),
    )


def centres(
    df: DataFrame, measures: Mapping[str, Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the per-group aggregates needed for exact means and medians of integer measures.

    Each measure becomes a struct of ``count``, ``sum`` and ``middles``, the sum of its two middle
    values (the same one twice for an odd count). Nulls are ignored. Rows are pre-aggregated to one
    count per distinct value before the shuffle, and cumulative counts are computed over range
    partitions, so no task holds all values of a group, as it would with Spark's ``median``.
    """
    values = inline_rows(
        {"measure": index, "value": as_column(measure).cast("bigint")}
        for index, measure in enumerate(measures.values())
    )
    histogram = (
        df.select(*by, values)
        .filter(F.col("value").isNotNull())
        .groupBy(*by, "measure", "value")
        .count()
    )
    cumulative = with_running_totals(histogram, ["count"], [*by, "measure"], ["value"])
    twice_running_count = 2 * F.col("running_count")
    total_count = F.col("total_count")

    def summarize(index: int) -> Column:
        value = F.when(F.col("measure") == index, F.col("value")).cast(WIDE_INTEGER)
        lower_median = F.min(F.when(twice_running_count >= total_count, value))
        upper_median = F.min(F.when(twice_running_count > total_count, value))
        return F.struct(
            F.sum(F.when(value.isNotNull(), F.col("count"))).alias("count"),
            F.sum(value * F.col("count")).alias("sum"),
            (lower_median + upper_median).alias("middles"),
        )

    return cumulative.groupBy(*by).agg(
        *(summarize(i).alias(name) for i, name in enumerate(measures))
    )


def text_playtime_stats(reviews_with_length: DataFrame) -> DataFrame:
    """Return one row with mean and exact median text length and hours played, to one decimal."""
    measures = {"length": "review_length", "minutes": "author_playtime_at_review"}
    mean_hours_divisor = F.col("minutes.count") * MINUTES_PER_HOUR
    return centres(reviews_with_length, measures).select(
        rounded_ratio("length.sum", "length.count", 1).alias("mean_length"),
        rounded_ratio("length.middles", F.lit(2), 1).alias("median_length"),
        rounded_ratio("minutes.sum", mean_hours_divisor, 1).alias("mean_hours"),
        rounded_ratio("minutes.middles", F.lit(2 * MINUTES_PER_HOUR), 1).alias(
            "median_hours"
        ),
    )


def profile_by_label(reviews_with_length: DataFrame) -> DataFrame:
    """Compute count, negative rate, and mean and exact median length and hours played per label."""
    measures = {
        "negative": F.col("voted_up").eqNullSafe(0),
        "length": "review_length",
        "minutes": "author_playtime_at_review",
    }

    def mean(name: str) -> Column:
        return F.col(name)["sum"].cast("double") / F.col(name)["count"]

    def median(name: str) -> Column:
        return F.col(name)["middles"].cast("double") / 2

    return centres(reviews_with_length, measures, ["label"]).select(
        "label",
        F.col("negative.count").alias("n_reviews"),
        mean("negative").alias("neg_rate"),
        mean("length").alias("mean_length"),
        median("length").alias("median_length"),
        (mean("minutes") / MINUTES_PER_HOUR).alias("mean_hours"),
        (median("minutes") / MINUTES_PER_HOUR).alias("median_hours"),
    )


def _pearson(x_col: str, y_col: str) -> Column:
    """Compute Pearson correlation. A constant column yields null, whereas ``corr`` would raise."""
    is_complete = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x = F.when(is_complete, F.col(x_col))
    y = F.when(is_complete, F.col(y_col))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = has_multiple_values(x) & has_multiple_values(y) & ~F.isnan(coefficient)
    return F.struct(
        F.count_if(is_complete).alias("n_pairs"),
        F.when(is_defined, F.round(coefficient, 3)).alias("correlation"),
    )


def correlations(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]] = CORRELATION_PAIRS
) -> DataFrame:
    """Compute Pearson correlation per named column pair, to three decimals, in a single scan."""
    return (
        df.agg(*(_pearson(*columns).alias(name) for name, columns in pairs.items()))
        .select(inline_rows({"pair": name, "result": F.col(name)} for name in pairs))
        .select("pair", "result.*")
    )


def game_kpis(activity: DataFrame) -> DataFrame:
    """Compute totals and the pooled negative rate for each non-null game, ordered by name.

    ``activity`` holds ``n_reviews`` and ``n_negative`` at any grain, such as per game and day.
    """
    totals = (
        activity.dropna(subset="game")
        .groupBy("game")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_negative").alias("n_negative"),
        )
    )
    neg_rate = (F.col("n_negative") / F.col("n_reviews")).alias("neg_rate")
    return with_position(totals, ["game"]).select(
        "game", "position", "n_reviews", "n_negative", neg_rate
    )
