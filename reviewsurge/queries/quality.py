"""Queries for review cleaning, incremental upserts and data quality reporting.

A review can be ingested multiple times. Deduplication keeps the earliest version, so duplicates
and later edits do not affect daily volume or sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.operators import cleaning
from reviewsurge.plans import stages
from reviewsurge.plans.upkeep import CleanReviewTable
from reviewsurge.queries import shared_sql as sql
from reviewsurge.schema import FLAG_COLUMNS, REVIEW_ID
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace


def _z_score_sql(column: str) -> str:
    stddev_sql = f"CASE WHEN min({column}) OVER () < max({column}) OVER () THEN stddev({column}) OVER () END"
    return f"({column} - avg({column}) OVER ()) / {stddev_sql}"


def clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop duplicate and blank reviews, convert timestamps, add five z-scores and save the rows."""
    raw_df = read_table(spark, sf_dir, "raw_reviews")
    return stages.store_clean_reviews(raw_df, Workspace.scratch(spark, "cleaning")).rows


CLEAN_REVIEWS_SQL = f"""
    WITH {sql.clean()}
    SELECT recommendationid, appid, game, author_steamid, author_num_games_owned,
           author_num_reviews, author_playtime_forever, author_playtime_last_two_weeks,
           author_playtime_at_review,
           {sql.timestamp("author_last_played")} AS author_last_played_at, language, review,
           {sql.timestamp("timestamp_created")} AS created_at,
           {sql.timestamp("timestamp_updated")} AS updated_at,
           voted_up, votes_up, votes_funny, weighted_vote_score, comment_count, steam_purchase,
           received_for_free, written_during_early_access, hidden_in_steam_china,
           {_z_score_sql("author_playtime_forever")} AS playtime_forever_norm,
           {_z_score_sql("author_num_reviews")} AS num_reviews_norm,
           {_z_score_sql("weighted_vote_score")} AS weighted_score_norm,
           {_z_score_sql("votes_up")} AS votes_up_norm,
           {_z_score_sql("votes_funny")} AS votes_funny_norm
    FROM clean
"""


def merge_feed_into_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned history and upsert the feed into it, tagging each review with its origin.

    Equivalent to cleaning the union of both tables, but only changed rows are written.
    """
    history_df = read_table(spark, sf_dir, "raw_reviews").withColumn(
        "origin", F.lit("history")
    )
    table = CleanReviewTable(
        Workspace.scratch(spark, "merge"), schema=history_df.schema
    )
    table.merge(history_df)
    table.merge(
        read_table(spark, sf_dir, "review_feed").withColumn("origin", F.lit("feed"))
    )
    return cleaning.standardize(table.read(), {"votes_up": "votes_up_norm"}).select(
        REVIEW_ID,
        "game",
        "review",
        "created_at",
        "voted_up",
        "votes_up",
        "votes_up_norm",
        "origin",
    )


MERGE_FEED_INTO_CLEAN_SQL = f"""
    WITH copies AS (
        SELECT {sql.RAW_COLUMNS}, max(origin) AS origin
        FROM (
            SELECT {sql.RAW_COLUMNS}, 'history' AS origin FROM raw_reviews
            UNION ALL SELECT {sql.RAW_COLUMNS}, 'feed' FROM review_feed
        ) GROUP BY ALL
    ), {sql.clean("copies")}
    SELECT recommendationid, game, review, {sql.timestamp("timestamp_created")} AS created_at,
           voted_up, votes_up, {_z_score_sql("votes_up")} AS votes_up_norm, origin
    FROM clean
"""


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate IDs, blank reviews, and rows before and after cleaning.

    A row can be both a duplicate and blank, so the two counts may not sum to the rows removed.
    """
    return cleaning.quality_report(read_table(spark, sf_dir, "raw_reviews"))


QUALITY_REPORT_SQL = f"""
    WITH {sql.clean()}
    SELECT count(*) AS rows_before, count(*) - count(DISTINCT recommendationid) AS n_duplicates,
           count(*) FILTER (NOT {sql.HAS_TEXT}) AS n_blank, count(*) - count(review) AS n_null_text,
           (SELECT count(*) FROM clean) AS rows_after,
           count(*) - (SELECT count(*) FROM clean) AS rows_removed
    FROM raw_reviews
"""


def flag_encoding_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that all non-null values in the five flag columns are 0 or 1.

    Any other value would distort the means and correlations that treat the flags as numeric.
    """
    return cleaning.count_flag_values(read_table(spark, sf_dir, "raw_reviews"))


FLAG_ENCODING_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{flag}' AS flag, count(*) FILTER ({flag} = 0) AS n_zero,
           count(*) FILTER ({flag} = 1) AS n_one, count(*) - count({flag}) AS n_null,
           count({flag}) - n_zero - n_one AS n_other, n_other = 0 AS is_binary
    FROM raw_reviews
    """ for flag in FLAG_COLUMNS)
