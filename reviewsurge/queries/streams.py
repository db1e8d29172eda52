"""Queries that backfill each streaming job by replaying a full table in micro-batches.

The job stops after every batch and resumes from its checkpoint. Late data is never dropped, so
the result matches a batch job over all rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.queries import shared_sql as sql
from reviewsurge.queries.inputs import stored_model
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming.alerts import EarlyWarning
from reviewsurge.streaming.appends import ExtractReviews, ScoreReviews
from reviewsurge.streaming.backfill import (
    backfill,
    backfill_files,
    split_by_arrival,
    split_by_key,
)
from reviewsurge.streaming.counts import DailyActivity, GameCounts
from reviewsurge.streaming.merges import BombingDays, CleanReviews

log = logging.getLogger(__name__)

_CLEAN_FEED = sql.clean("review_feed", tie_breaks="feed_id")


def _feed_slices(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return split_by_arrival(read_table(spark, sf_dir, "review_feed"))


def stream_extract_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest review dump files as they arrive, keeping English reviews of watchlist games."""
    records_df = read_table(spark, sf_dir, "review_dump")
    job = ExtractReviews(
        Workspace.scratch(spark, "stream"), read_table(spark, sf_dir, "watchlist")
    )
    return backfill_files(job, records_df)


STREAM_EXTRACT_REVIEWS_SQL = f"""
    WITH {sql.PARSED}
    SELECT {sql.RAW_COLUMNS} FROM parsed SEMI JOIN watchlist USING (game) WHERE language = 'english'
"""


def stream_game_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running count of English reviews per game as raw reviews arrive."""
    raw_df = read_table(spark, sf_dir, "raw_reviews")
    job = GameCounts(Workspace.scratch(spark, "stream"))
    counts_df = backfill(job, split_by_key(raw_df, REVIEW_ID))
    log.info("Read %d rows in all", job.rows_read())
    return counts_df


STREAM_GAME_COUNTS_SQL = f"""
    WITH {sql.extract("raw_reviews")} SELECT * FROM counts WHERE game IS NOT NULL
"""


def stream_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily counts per game from the feed, including all late-arriving reviews."""
    return backfill(
        DailyActivity(Workspace.scratch(spark, "stream")), _feed_slices(spark, sf_dir)
    )


STREAM_DAILY_ACTIVITY_SQL = f"""
    WITH {sql.days("review_feed")} SELECT game, day, n_reviews, n_negative FROM daily
"""


def stream_clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed and drop blank reviews, handling late and out-of-order records."""
    return backfill(
        CleanReviews(Workspace.scratch(spark, "stream")), _feed_slices(spark, sf_dir)
    )


STREAM_CLEAN_REVIEWS_SQL = f"""
    WITH {_CLEAN_FEED}
    SELECT recommendationid, feed_id, game, review, voted_up,
           {sql.timestamp("timestamp_created")} AS created_at,
           {sql.timestamp("timestamp_updated")} AS updated_at
    FROM clean
"""


def stream_bombing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally detect bombing days in the feed, retracting those that no longer qualify."""
    return backfill(
        BombingDays(Workspace.scratch(spark, "stream")), _feed_slices(spark, sf_dir)
    )


STREAM_BOMBING_DAYS_SQL = f"""
    WITH {_CLEAN_FEED}, {sql.days("clean")}
    SELECT game, day, n_reviews, volume_z, neg_rate_gap FROM days WHERE label = 1
"""


def stream_early_warning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on the first feed record at which a game-day exceeds the bombing thresholds.

    Historical baselines are fixed and alerts are never retracted, so teams can act immediately.
    """
    job = EarlyWarning(
        Workspace.scratch(spark, "stream"), read_table(spark, sf_dir, "raw_reviews")
    )
    return backfill(job, _feed_slices(spark, sf_dir))


STREAM_EARLY_WARNING_SQL = f"""
    WITH {sql.days("raw_reviews")},
    running AS (
        SELECT game, {sql.CREATED_DAY} AS day, feed_id, received_at,
               count(*) OVER so_far AS n_reviews, {sql.N_NEGATIVE} OVER so_far AS n_negative
        FROM review_feed WHERE timestamp_created IS NOT NULL
        WINDOW so_far AS (PARTITION BY game, {sql.CREATED_DAY} ORDER BY received_at, feed_id)
    )
    SELECT game, day, feed_id, make_timestamp(epoch_us(received_at)) AS received_at,
           n_reviews, n_negative
    FROM running JOIN baselines USING (game)
    WHERE (n_reviews - mean_reviews) / nullif(std_reviews, 0) > 3 + 1e-9
      AND n_negative / n_reviews - mean_neg_rate > 0.2 + 1e-9
    QUALIFY row_number() OVER (PARTITION BY game, day ORDER BY n_reviews) = 1
"""


def stream_score_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each feed record with the stored text model as it arrives."""
    job = ScoreReviews(Workspace.scratch(spark, "stream"), stored_model(spark, sf_dir))
    return backfill(
        job, split_by_arrival(read_table(spark, sf_dir, "review_feed", spread=True))
    )


STREAM_SCORE_REVIEWS_SQL = f"""
    WITH {sql.scored("review_feed")}
    SELECT feed_id, recommendationid, game, probability, prediction FROM scored
    WHERE {sql.HAS_VISIBLE_TEXT}
"""
