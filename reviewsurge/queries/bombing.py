"""Queries that detect review bombing by game and day and measure its impact.

A bombing day has a volume z-score above 3 and a negative rate more than 20 percentage points above
the game's baseline. Volume alone would also flag launches and sales. The queries use cleaned
reviews unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.operators import cleaning, detection, profiling
from reviewsurge.operators.detection import DAY_SCORES
from reviewsurge.plans import exploration, stages, upkeep
from reviewsurge.queries import shared_sql as sql
from reviewsurge.queries.inputs import (
    clean_activity,
    staged_clean_texts,
    read_timestamped_reviews,
)
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import checkpoint, stage
from reviewsurge.sources.tables import read_table, collect_distinct_values
from reviewsurge.sources.workspace import Workspace


def _labeled_days(reviews: DataFrame) -> DataFrame:
    return detection.label_days(detection.daily_activity(reviews))


def day_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the volume z-score, negative rate gap and label for each game and active day."""
    return _labeled_days(clean_activity(spark, sf_dir)).drop("n_negative")


DAY_LABELS_SQL = f"""
    WITH {sql.CLEAN_DAYS} SELECT game, day, n_reviews, volume_z, neg_rate_gap, label FROM days
"""


def label_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active, spike and bombing days across all games, and reviews per label."""
    return detection.label_summary(_labeled_days(clean_activity(spark, sf_dir)))


LABEL_SUMMARY_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT count(*) AS n_days, count(*) FILTER (is_spike) AS n_spike_days,
           count(*) FILTER (label = 1) AS n_bombing_days,
           coalesce(sum(n_reviews * label), 0)::BIGINT AS n_label_1,
           coalesce(sum(n_reviews * (1 - label)), 0)::BIGINT AS n_label_0
    FROM days
"""


def game_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each game's daily volume mean and stddev and mean negative rate from all raw rows."""
    return detection.game_baselines(
        detection.daily_activity(read_timestamped_reviews(spark, sf_dir))
    )


GAME_BASELINES_SQL = f"WITH {sql.days('raw_reviews')} SELECT * FROM baselines"


def ranked_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the volume spikes in the raw reviews by descending negative rate gap.

    Review bombings rank first and launches last, which helps calibrate the negativity threshold.
    """
    daily = detection.daily_activity(read_timestamped_reviews(spark, sf_dir))
    return detection.rank_spikes(daily).drop("n_negative")


RANKED_SPIKES_SQL = f"""
    WITH {sql.days("raw_reviews")}
    SELECT game, day, n_reviews, volume_z, neg_rate, mean_neg_rate, neg_rate_gap,
           row_number() OVER (ORDER BY round(neg_rate_gap, 9) DESC, game, day) AS position
    FROM days WHERE is_spike
"""


def game_timelines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dashboard tables and return each game's daily time series with spikes flagged."""
    reviews = clean_activity(spark, sf_dir)
    return exploration.build_dashboard(reviews, Workspace.scratch(spark, "dashboard"))[
        "timelines"
    ]


GAME_TIMELINES_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT game, day, n_reviews, n_negative, CASE WHEN n_days > 5 THEN volume_z END AS volume_z,
           is_spike
    FROM days
"""


def look_up_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all cleaned reviews, then look up each watchlist game's timeline and totals."""
    workspace = Workspace.scratch(spark, "game-lookups")
    reviews = cleaning.deduplicate_and_cluster(read_table(spark, sf_dir, "raw_reviews"))
    exploration.store_for_game_lookups(reviews, workspace, shelved=True)
    watchlist_games = collect_distinct_values(
        read_table(spark, sf_dir, "watchlist"), "game"
    )
    return exploration.look_up_games(watchlist_games, workspace)


LOOK_UP_GAME_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT game, day, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_negative, 0) AS n_negative,
           CASE WHEN n_days > 5 THEN volume_z END AS volume_z,
           coalesce(is_spike, false) AS is_spike,
           coalesce(sum(n_reviews) OVER whole, 0)::BIGINT AS total_reviews,
           coalesce(sum(n_negative) OVER whole / sum(n_reviews) OVER whole, 0) AS total_neg_rate
    FROM watchlist LEFT JOIN days USING (game) WINDOW whole AS (PARTITION BY game)
"""


def bombing_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive bombing days into episodes, each with its size and peak."""
    return detection.bombing_episodes(_labeled_days(clean_activity(spark, sf_dir)))


_RUNS = f"""
    {sql.CLEAN_DAYS},
    marked AS (
        SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY game ORDER BY day) AS opens
        FROM days WHERE label = 1
    ),
    runs AS (
        SELECT *, max(day) FILTER (opens) OVER (PARTITION BY game ORDER BY day) AS first_day
        FROM marked
    )"""

BOMBING_EPISODES_SQL = f"""
    WITH {_RUNS}
    SELECT game, first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
           sum(n_reviews)::BIGINT AS n_reviews, sum(n_negative)::BIGINT AS n_negative,
           first(day ORDER BY n_reviews DESC, day) AS peak_day, max(volume_z) AS peak_z
    FROM runs GROUP BY game, first_day
"""


def bombing_aftermath(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the negative rate during each episode with the two weeks before and after it."""
    return detection.bombing_aftermath(_labeled_days(clean_activity(spark, sf_dir)))


def _pooled_rate_sql(condition: str) -> str:
    return f"sum(n_negative) FILTER ({condition}) / sum(n_reviews) FILTER ({condition})"


BOMBING_AFTERMATH_SQL = f"""
    WITH {_RUNS}, episodes AS (SELECT game, first_day, max(day) AS last_day FROM runs GROUP BY ALL)
    SELECT game, first_day, last_day,
           {_pooled_rate_sql("day BETWEEN first_day - 14 AND first_day - 1")} AS neg_rate_before,
           {_pooled_rate_sql("day BETWEEN first_day AND last_day")} AS neg_rate_during,
           {_pooled_rate_sql("day BETWEEN last_day + 1 AND last_day + 14")} AS neg_rate_after
    FROM episodes JOIN days USING (game) GROUP BY ALL
"""


def threshold_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flagged days, games and reviews for 16 pairs of volume and negativity thresholds.

    Stable counts across neighbouring pairs indicate that the labels are robust.
    """
    return detection.threshold_sensitivity(
        detection.daily_activity(clean_activity(spark, sf_dir))
    )


THRESHOLD_SENSITIVITY_SQL = f"""
    WITH {sql.CLEAN_DAYS},
    settings AS (
        SELECT z_limit, unnest([10, 20, 30, 45]) AS gap_points
        FROM (SELECT unnest([2, 3, 4, 5]) AS z_limit)
    )
    SELECT z_limit, gap_points, count(day) AS n_days, count(DISTINCT game) AS n_games,
           coalesce(sum(n_reviews), 0)::BIGINT AS n_reviews
    FROM settings
    LEFT JOIN days ON volume_z > z_limit + 1e-9 AND neg_rate_gap > gap_points / 100 + 1e-9
    GROUP BY z_limit, gap_points
"""


def game_bombing_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each bombed game's negative rate with and without its bombing days."""
    return detection.bombing_impact(_labeled_days(clean_activity(spark, sf_dir)))


GAME_BOMBING_IMPACT_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT game, count(DISTINCT day) FILTER (label = 1) AS n_bombing_days, count(*) AS n_reviews,
           count(*) FILTER (label = 1) AS n_bombed_reviews,
           {sql.N_NEGATIVE} / count(*) AS neg_rate,
           count(*) FILTER (voted_up = 0 AND label = 0) / count(*) FILTER (label = 0)
               AS neg_rate_outside
    FROM dated JOIN days USING (game, day) GROUP BY game HAVING n_bombing_days > 0
"""


def label_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each cleaned review to the label and scores for its game and day.

    Labels are assigned per day, so positive reviews on a bombing day also get label 1.
    """
    reviews = staged_clean_texts(spark, sf_dir)
    days = checkpoint(_labeled_days(reviews))
    labeled = detection.attach_day_columns(
        detection.with_day(reviews), days, ["label", *DAY_SCORES]
    )
    return labeled.select(*stages.LABELED_COLUMNS)


LABEL_REVIEWS_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT recommendationid, review, label, game, day, volume_z, neg_rate_gap
    FROM dated JOIN days USING (game, day)
"""


def bombing_review_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare negative rate, review length and playtime between bombing days and other days."""
    measures = REVIEW_ID, profiling.text_length(), "author_playtime_at_review"
    reviews = stage(clean_activity(spark, sf_dir, *measures), "measured")
    days = checkpoint(_labeled_days(reviews))
    return profiling.profile_by_label(
        detection.attach_labels(detection.with_day(reviews), days)
    )


BOMBING_REVIEW_PROFILE_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT label, count(*) AS n_reviews, {sql.N_NEGATIVE} / count(*) AS neg_rate,
           avg(length(review)) AS mean_length, median(length(review)) AS median_length,
           avg(author_playtime_at_review) / 60 AS mean_hours,
           median(author_playtime_at_review) / 60 AS median_hours
    FROM dated JOIN days USING (game, day) GROUP BY label
"""


def repeat_protesters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count authors by the number of games they reviewed negatively on bombing days."""
    reviews = stage(
        clean_activity(spark, sf_dir, REVIEW_ID, "author_steamid"), "authors"
    )
    days = checkpoint(_labeled_days(reviews))
    return detection.count_repeat_negative_reviewers(
        detection.attach_labels(detection.with_day(reviews), days)
    )


REPEAT_PROTESTERS_SQL = f"""
    WITH {sql.CLEAN_DAYS},
    authors AS (
        SELECT count(DISTINCT game) AS n_games, count(*) AS n_protests
        FROM dated JOIN days USING (game, day)
        WHERE label = 1 AND voted_up = 0 AND author_steamid IS NOT NULL GROUP BY author_steamid
    )
    SELECT n_games, count(*) AS n_authors, sum(n_protests)::BIGINT AS n_protests,
           (SELECT count(*) FROM authors WHERE n_games > 1) AS n_repeat_authors
    FROM authors GROUP BY n_games
"""


def build_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all bombing-day reviews plus five sampled other reviews for each, and read them back.

    Nearly all reviews have label 0, so that class can be downsampled without hurting the model.
    """
    reviews = staged_clean_texts(spark, sf_dir)
    return stages.store_training_set(
        reviews, Workspace.scratch(spark, "training-set")
    ).rows


def refresh_day_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the historical day labels, merge in the review feed and return the changed labels.

    New rows shift a game's baseline, so a day's label can change even if it gets no new rows.
    """
    workspace = Workspace.scratch(spark, "day-labels")
    upkeep.merge_and_relabel(read_table(spark, sf_dir, "raw_reviews"), workspace)
    return upkeep.merge_and_relabel(read_table(spark, sf_dir, "review_feed"), workspace)


REFRESH_DAY_LABELS_SQL = f"""
    WITH everything AS (
        SELECT * FROM raw_reviews UNION ALL SELECT {sql.RAW_COLUMNS} FROM review_feed
    ),
    earlier AS (WITH {sql.CLEAN_DAYS} SELECT game, day, label AS old_label FROM days),
    later AS (
        WITH {sql.clean("everything")}, {sql.days("clean")}
        SELECT game, day, label AS new_label FROM days
    )
    SELECT game, day, old_label, new_label FROM earlier FULL JOIN later USING (game, day)
    WHERE coalesce(old_label, 0) <> coalesce(new_label, 0)
"""
