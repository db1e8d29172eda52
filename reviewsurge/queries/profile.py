"""Data profiling queries for reviews, using exact aggregates or approximate sketches.

Only ``explore_reviews`` cleans its input. The others profile the raw rows, so that a dump can be
validated before downstream processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.operators import cleaning, detection, profiling, selection, sketches
from reviewsurge.plans import exploration
from reviewsurge.queries import shared_sql as sql
from reviewsurge.queries.inputs import stop_words, read_timestamped_reviews
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace


def _read_reviews_with_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.replace_text_with_length(read_table(spark, sf_dir, "raw_reviews"))


def review_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw review's timestamp, day, month, text lengths, hours played and sentiment."""
    return profiling.review_attributes(read_timestamped_reviews(spark, sf_dir))


REVIEW_ATTRIBUTES_SQL = rf"""
    SELECT recommendationid, {sql.timestamp("timestamp_created")} AS created_at,
           {sql.CREATED_DAY} AS day, {sql.CREATED_MONTH} AS month, lower(game) AS game_lower,
           length(review)::INTEGER AS review_length,
           length(regexp_replace(review, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g'))::INTEGER
               AS trimmed_length,
           author_playtime_at_review / 60 AS hours_at_review, NOT {sql.HAS_TEXT} AS is_blank,
           CASE voted_up WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' END AS verdict
    FROM raw_reviews
"""


def corpus_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the review count, distinct game count and time range of the reviews."""
    return profiling.overview(read_timestamped_reviews(spark, sf_dir))


CORPUS_OVERVIEW_SQL = f"""
    SELECT count(*) AS n_reviews, count(DISTINCT game) AS n_games,
           {sql.timestamp("min(timestamp_created)")} AS first_created_at,
           {sql.timestamp("max(timestamp_created)")} AS last_created_at
    FROM raw_reviews
"""


def sentiment_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positive and negative review counts and the percentage of positive reviews."""
    return profiling.sentiment_ratio(read_table(spark, sf_dir, "raw_reviews"))


SENTIMENT_RATIO_SQL = f"""
    SELECT count(*) FILTER (voted_up = 1) AS n_positive, {sql.N_NEGATIVE} AS n_negative,
           {sql.rounded("100 * sum(voted_up)", "count(voted_up)", 2)} AS percent_positive
    FROM raw_reviews
"""


def text_playtime_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and exact median of review length and hours played at review time."""
    return profiling.text_playtime_stats(_read_reviews_with_length(spark, sf_dir))


TEXT_PLAYTIME_STATS_SQL = f"""
    SELECT {sql.rounded("sum(chars)", "count(chars)", 1)} AS mean_length,
           median(chars) AS median_length,
           {sql.rounded("sum(played)", "60 * count(played)", 1)} AS mean_hours,
           {sql.rounded("2 * median(played)", "120", 1)} AS median_hours
    FROM (SELECT length(review) AS chars, author_playtime_at_review AS played FROM raw_reviews)
"""


def metadata_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate playtime, text length, helpfulness and author history with votes.

    Coefficients near zero mean the metadata carries little signal, which is why models use text.
    """
    return profiling.correlations(_read_reviews_with_length(spark, sf_dir))


METADATA_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{pair}' AS pair, count(*) AS n_pairs,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN round(corr({x}, {y}), 3) END
               AS correlation
    FROM raw_reviews WHERE {x} IS NOT NULL AND {y} IS NOT NULL
    """
    for pair, x, y in [
        ("playtime_vote", "author_playtime_at_review", "voted_up"),
        ("length_helpful", "length(review)", "votes_up"),
        ("score_helpful", "weighted_vote_score", "votes_up"),
        ("history_vote", "author_num_reviews", "voted_up"),
    ]
)


def monthly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and negative reviews per game and UTC month."""
    return detection.monthly_activity(read_timestamped_reviews(spark, sf_dir))


MONTHLY_ACTIVITY_SQL = f"""
    SELECT game, {sql.CREATED_MONTH} AS month, count(*) AS n_reviews, {sql.N_NEGATIVE} AS n_negative
    FROM raw_reviews GROUP BY ALL
"""


def explore_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the exploratory reports and return focus games' spikes ranked by negative rate gap."""
    raw = read_table(spark, sf_dir, "raw_reviews")
    measures = [
        "timestamp_created",
        profiling.text_length(),
        *exploration.EXPLORED_COLUMNS,
    ]
    reviews = cleaning.select_deduplicated_measures(raw, measures)
    focus_games = selection.focus_games(read_table(spark, sf_dir, "watchlist"))
    workspace = Workspace.scratch(spark, "exploration")
    return exploration.explore(reviews, focus_games, workspace)["focus_spikes"]


EXPLORE_REVIEWS_SQL = f"""
    WITH {sql.CLEAN_DAYS}
    SELECT game, day, n_reviews, n_negative, volume_z, neg_rate, mean_neg_rate, neg_rate_gap,
           row_number() OVER (ORDER BY round(neg_rate_gap, 9) DESC, game, day) AS position
    FROM days WHERE is_spike AND game IN (SELECT game FROM watchlist WHERE focus)
"""


def approx_game_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median review length and minutes played for each game."""
    return sketches.game_medians(_read_reviews_with_length(spark, sf_dir))


def approx_monthly_distincts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly row counts and approximate distinct counts of games, reviews and authors."""
    return sketches.monthly_distincts(read_timestamped_reviews(spark, sf_dir))


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return terms that make up at least 0.1% of all English tokens, with approximate counts."""
    english_reviews = selection.in_language(
        read_table(spark, sf_dir, "raw_reviews", spread=True)
    )
    return sketches.frequent_terms(english_reviews, stop_words(spark, sf_dir))
