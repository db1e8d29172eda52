"""Queries that search, rank and select games.

Bombings are rare, and random row sampling would dilute them, so the study selects whole games:
a curated watchlist plus the most reviewed. These queries count raw rows, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.operators import detection, profiling, selection
from reviewsurge.operators.ranking import with_position
from reviewsurge.queries import shared_sql as sql
from reviewsurge.sources.tables import read_table, collect_distinct_values

LOOKUP_GAME = "Brakkenfold: Iron Tide"


def _read_english_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return selection.in_language(read_table(spark, sf_dir, "raw_reviews"))


def negative_count(
    spark: SparkSession, sf_dir: str, game: str = LOOKUP_GAME
) -> DataFrame:
    """Count a game's negative reviews. The result is empty if it has none."""
    return selection.negative_count(read_table(spark, sf_dir, "raw_reviews"), game)


NEGATIVE_COUNT_SQL = f"""
    SELECT game, count(*) AS n_negative FROM raw_reviews
    WHERE game = '{LOOKUP_GAME}' AND voted_up = 0 GROUP BY game
"""


def top_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 games by review count."""
    return selection.top_games(
        selection.count_by_game(read_table(spark, sf_dir, "raw_reviews"))
    )


TOP_GAMES_SQL = """
    SELECT game, count(*) AS review_count,
           row_number() OVER (ORDER BY count(*) DESC, game)::INTEGER AS position
    FROM raw_reviews GROUP BY game QUALIFY position <= 20
"""


def game_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each game's review totals and pooled negative rate, numbered in name order.

    The pooled rate weights every review equally, unlike the game's baseline rate.
    """
    reviews = read_table(spark, sf_dir, "raw_reviews")
    return profiling.game_kpis(detection.activity(reviews, ["game"]))


GAME_KPIS_SQL = f"""
    SELECT game, row_number() OVER (ORDER BY game) AS position, count(*) AS n_reviews,
           {sql.N_NEGATIVE} AS n_negative, n_negative / n_reviews AS neg_rate
    FROM raw_reviews WHERE game IS NOT NULL GROUP BY game
"""


def keyword_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact game names that contain each keyword, among games with English reviews."""
    keywords = collect_distinct_values(
        read_table(spark, sf_dir, "game_keywords"), "keyword"
    )
    return selection.keyword_search(
        selection.count_by_game(_read_english_reviews(spark, sf_dir)), keywords
    )


KEYWORD_SEARCH_SQL = f"""
    WITH {sql.extract("raw_reviews")}
    SELECT keyword, game, coalesce(review_count, 0) AS review_count
    FROM game_keywords LEFT JOIN counts ON contains(lower(game), keyword)
"""


def missing_watchlist_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return watchlist games with no English reviews, which usually indicates a misspelled name."""
    return selection.missing_games(
        read_table(spark, sf_dir, "watchlist"), _read_english_reviews(spark, sf_dir)
    )


MISSING_WATCHLIST_GAMES_SQL = f"""
    WITH {sql.extract("raw_reviews")}
    SELECT game, focus FROM watchlist ANTI JOIN counts USING (game)
"""


def watchlist_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the watchlist games by English review count."""
    watchlist = read_table(spark, sf_dir, "watchlist")
    ranked = selection.rank_games(
        selection.watchlist_counts(_read_english_reviews(spark, sf_dir), watchlist)
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


WATCHLIST_COUNTS_SQL = f"""
    WITH {sql.extract("raw_reviews")}
    SELECT *, row_number() OVER (ORDER BY review_count DESC, game)::INTEGER AS position
    FROM counts SEMI JOIN watchlist USING (game)
"""


def target_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the watchlist games plus the 500 most reviewed, numbered in name order."""
    counts = selection.count_by_game(_read_english_reviews(spark, sf_dir))
    targets = selection.describe_targets(counts, read_table(spark, sf_dir, "watchlist"))
    return with_position(targets, ["game"]).select(
        "game",
        "in_watchlist",
        F.col("popular_rank").isNotNull().alias("is_popular"),
        "review_count",
        F.col("position").cast("int"),
    )


TARGET_GAMES_SQL = f"""
    WITH {sql.extract("raw_reviews")}
    SELECT game, game IN (SELECT game FROM watchlist) AS in_watchlist,
           game IN (SELECT game FROM popular) AS is_popular,
           coalesce(review_count, 0) AS review_count,
           row_number() OVER (ORDER BY game)::INTEGER AS position
    FROM targets LEFT JOIN counts USING (game)
"""


def extract_size_by_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the extract size for cutoffs of 150, 500 and 1,000 popular games.

    Useful for choosing a cutoff that fits a storage budget.
    """
    return selection.extract_sizes(
        _read_english_reviews(spark, sf_dir), read_table(spark, sf_dir, "watchlist")
    )


EXTRACT_SIZE_BY_CUTOFF_SQL = " UNION ALL ".join(f"""(
    WITH {sql.extract("raw_reviews", top_n)}
    SELECT {top_n} AS top_n, (SELECT count(*) FROM targets) AS n_targets, count(*) AS n_reviews,
           coalesce(sum(strlen(review)), 0)::BIGINT AS text_bytes
    FROM "extract"
    )""" for top_n in (150, 500, 1000))
