"""Count reviews per game and select the games to study. Names are compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.columns import inline_rows
from reviewsurge.operators.joins import keep_matching
from reviewsurge.operators.ranking import top_rows, with_position
from reviewsurge.schema import ENGLISH
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.tables import create_key_table

# Top-N cutoffs by review count: for the study, for reports, and for comparing extract sizes.
POPULAR_GAMES = 500
TOP_GAMES = 20
EXTRACT_CUTOFFS = (150, 500, 1000)

# Up to this many names become an IN filter, which also prunes partitions and row groups.
MAX_INLINE_NAMES = 2_000


def in_language(reviews: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Return the reviews whose language exactly matches ``language``."""
    return reviews.filter(F.col("language") == language)


def filter_by_games(
    df: DataFrame, games: DataFrame, max_inline: int = MAX_INLINE_NAMES
) -> DataFrame:
    """Keep the rows whose game is in ``games``, without duplicating any. Null names never match."""
    names = games.select("game").dropna()
    collected_names = [row.game for row in names.take(max_inline + 1)]
    if len(collected_names) <= max_inline:
        return df.filter(F.col("game").isin(collected_names))
    return keep_matching(df, names)


def focus_games(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist games flagged for detailed analysis."""
    return watchlist.filter("focus")


def count_by_game(reviews: DataFrame) -> DataFrame:
    """Compute ``review_count`` per game; null names form one group."""
    return reviews.groupBy("game").agg(F.count("*").alias("review_count"))


def negative_count(reviews: DataFrame, game: str) -> DataFrame:
    """Return ``n_negative`` for one game, or no row if it is 0. Both predicates are pushed down."""
    negative_reviews = reviews.filter(
        (F.col("game") == game) & (F.col("voted_up") == 0)
    )
    counts = negative_reviews.select(
        F.lit(game).alias("game"), F.count("*").alias("n_negative")
    )
    return counts.filter("n_negative > 0")


def _review_count_order() -> list[Column]:
    return [F.desc("review_count"), F.asc_nulls_last("game")]


def rank_games(counts: DataFrame) -> DataFrame:
    """Rank all games by descending review count, adding ``position``."""
    return with_position(counts, _review_count_order())


def top_games(counts: DataFrame, n: int = TOP_GAMES) -> DataFrame:
    """Return the ``n`` most reviewed games with ``position``, breaking ties by ascending name."""
    return top_rows(counts, n, _review_count_order())


def target_names(
    counts: DataFrame, watchlist: DataFrame, top_n: int = POPULAR_GAMES
) -> DataFrame:
    """Return the distinct names of the watchlist games and the ``top_n`` most reviewed games."""
    popular = top_games(counts.dropna(subset="game"), top_n)
    return popular.select("game").union(watchlist.select("game")).distinct()


def extract_targets(
    reviews: DataFrame, targets: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Filter reviews to the target games and one language, without shuffling the reviews."""
    return filter_by_games(in_language(reviews, language), targets)


def describe_targets(
    counts: DataFrame, watchlist: DataFrame, top_n: int = POPULAR_GAMES
) -> DataFrame:
    """Return each target game's counts, ``in_watchlist`` flag and ``popular_rank``, if any.

    Watchlist games without reviews are included with counts of 0.
    """
    counts = checkpoint(counts.dropna(subset="game"))
    measures = [name for name in counts.columns if name != "game"]
    popular = top_games(counts, top_n).withColumnRenamed("position", "popular_rank")
    watchlist_flags = watchlist.select("game", F.lit(True).alias("in_watchlist"))
    return (
        popular.unionByName(
            filter_by_games(counts, watchlist), allowMissingColumns=True
        )
        .unionByName(watchlist_flags, allowMissingColumns=True)
        .groupBy("game")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("in_watchlist", "popular_rank", *measures)
            )
        )
        .fillna({"in_watchlist": False, **dict.fromkeys(measures, 0)})
    )


def extract_sizes(
    reviews: DataFrame, watchlist: DataFrame, cutoffs: Sequence[int] = EXTRACT_CUTOFFS
) -> DataFrame:
    """Count the extract's target games, reviews and UTF-8 text bytes at each top-N cutoff."""
    sizes = reviews.groupBy("game").agg(
        F.count("*").alias("review_count"),
        F.sum(F.octet_length("review")).alias("text_bytes"),
    )
    targets = describe_targets(sizes, watchlist, max(cutoffs))

    def compute_totals(top_n: int) -> Column:
        is_target = F.col("in_watchlist") | (F.col("popular_rank") <= top_n)
        return F.struct(
            F.count_if(is_target).alias("n_targets"),
            F.zeroifnull(F.sum(F.when(is_target, F.col("review_count")))).alias(
                "n_reviews"
            ),
            F.zeroifnull(F.sum(F.when(is_target, F.col("text_bytes")))).alias(
                "text_bytes"
            ),
        )

    return (
        targets.agg(*(compute_totals(top_n).alias(f"top_{top_n}") for top_n in cutoffs))
        .select(
            inline_rows(
                {"top_n": top_n, "totals": F.col(f"top_{top_n}")} for top_n in cutoffs
            )
        )
        .select("top_n", "totals.*")
    )


def watchlist_counts(reviews: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute ``review_count`` for each watchlist game that has reviews."""
    return count_by_game(filter_by_games(reviews, watchlist))


def missing_games(watchlist: DataFrame, df: DataFrame) -> DataFrame:
    """Return the watchlist rows whose game does not appear in ``df``."""
    matched_games = filter_by_games(df, watchlist).select("game").distinct()
    return watchlist.join(matched_games, "game", "left_anti")


def keyword_search(counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """For each keyword, find the games whose lowercased name contains it as a literal substring.

    A keyword without a match gets one row with a null game and a count of 0.
    """
    keyword_array = F.lit(sorted(set(keywords))).cast("array<string>")
    matches = checkpoint(
        counts.withColumn("name", F.lower("game")).select(
            F.explode(
                F.filter(keyword_array, lambda word: F.col("name").contains(word))
            ).alias("keyword"),
            "game",
            "review_count",
        )
    )
    unmatched = create_key_table(counts.sparkSession, keywords, "keyword").join(
        matches.select("keyword").distinct(), "keyword", "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True).fillna(
        {"review_count": 0}
    )
