"""Build the tables for the exploratory report and the per-game dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.functions.numeric import ratio_or_zero
from reviewsurge.functions.times import utc_day
from reviewsurge.operators import detection, profiling, selection
from reviewsurge.sources.parquet import read_bucketed, write_bucketed
from reviewsurge.sources.scratch import checkpoint, stage
from reviewsurge.sources.tables import create_key_table
from reviewsurge.sources.workspace import Workspace

GAME_STORE = "dashboard/reviews"

# Columns used in the exploratory reports, in addition to creation time and text length.
EXPLORED_COLUMNS = (
    "game",
    "voted_up",
    "votes_up",
    "weighted_vote_score",
    "author_num_reviews",
    "author_playtime_at_review",
)


def explore(
    df: DataFrame, focus_games: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Profile all clean reviews, build time series for the focus games, and write each report.

    The text column is scanned once to compute its length; all reports use a staged copy without it.
    """
    columns = ["created_at", "review_length", *EXPLORED_COLUMNS]
    staged = stage(profiling.replace_text_with_length(df).select(*columns), "measured")
    focus_reviews = selection.filter_by_games(staged, focus_games)
    daily_counts = checkpoint(detection.daily_activity(focus_reviews))
    return workspace.store_reports(
        "exploration",
        {
            "overview": profiling.overview(staged),
            "sentiment": profiling.sentiment_ratio(staged),
            "text_and_playtime": profiling.text_playtime_stats(staged),
            "top_games": selection.top_games(selection.count_by_game(staged)),
            "correlations": profiling.correlations(staged),
            "focus_months": detection.monthly_activity(focus_reviews),
            "focus_days": detection.timelines(daily_counts),
            "focus_spikes": detection.rank_spikes(daily_counts),
        },
    )


def build_dashboard(
    clean_reviews: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Write ``games`` (the sorted game list with totals) and each game's daily ``timelines``.

    Reviews with a null creation time are included in the totals but excluded from the timelines.
    """
    group_keys = ["game", utc_day("created_at").alias("day")]
    daily_counts = checkpoint(
        detection.activity(clean_reviews.dropna(subset="game"), group_keys)
    )
    return workspace.store_reports(
        "dashboard",
        {
            "games": profiling.game_kpis(daily_counts),
            "timelines": detection.timelines(daily_counts.dropna(subset="day")),
        },
    )


def store_for_game_lookups(
    clean_reviews: DataFrame, workspace: Workspace, *, shelved: bool = False
) -> None:
    """Write all clean reviews bucketed by game, to minimize the data ``look_up_games`` scans.

    Set ``shelved`` for the output of ``cleaning.deduplicate_and_cluster``, which is already sorted.
    """
    write_bucketed(
        clean_reviews, workspace.path(GAME_STORE), ["created_at"], shelved=shelved
    )


def look_up_games(games: Sequence[str], workspace: Workspace) -> DataFrame:
    """Return the daily timeline of each requested game, with its totals on every row.

    Reads only three columns from the matching row groups. A game with no activity gets a single
    row with a null day.
    """
    spark = workspace.spark
    schema = "game string, created_at timestamp, voted_up int"
    reviews = read_bucketed(spark, workspace.require(GAME_STORE), schema, games)
    timelines = detection.timelines(detection.daily_activity(reviews))
    game_window = Window.partitionBy("game")
    total, negative = (
        F.sum(col_name).over(game_window) for col_name in detection.DAY_COUNTS
    )
    return (
        create_key_table(spark, games)
        .join(timelines, "game", "left")
        .fillna({"n_reviews": 0, "n_negative": 0, "is_spike": False})
        .withColumns(
            {"total_reviews": total, "total_neg_rate": ratio_or_zero(negative, total)}
        )
    )
