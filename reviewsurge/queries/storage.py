"""Queries that write reviews in several storage layouts and read them back for verification.

Most lookups filter by game, time range or vote. Sorting files and partitioning by game enable
data skipping and partition pruning for these filters.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.operators import detection, selection
from reviewsurge.plans import retargeting, stages
from reviewsurge.queries import shared_sql as sql
from reviewsurge.schema import RAW_REVIEWS, REVIEW_ID
from reviewsurge.sources import parquet
from reviewsurge.sources.csv_files import read_csv, write_csv
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace

# One-month range for the time lookup: start inclusive, end exclusive.
LOOKUP_PERIOD = (datetime(2023, 5, 1, tzinfo=UTC), datetime(2023, 6, 1, tzinfo=UTC))


def _text_chars() -> Column:
    return F.zeroifnull(F.sum(F.length("review"))).alias("text_chars")


def _last_created() -> Column:
    return F.max("timestamp_created").alias("last_created")


def _union_with_tag(tag_col: str, dfs_by_tag: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def build_review_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the target games' English reviews as a table and partitioned by game; summarize both.

    Matching aggregates show that both layouts preserve the rows and game names.
    """
    raw_df = read_table(spark, sf_dir, "raw_reviews")
    counts_df = selection.count_by_game(selection.in_language(raw_df))
    target_games = selection.target_names(
        counts_df, read_table(spark, sf_dir, "watchlist")
    )
    workspace = Workspace.scratch(spark, "review-store")
    table_df = stages.store_reviews(
        selection.extract_targets(raw_df, target_games), workspace
    ).rows
    partitioned_df = spark.table(workspace.table_name(stages.REVIEWS_BY_GAME))

    agg_exprs = [
        _text_chars(),
        F.min("timestamp_created").alias("first_created"),
        _last_created(),
    ]
    summaries = {
        "table": detection.activity(table_df, ["game"], *agg_exprs),
        "by_game": detection.activity(partitioned_df, ["game"], *agg_exprs),
    }
    return _union_with_tag("layout", summaries)


BUILD_REVIEW_STORE_SQL = f"""
    WITH {sql.extract("raw_reviews")}
    SELECT unnest(['table', 'by_game']) AS layout, game, count(*) AS n_reviews,
           {sql.N_NEGATIVE} AS n_negative, coalesce(sum(length(review)), 0)::BIGINT AS text_chars,
           min(timestamp_created) AS first_created, max(timestamp_created) AS last_created
    FROM "extract" GROUP BY game
"""


def refresh_game_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write watchlist reviews partitioned by game, then rewrite focus games with the feed added.

    Other partitions are left untouched. Returns a per-game summary of the stored data.
    """
    raw_df = read_table(spark, sf_dir, "raw_reviews")
    watchlist_df = read_table(spark, sf_dir, "watchlist")
    output_path = Workspace.scratch(spark, "game-folders").path(stages.REVIEWS_BY_GAME)
    parquet.write_by_game(selection.filter_by_games(raw_df, watchlist_df), output_path)

    combined_df = raw_df.unionByName(
        read_table(spark, sf_dir, "review_feed").select(*raw_df.columns)
    )
    refreshed_df = selection.filter_by_games(
        combined_df, selection.focus_games(watchlist_df)
    )
    parquet.write_by_game(refreshed_df, output_path, keep_other_games=True)

    stored_df = parquet.read_by_game(spark, output_path, RAW_REVIEWS)
    return watchlist_df.join(
        detection.activity(stored_df, ["game"], _last_created()), "game", "right"
    )


REFRESH_GAME_FOLDERS_SQL = f"""
    WITH stored AS (
        SELECT {sql.RAW_COLUMNS}, focus FROM raw_reviews JOIN watchlist USING (game)
        UNION ALL
        SELECT {sql.RAW_COLUMNS}, focus FROM review_feed JOIN watchlist USING (game) WHERE focus
    )
    SELECT game, focus, count(*) AS n_reviews, {sql.N_NEGATIVE} AS n_negative,
           max(timestamp_created) AS last_created
    FROM stored GROUP BY game, focus
"""


def retarget_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the historical extract, update it to include the feed, and compare the two versions.

    The set of the 500 most-reviewed games can change, so appending new rows is not enough.
    """
    history_df = read_table(spark, sf_dir, "raw_reviews")
    combined_df = history_df.union(
        read_table(spark, sf_dir, "review_feed").select(*history_df.columns)
    )
    watchlist_df = read_table(spark, sf_dir, "watchlist")
    workspace = Workspace.scratch(spark, "retarget")
    retargeting.update_extract(history_df, watchlist_df, workspace)
    activity_before = retargeting.target_activity(workspace)
    retargeting.update_extract(combined_df, watchlist_df, workspace)
    return retargeting.compare_targets(
        activity_before, retargeting.target_activity(workspace)
    )


def _target_activity_sql(source: str) -> str:
    return f"""
        WITH {sql.extract(source)}
        SELECT game, count(language) AS n_rows, {sql.N_NEGATIVE} AS n_negative
        FROM targets LEFT JOIN "extract" USING (game) GROUP BY game"""


RETARGET_EXTRACT_SQL = f"""
    WITH fuller AS (SELECT * FROM raw_reviews UNION ALL SELECT {sql.RAW_COLUMNS} FROM review_feed),
    earlier AS ({_target_activity_sql("raw_reviews")}), later AS ({_target_activity_sql("fuller")})
    SELECT game,
           CASE WHEN earlier.n_rows IS NULL THEN 'added'
                WHEN later.n_rows IS NULL THEN 'dropped' ELSE 'kept' END AS status,
           coalesce(earlier.n_rows, 0) AS rows_before, coalesce(later.n_rows, 0) AS rows_after,
           coalesce(later.n_negative, 0) AS negative_after
    FROM earlier FULL JOIN later USING (game)
"""


def clustered_selective_reads(
    spark: SparkSession, sf_dir: str, period: tuple[datetime, datetime] = LOOKUP_PERIOD
) -> DataFrame:
    """Write all reviews sorted for data skipping, then summarize lookups by game, time and vote."""
    workspace = Workspace.scratch(spark, "lookups")
    table_name = workspace.table_name(stages.REVIEWS)
    path = workspace.path(stages.REVIEWS)
    stored_df = parquet.save_for_lookups(
        read_table(spark, sf_dir, "raw_reviews"), table_name, path
    )
    focus_games_df = selection.focus_games(read_table(spark, sf_dir, "watchlist"))
    lookups = {
        "game": selection.filter_by_games(stored_df, focus_games_df),
        "time": stored_df.filter(parquet.created_between(*period)),
        "vote": stored_df.filter(F.col("voted_up") == 0),
    }
    n_ids = F.count_distinct(REVIEW_ID).alias("n_ids")
    agg_exprs = [F.count("*").alias("n_rows"), n_ids, _text_chars()]
    return _union_with_tag(
        "lookup", {name: df.agg(*agg_exprs) for name, df in lookups.items()}
    )


CLUSTERED_SELECTIVE_READS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS lookup, count(*) AS n_rows, count(DISTINCT recommendationid) AS n_ids,
           coalesce(sum(length(review)), 0)::BIGINT AS text_chars
    FROM raw_reviews WHERE {condition}
    """
    for name, condition in {
        "game": "game IN (SELECT game FROM watchlist WHERE focus)",
        "time": f"{sql.CREATED_MONTH} = DATE '2023-05-01'",
        "vote": "voted_up = 0",
    }.items()
)


def csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all reviews to CSV and read them back; lossless except empty strings become null."""
    output_path = Workspace.scratch(spark, "csv-export").path("reviews_csv")
    write_csv(read_table(spark, sf_dir, "raw_reviews", spread=True), output_path)
    return read_csv(spark, output_path, RAW_REVIEWS)


CSV_ROUND_TRIP_SQL = """
    SELECT * REPLACE (
        nullif(game, '') AS game, nullif(language, '') AS language, nullif(review, '') AS review,
        nullif(steam_china_location, '') AS steam_china_location
    )
    FROM raw_reviews
"""
