"""Deduplicate and clean raw reviews into one typed row per review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from reviewsurge.functions.columns import inline_rows
from reviewsurge.functions.numeric import has_multiple_values
from reviewsurge.functions.text import is_blank
from reviewsurge.functions.times import seconds_to_timestamp
from reviewsurge.operators.joins import keep_matching
from reviewsurge.operators.ranking import top_per_group
from reviewsurge.schema import FLAG_COLUMNS, RAW_REVIEWS, REVIEW_ID
from reviewsurge.sources.parquet import BUCKET_COLUMN, bucket_by_game
from reviewsurge.sources.scratch import checkpoint, stage

COPY_TIMES = ("timestamp_created", "timestamp_updated")

# Order duplicates by creation time, then update time, with all remaining columns as tie-breakers
# so that deduplication is deterministic.
COPY_ORDER = (
    *COPY_TIMES,
    *(name for name in RAW_REVIEWS.names if name not in (REVIEW_ID, *COPY_TIMES)),
)

# Hash buckets per shuffle partition for hot key detection. Small buckets cannot overload a task,
# so they are never treated as skewed, regardless of their relative size.
BUCKETS_PER_PARTITION = 16
SMALL_BUCKET_ROWS = 10_000

# Nearly always null, and excluded from the clean table.
UNUSED_COLUMN = "steam_china_location"

# Maps epoch-second columns to the timestamp columns that replace them.
INSTANT_COLUMNS = {
    "author_last_played": "author_last_played_at",
    "timestamp_created": "created_at",
    "timestamp_updated": "updated_at",
}

# Maps measures to their z-score columns.
STANDARDIZED_COLUMNS = {
    "author_playtime_forever": "playtime_forever_norm",
    "author_num_reviews": "num_reviews_norm",
    "weighted_vote_score": "weighted_score_norm",
    "votes_up": "votes_up_norm",
    "votes_funny": "votes_funny_norm",
}


def drop_null_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews with null text. Blank text is kept."""
    return reviews.filter(F.col("review").isNotNull())


def drop_blank_text(reviews: DataFrame) -> DataFrame:
    """Keep only reviews whose text contains characters other than space separators."""
    return reviews.filter(~is_blank("review"))


def first_copies(
    reviews: DataFrame,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = COPY_ORDER,
    by: Sequence[str] = (REVIEW_ID,),
) -> DataFrame:
    """Deduplicate on ``by`` (default: review id), keeping the first row by ``order``, nulls last.

    Null keys are treated as equal. Pass only the required ``columns``: sort keys after the last of
    them cannot change the result, so they are neither read nor shuffled.
    """
    columns = list(columns or reviews.columns)
    value_cols = set(columns) - set(by)
    if value_cols <= set(order):
        order = order[: max(map(order.index, value_cols), default=0) + 1]
    deduped = top_per_group(reviews, 1, by, [F.asc_nulls_last(name) for name in order])
    return deduped.select(*columns)


def convert_timestamps(reviews: DataFrame) -> DataFrame:
    """Replace any epoch-second columns with timestamp columns, preserving column order."""
    return reviews.select(
        *(
            (
                seconds_to_timestamp(name).alias(INSTANT_COLUMNS[name])
                if name in INSTANT_COLUMNS
                else name
            )
            for name in reviews.columns
        )
    )


def distinct_reviews(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = COPY_ORDER,
    by: Sequence[str] = (REVIEW_ID,),
) -> DataFrame:
    """Deduplicate, drop blank reviews and convert timestamps, optionally selecting raw ``columns``.

    Deduplication runs first, so a review whose first record is blank is dropped even if a later
    one has text. All text is shuffled; use ``select_deduplicated_measures`` if it is not needed.
    """
    columns = list(columns or raw.columns)
    deduped = first_copies(raw, list(dict.fromkeys([*columns, "review"])), order, by)
    return convert_timestamps(drop_blank_text(deduped).select(*columns))


def deduplicate_and_cluster(raw: DataFrame) -> DataFrame:
    """Return ``distinct_reviews`` clustered by game and creation time, shuffling the text once.

    Duplicates with equal sort keys up to and including the game are co-located and ranked locally.
    Records superseded on those keys may be in other partitions, so a key-only pass finds them
    first. Each gets a tombstone: a blank record that sorts ahead of it, so that both are dropped.
    """
    game_index = COPY_ORDER.index("game")
    before_game = COPY_ORDER[:game_index]
    after_game = COPY_ORDER[game_index + 1 :]
    records = _deduplicate_hot_ids(raw)
    tombstones = stage(
        _find_superseded_keys(records, [*before_game, "game"]), "tombstones"
    )
    combined = records.unionByName(tombstones, allowMissingColumns=True)

    sort_keys = [*before_game, REVIEW_ID]
    order = ["_tombstone", *after_game]
    bucketed = bucket_by_game(
        combined, sort_keys, ties=[F.asc_nulls_last(name) for name in order]
    )
    return distinct_reviews(
        bucketed,
        [*raw.columns, BUCKET_COLUMN],
        order,
        by=[BUCKET_COLUMN, "game", *sort_keys],
    )


def _find_superseded_keys(copies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the id and ``keys`` of each record that sorts after a duplicate on ``keys`` alone."""
    rank = F.rank().over(
        Window.partitionBy(REVIEW_ID).orderBy(*map(F.asc_nulls_last, keys))
    )
    return copies.select(REVIEW_ID, *keys, (rank > 1).alias("_tombstone")).filter(
        "_tombstone"
    )


def _deduplicate_hot_ids(raw: DataFrame) -> DataFrame:
    """Deduplicate ids that have enough duplicates to cause partition skew.

    Rows are counted per hash bucket rather than per id to keep the result small. All ids in buckets
    over twice the mean size go through ``first_copies``, which prunes them before its shuffle.
    """
    n_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = BUCKETS_PER_PARTITION * n_partitions
    bucket = F.pmod(F.xxhash64(REVIEW_ID), F.lit(n_buckets))
    bucket_sizes = dict(raw.groupBy(bucket).count().collect())
    skew_threshold = max(2 * sum(bucket_sizes.values()) / n_buckets, SMALL_BUCKET_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not hot_buckets:
        return raw
    deduped = stage(first_copies(raw.filter(bucket.isin(hot_buckets))), "hot-ids")
    return raw.filter(~bucket.isin(hot_buckets)).union(deduped)


def select_deduplicated_measures(
    raw: DataFrame, measures: Sequence[Column | str]
) -> DataFrame:
    """Select narrow ``measures`` for each of the ``distinct_reviews`` without shuffling the text.

    Only ids, timestamps, the measures and a blank-text flag are shuffled. This resolves every id
    whose earliest records agree on those values. The few conflicts are re-read and fully ranked.
    """
    payload = F.struct(is_blank("review").alias("_blank"), *measures).alias("outcome")
    time_keys = [
        key for name in COPY_TIMES for key in (F.isnull(name).cast("long"), F.col(name))
    ]
    # Take the minimum and maximum payload among each id's earliest records.
    bounds = raw.groupBy(REVIEW_ID).agg(
        F.min(F.struct(*time_keys, payload))["outcome"].alias("outcome"),
        F.max(F.struct(*map(F.bitwise_not, time_keys), payload))["outcome"].alias(
            "rival"
        ),
    )
    conflict = F.when(F.col("outcome") != F.col("rival"), F.struct(REVIEW_ID)).alias(
        "contested"
    )
    staged = stage(bounds.select("outcome", conflict), "first-copies")
    conflict_rows = keep_matching(
        raw, staged.filter(F.isnotnull("contested")).select("contested.*")
    )
    deduped = staged.filter(F.isnull("contested")).select("outcome")
    deduped = deduped.union(first_copies(conflict_rows).select(payload)).select(
        "outcome.*"
    )
    return convert_timestamps(deduped.filter(~F.col("_blank")).drop("_blank"))


def standardize(
    df: DataFrame, columns: Mapping[str, str] = STANDARDIZED_COLUMNS
) -> DataFrame:
    """Add table-wide z-scores; null where the sample standard deviation is zero or undefined.

    The moments are computed in a scalar subquery, which reuses any shuffle that produced ``df``.
    """
    moments = (
        F.struct(
            F.avg(name).alias("mean"),
            F.when(has_multiple_values(name), F.stddev_samp(name)).alias("deviation"),
        ).alias(name)
        for name in columns
    )
    z_scores = {
        target: F.try_divide(
            F.col(name) - F.col("_moments")[name]["mean"],
            F.col("_moments")[name]["deviation"],
        )
        for name, target in columns.items()
    }
    return (
        df.withColumn("_moments", df.agg(F.struct(*moments)).scalar())
        .withColumns(z_scores)
        .drop("_moments")
    )


def clean_reviews(
    raw: DataFrame, metrics: DataQualityMetrics | None = None
) -> DataFrame:
    """Build the clean table: deduplicated, non-blank reviews with timestamps and five z-scores."""
    if metrics:
        raw = raw.observe(metrics.of_rows, *_quality_metric_exprs())
    deduped = first_copies(
        raw, [name for name in RAW_REVIEWS.names if name != UNUSED_COLUMN]
    )
    if metrics:
        deduped = deduped.observe(metrics.of_ids, F.count(REVIEW_ID).alias("n_ids"))
    return standardize(convert_timestamps(drop_blank_text(deduped)))


class DataQualityMetrics:
    """Metrics observed while the output of ``clean_reviews`` is written, with no extra scan."""

    # Defaults for empty input, where Spark removes the observed metrics from the plan.
    OF_NO_ROWS = dict.fromkeys(
        ["rows_before", "n_blank", "n_null_text", "n_duplicates"], 0
    )

    def __init__(self) -> None:
        self.of_rows = Observation()
        self.of_ids = Observation()

    def figures(self) -> dict[str, int]:
        """Return total, blank, null-text and duplicate row counts. Null ids count as duplicates."""
        counts = self.of_rows.get
        return {
            **counts,
            "n_duplicates": counts["rows_before"] - self.of_ids.get["n_ids"],
        }


def _quality_metric_exprs() -> list[Column]:
    return [
        F.count("*").alias("rows_before"),
        F.count_if(is_blank("review")).alias("n_blank"),
        F.count_if(F.col("review").isNull()).alias("n_null_text"),
    ]


def quality_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicates, blank text and rows cleaning would keep and remove.

    Record order matters only for ids with both blank and non-blank records, so only their rows
    are ranked. All other ids are counted without shuffling their text.
    """
    counts_by_id = raw.groupBy(REVIEW_ID).agg(*_quality_metric_exprs())
    is_mixed = F.col("n_blank").between(1, F.col("rows_before") - 1)
    counts = checkpoint(
        counts_by_id.groupBy(
            is_mixed.alias("mixed"), F.when(is_mixed, F.col(REVIEW_ID)).alias("id")
        ).agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_before", "n_blank", "n_null_text")
            ),
            F.count(REVIEW_ID).alias("n_ids"),
            F.count_if(F.col("n_blank") == 0).alias("n_never_blank"),
        )
    )
    mixed_rows = keep_matching(
        raw, counts.filter("mixed").select(F.col("id").alias(REVIEW_ID))
    )
    n_mixed_retained = (
        distinct_reviews(mixed_rows, [REVIEW_ID]).agg(F.count("*")).scalar()
    )

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name))

    return counts.agg(
        sum_or_zero("rows_before").alias("rows_before"),
        (sum_or_zero("rows_before") - sum_or_zero("n_ids")).alias("n_duplicates"),
        sum_or_zero("n_blank").alias("n_blank"),
        sum_or_zero("n_null_text").alias("n_null_text"),
        (sum_or_zero("n_never_blank") + n_mixed_retained).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def count_flag_values(
    reviews: DataFrame, flags: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Count the 0, 1, null and other values in each flag column."""
    counts = reviews.agg(
        *(
            F.struct(
                F.count_if(F.col(flag) == 0).alias("n_zero"),
                F.count_if(F.col(flag) == 1).alias("n_one"),
                F.count_if(F.col(flag).isNull()).alias("n_null"),
                F.count_if(~F.col(flag).isin(0, 1)).alias("n_other"),
            ).alias(flag)
            for flag in flags
        )
    )
    return (
        counts.select(
            inline_rows({"flag": flag, "tally": F.col(flag)} for flag in flags)
        )
        .select("flag", "tally.*")
        .withColumn("is_binary", F.col("n_other") == 0)
    )
