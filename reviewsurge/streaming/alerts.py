"""Early warning: alert on the first feed event at which a day meets the review bombing rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reviewsurge.operators import detection
from reviewsurge.operators.cleaning import convert_timestamps
from reviewsurge.operators.detection import (
    DAY_COUNTS,
    DEFAULT_RULE,
    GAME_DAY,
    BombingRule,
)
from reviewsurge.operators.joins import join_skewed
from reviewsurge.operators.ranking import top_per_group, with_running_totals
from reviewsurge.plans.upkeep import DAILY_COUNTS_DDL
from reviewsurge.sources import files
from reviewsurge.sources.keyed_table import KeyedTable
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming.base import StreamJob

ARRIVAL_ORDER = ("received_at", "feed_id")

_COUNTS_DDL = (
    f"{DAILY_COUNTS_DDL}, last struct<received_at: timestamp, feed_id: bigint>"
)
_ALERTS_DDL = (
    "game string, day date, feed_id bigint, received_at timestamp, "
    "n_reviews bigint, n_negative bigint"
)


def find_first_breaches(
    events: DataFrame, daily_stats: DataFrame, rule: BombingRule
) -> DataFrame:
    """Return the first event per game and day at which the running counts trigger the rule.

    ``daily_stats`` holds each game's baseline and its daily counts including these events. Running
    totals are computed in chunks to handle skew, because a bombing can make up most of a batch.
    """
    final_stats = daily_stats.withColumnsRenamed(
        {name: f"final_{name}" for name in DAY_COUNTS}
    )
    key_sizes = daily_stats.select(*GAME_DAY, F.col("n_reviews").alias("size"))
    joined = join_skewed(
        events, final_stats, GAME_DAY, key_sizes=key_sizes, salt_by="feed_id"
    )
    counts = {
        name: F.col(f"final_{name}") - F.col(f"total_{name}") + F.col(f"running_{name}")
        for name in DAY_COUNTS
    }
    running = with_running_totals(
        joined, DAY_COUNTS, GAME_DAY, ARRIVAL_ORDER
    ).withColumns(counts)
    breaches = detection.compare_with_baseline(running).filter(rule.is_bombing())
    return top_per_group(breaches, 1, GAME_DAY, ARRIVAL_ORDER)


def _update_running_counts(prior_counts: DataFrame, events: DataFrame) -> DataFrame:
    """Return each day's updated counts and ``last`` arrival. Fails on out-of-order events."""
    arrival = F.struct(*ARRIVAL_ORDER).alias("arrival")
    combined = prior_counts.unionByName(
        events.select("*", arrival), allowMissingColumns=True
    )
    error_msg = F.format_string(
        "Deliveries for %s on %s are out of order", *map(_as_string, GAME_DAY)
    )
    last_arrival = F.when(F.min("arrival") <= F.max("last"), F.raise_error(error_msg))
    return combined.groupBy(*GAME_DAY).agg(
        *(F.sum(name).alias(name) for name in DAY_COUNTS),
        last_arrival.otherwise(F.max("arrival")).alias("last"),
    )


def _as_string(name: str) -> Column:
    return F.col(name).cast("string")


class EarlyWarning(StreamJob):
    """Emits at most one alert per game and day, using fixed baselines.

    The baselines are computed from ``history`` on the job's first run in a workspace. Batches must
    be in arrival order; row order within a batch does not matter. A batch fails if an event is not
    later than the last one counted for its game and day, since alerts cannot be retracted.
    """

    name = "early_warning"

    def __init__(
        self, workspace: Workspace, history: DataFrame, rule: BombingRule = DEFAULT_RULE
    ) -> None:
        super().__init__(workspace)
        self._rule = rule
        self._counts = self._table("counts", _COUNTS_DDL)
        self._alerts = self._table("alerts", _ALERTS_DDL)
        baselines_name = f"{self.name}/baselines"
        if not files.is_complete(workspace.spark, workspace.path(baselines_name)):
            stats = detection.game_baselines(
                detection.daily_activity(convert_timestamps(history))
            )
            workspace.store(baselines_name, stats.filter(F.col("std_reviews") > 0))
        self._baselines = workspace.load(baselines_name)

    def _table(self, table_name: str, schema_ddl: str) -> KeyedTable:
        path = self.workspace.path(f"{self.name}/{table_name}")
        return KeyedTable(
            self.workspace.spark, path, StructType.fromDDL(schema_ddl), GAME_DAY
        )

    def watch(self, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
        if max_files_per_batch is not None:
            raise ValueError(
                "Alerts need all files of a landing in one batch, so take no limit"
            )
        return super().watch(folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Counts are versioned by batch ID, so retries are idempotent."""
        events = detection.with_day(convert_timestamps(batch_df)).select(
            *GAME_DAY,
            *ARRIVAL_ORDER,
            F.lit(1).cast("bigint").alias("n_reviews"),
            F.col("voted_up").eqNullSafe(0).cast("bigint").alias("n_negative"),
        )
        prior_counts = self._counts.lookup(
            events.select(*GAME_DAY).distinct(), before=batch_id
        )
        self._counts.upsert(_update_running_counts(prior_counts, events), batch_id)
        candidate_days = checkpoint(self._suspect_days(batch_id))
        if not candidate_days.isEmpty():
            self._alerts.upsert(find_first_breaches(events, candidate_days, self._rule))
        self._counts.vacuum()
        self._alerts.vacuum()

    def _suspect_days(self, batch_id: int) -> DataFrame:
        """Return the batch's days that have no alert yet and now meet the volume threshold.

        Counts only increase, so events for all other days do not need to be sorted.
        """
        daily_stats = self._counts.changes([batch_id]).join(self._baselines, "game")
        spike_days = detection.compare_with_baseline(daily_stats).filter(
            self._rule.is_spike()
        )
        return spike_days.join(self._alerts.read(), list(GAME_DAY), "left_anti")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        projected = stream.select(*ARRIVAL_ORDER, *detection.ACTIVITY_COLUMNS)
        return projected.writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        return self._alerts.read()
