"""Running counts in Spark's state store. Each micro-batch upserts only the changed counts."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reviewsurge.operators import detection, selection
from reviewsurge.operators.cleaning import convert_timestamps
from reviewsurge.plans.upkeep import DAILY_COUNTS_DDL
from reviewsurge.schema import ENGLISH, RAW_REVIEWS
from reviewsurge.sources.keyed_table import KeyedTable
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming.base import StreamJob


class CountJob(StreamJob):
    """A streaming aggregation by ``keys``, upserted into a table with the schema ``columns``."""

    keys: tuple[str, ...]
    columns: str

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = StructType.fromDDL(self.columns)
        self._counts = KeyedTable(
            workspace.spark, workspace.path(self.name), schema, self.keys
        )

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Compute the counts over the entire stream."""

    def _apply(self, changed_counts: DataFrame, _: int) -> None:
        self._counts.upsert(changed_counts)
        self._counts.vacuum()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(stream).writeStream.outputMode("update")
        return update_writer.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._counts.read()


class GameCounts(CountJob):
    """Counts English reviews per game. Other rows count under a null key to track the total."""

    name = "streamed_game_counts"
    input_schema = RAW_REVIEWS
    keys = ("game",)
    columns = "game string, review_count bigint"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        game_key = F.when(F.col("language") == ENGLISH, F.col("game"))
        return selection.count_by_game(stream.select(game_key.alias("game")))

    def result(self) -> DataFrame:
        return super().result().dropna(subset="game")

    def rows_read(self) -> int:
        """Return the total number of rows read across all runs."""
        return self._counts.read().agg(F.zeroifnull(F.sum("review_count"))).first()[0]


class DailyActivity(CountJob):
    """Counts total and negative feed events per game and UTC creation date."""

    name = "streamed_daily_activity"
    keys = detection.GAME_DAY
    columns = DAILY_COUNTS_DDL

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return detection.daily_activity(convert_timestamps(stream))
