"""Streaming merges where a late record can update or delete a review and retract a day's label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reviewsurge.operators import detection
from reviewsurge.plans.upkeep import CleanReviewTable, DayLabelTable
from reviewsurge.schema import REVIEW_FEED, REVIEW_ID
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming.base import StreamJob

# feed_id is unique, so it breaks all ties between versions of a review.
FEED_COPY_ORDER = ("timestamp_created", "timestamp_updated", "feed_id")

# Columns needed to label days. Review text is only checked for being blank, so it is not stored.
_COUNTED_COLUMNS = (REVIEW_ID, "game", "voted_up", *FEED_COPY_ORDER)


def _review_table(
    workspace: Workspace, name: str, columns: Sequence[str]
) -> CleanReviewTable:
    schema = StructType([REVIEW_FEED[column] for column in columns])
    return CleanReviewTable(workspace, name, schema, FEED_COPY_ORDER)


class CleanReviews(StreamJob):
    """Maintains a table of deduplicated, non-blank reviews from the feed."""

    name = "streamed_reviews"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._reviews = _review_table(
            workspace, self.name, [*_COUNTED_COLUMNS, "review"]
        )

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        self._reviews.merge(batch_df)
        self._reviews.copies.vacuum()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*_COUNTED_COLUMNS, "review").writeStream.foreachBatch(
            self._apply
        )

    def result(self) -> DataFrame:
        return self._reviews.read().select(
            REVIEW_ID,
            "feed_id",
            "game",
            "review",
            "voted_up",
            "created_at",
            "updated_at",
        )


class BombingDays(StreamJob):
    """Maintains the feed's bombing days, updated after each batch to reflect all data received."""

    name = "streamed_bombing_days"

    def __init__(
        self, workspace: Workspace, rule: detection.BombingRule = detection.DEFAULT_RULE
    ) -> None:
        super().__init__(workspace)
        self._reviews = _review_table(
            workspace, f"{self.name}/reviews", _COUNTED_COLUMNS
        )
        self._days = DayLabelTable(workspace, self._reviews, f"{self.name}/days", rule)

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        self._reviews.merge(batch_df)
        self._days.catch_up()
        self._days.vacuum()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*_COUNTED_COLUMNS, "review").writeStream.foreachBatch(
            self._apply
        )

    def result(self) -> DataFrame:
        bombing_days = detection.bombing_days(self._days.read())
        return bombing_days.select(
            *detection.GAME_DAY, "n_reviews", *detection.DAY_SCORES
        )
