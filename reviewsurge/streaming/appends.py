"""Stateless streaming jobs that append each row to a Parquet directory exactly once."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reviewsurge.models.text_model import TextModel
from reviewsurge.operators.selection import extract_targets
from reviewsurge.schema import CSV_RECORDS, FILE_LISTING, RAW_REVIEWS, REVIEW_ID
from reviewsurge.sources.csv_download import read_records
from reviewsurge.sources.csv_records import parse_records
from reviewsurge.sources.parquet import COMPRESSION
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming.base import StreamJob

# File paths are collected to the driver, so batches are always capped. Extra files are deferred.
CSV_FILES_PER_BATCH = 10_000


class AppendJob(StreamJob):
    """Derives each output row from one input row. The sink's metadata log prevents duplicates."""

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = self.transform(stream).writeStream.format("parquet")
        return sink.options(
            path=self.workspace.path(self.name), compression=COMPRESSION
        )

    def result(self) -> DataFrame:
        return self.workspace.spark.read.parquet(self.workspace.path(self.name))


class ExtractReviews(AppendJob):
    """Parses incoming CSV records and appends the English reviews of the given games."""

    name = "streamed_extract"
    input_schema = CSV_RECORDS

    def __init__(self, workspace: Workspace, games: DataFrame) -> None:
        super().__init__(workspace)
        self._games = games

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_targets(parse_records(stream), self._games)

    def result(self) -> DataFrame:
        return self.workspace.spark.read.schema(RAW_REVIEWS).parquet(
            self.workspace.path(self.name)
        )


class ExtractCsvFiles(StreamJob):
    """Like ``ExtractReviews``, but for raw CSV downloads. Files must land atomically.

    The stream only lists new file paths. The batch CSV reader then loads them, so large files
    are still split. Each micro-batch writes to its own directory, which a retry overwrites.
    """

    name = "streamed_csv_extract"
    input_schema = FILE_LISTING

    def __init__(self, workspace: Workspace, games: DataFrame) -> None:
        super().__init__(workspace)
        self._games = games

    def watch(self, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
        reader = self.workspace.spark.readStream.format("binaryFile").schema(
            self.input_schema
        )
        return reader.load(
            folder, maxFilesPerTrigger=max_files_per_batch or CSV_FILES_PER_BATCH
        )

    def _apply(self, new_files: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in new_files.collect()]:
            reviews = parse_records(read_records(self.workspace.spark, *paths))
            target_reviews = extract_targets(reviews, self._games)
            self.workspace.store(f"{self.name}/batch={batch_id}", target_reviews)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("path").writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.workspace.spark.read.parquet(self.workspace.path(self.name)).drop(
            "batch"
        )


class ScoreReviews(AppendJob):
    """Uses a saved model to score every feed event with non-blank text."""

    name = "streamed_scores"

    def __init__(self, workspace: Workspace, model: TextModel) -> None:
        super().__init__(workspace)
        self._model = model

    def transform(self, stream: DataFrame) -> DataFrame:
        scored = self._model.score(stream)
        return scored.select("feed_id", REVIEW_ID, "game", "probability", "prediction")
