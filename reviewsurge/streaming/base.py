"""Shared streaming job logic: the landing directory source, checkpointing, and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reviewsurge.schema import REVIEW_FEED
from reviewsurge.sources.workspace import Workspace


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that incrementally update the workspace output ``name`` from a stream.

    The checkpoint is also stored in the workspace, so a new instance on the same workspace resumes
    where the last one stopped. No job sets a watermark: reviews arrive years late and still count.
    """

    name: str
    input_schema: StructType = REVIEW_FEED

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    def watch(self, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a landing directory as a stream with this job's input schema."""
        return read_landing_stream(
            self.workspace.spark, folder, self.input_schema, max_files_per_batch
        )

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink. Reprocessing a batch must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job, with a trigger such as ``processingTime="5 minutes"``."""
        checkpoint_dir = self.workspace.path(f"progress/{self.name}")
        writer = self.writer(stream).option("checkpointLocation", checkpoint_dir)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
