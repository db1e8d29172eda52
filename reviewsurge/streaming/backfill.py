"""Backfill a streaming job by replaying an existing table in chunks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.sources import files
from reviewsurge.streaming.base import StreamJob, read_landing_stream

SLICES = 3


def split_by_arrival(feed: DataFrame, n: int = SLICES) -> list[DataFrame]:
    """Split the feed into ``n`` consecutive ``received_at`` ranges, keeping ties in one chunk."""
    arrival_micros = F.unix_micros("received_at")
    first, last = feed.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if first is None:
        return [feed]
    bounds = [
        F.timestamp_micros(F.lit(first + (last + 1 - first) * i // n))
        for i in range(n + 1)
    ]
    received = F.col("received_at")
    return [
        feed.filter((received >= low) & (received < high))
        for low, high in pairwise(bounds)
    ]


def split_by_key(df: DataFrame, key: str, n: int = SLICES) -> list[DataFrame]:
    """Split ``df`` into ``n`` unordered chunks by key hash, keeping equal keys in one chunk."""
    return [df.filter(F.pmod(F.xxhash64(key), n) == bucket) for bucket in range(n)]


def backfill(job: StreamJob, chunks: Sequence[DataFrame]) -> DataFrame:
    """Append each chunk to the landing directory and process it, then return the job's output.

    The job stops after every chunk and resumes from its checkpoint, like a scheduled job.
    """
    landing_dir = job.workspace.path(f"landing/{job.name}")
    for chunk in chunks:
        chunk.write.parquet(landing_dir, mode="append")
        job.catch_up(read_landing_stream(chunk.sparkSession, landing_dir, chunk.schema))
    return job.result()


def backfill_files(
    job: StreamJob, df: DataFrame, num_batches: int = SLICES
) -> DataFrame:
    """Write one landing partition per ``file_name``, then run the job on all partitions.

    The file limit per trigger is chosen to produce roughly ``num_batches`` micro-batches.
    """
    landing_dir = job.workspace.path(f"landing/{job.name}")
    partitioned = df.withColumn("unit", F.md5("file_name")).hint("rebalance", "unit")
    partitioned.write.parquet(landing_dir, mode="append", partitionBy="unit")
    max_files = max(
        1, len(files.list_child_names(df.sparkSession, landing_dir)) // num_batches
    )
    job.catch_up(job.watch(landing_dir, max_files))
    return job.result()
