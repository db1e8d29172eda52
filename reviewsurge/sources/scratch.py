"""Materialize intermediate results so that they survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. The setting is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not (configured_dir or re.fullmatch(r"local(\[.*\])?", context.master)):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        context.setCheckpointDir(configured_dir or _create_temp_dir(spark))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def _create_temp_dir(spark: SparkSession) -> str:
    path = tempfile.mkdtemp(prefix="reviewsurge-")
    file_system, hadoop_path = resolve_hadoop_path(spark, f"file:{path}")
    file_system.deleteOnExit(hadoop_path)
    return path


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a unique scratch directory that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so that later reads benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, name)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame, preserving its partitions and the row order within them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, replacing: DataFrame | None = None) -> Iterator[DataFrame]:
    """Cache the input of an iterative fit while it runs. Spark recomputes any lost blocks.

    If ``rows`` derives from a cached DataFrame, pass that as ``replacing`` to unpersist it once
    ``rows`` is materialized.
    """
    rows.persist()
    try:
        if replacing is not None:
            rows.count()
            replacing.unpersist()
        yield rows
    finally:
        rows.unpersist()
