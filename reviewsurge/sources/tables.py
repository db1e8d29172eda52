"""Readers for the input tables of a data directory, and helpers for small lookup lists."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewsurge.schema import TABLES
from reviewsurge.sources import files

MAX_LIST_VALUES = 10_000

# Minimum on-disk size that justifies a separate text-processing task.
MIN_BYTES_PER_TEXT_TASK = 1 << 20

# Approximate size of a row group with one million reviews.
ROW_GROUP_BYTES = 64 << 20


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a required Parquet path. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(files.require(spark, path))


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Set ``spread`` before parsing or tokenizing; see ``repartition_if_small``.
    """
    path = f"{folder}/{name}.parquet"
    df = read_parquet(spark, path, TABLES[name])
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table read directly from ``path`` for expensive per-row processing.

    Spark cannot split a row group, so a small table in few files would leave most cores idle
    without repartitioning. Larger tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list(islice(files.data_file_sizes(df.sparkSession, path), num_cores))
    num_row_groups = sum(size // ROW_GROUP_BYTES + 1 for size in file_sizes)
    num_partitions = min(num_cores, sum(file_sizes) // MIN_BYTES_PER_TEXT_TASK)
    if num_partitions < 2 * num_row_groups or not file_sizes:
        return df
    # Hash partitioning by row index avoids the sort that round-robin repartitioning requires.
    return df.repartition(num_partitions, "_metadata.row_index")


def create_key_table(
    spark: SparkSession, values: Iterable[str], column: str = "game"
) -> DataFrame:
    """Create a single-column DataFrame of the distinct ``values``."""
    return spark.createDataFrame(
        pa.table({column: pa.array(sorted(set(values)), pa.string())})
    )


def read_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the distinct non-empty lines of a text file, without normalizing them."""
    return (
        spark.read.text(files.require(spark, path))
        .filter("value != ''")
        .distinct()
        .toDF(column)
    )


def collect_distinct_values(
    df: DataFrame, column: str, limit: int = MAX_LIST_VALUES
) -> list[str]:
    """Collect the sorted, distinct non-null values of a small lookup table, such as stop words."""
    rows = df.select(column).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"The list of {column} values has more than {limit} rows")
    return sorted({row[0] for row in rows} - {None})
