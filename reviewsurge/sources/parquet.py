"""Parquet sinks and data layouts optimized for partition pruning and data skipping."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewsurge.functions.times import utc_day
from reviewsurge.sources import files

COMPRESSION = "snappy"

# Data skipping works per row group, so lookup tables use smaller row groups than the default.
LOOKUP_ROW_GROUP_BYTES = 8 << 20
YEAR = "created_year"
BUCKET_COLUMN = "shelf"
NUM_BUCKETS = 32

_ROW_GROUP_SIZE_OPTION = "parquet.block.size"

# Spark would read these partition values back as null, so they are escaped with a prefix, as are
# names that already start with the prefix.
NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")
PARTITION_VALUE_PREFIX = "~"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the path with Snappy Parquet and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table(df: DataFrame, name: str, path: str, **options: object) -> DataFrame:
    """Create or replace a catalog table, and return it.

    Its files are plain Snappy Parquet at ``path``, so one write also serves as the export.
    """
    # The catalog would resolve a relative path against its warehouse directory.
    options |= {
        "path": files.qualify_path(df.sparkSession, path),
        "compression": COMPRESSION,
    }
    df.write.saveAsTable(name, "parquet", "overwrite", **options)
    return df.sparkSession.table(name)


def cluster_by(
    df: DataFrame, keys: Sequence[Column | str], ties: Sequence[Column] = ()
) -> DataFrame:
    """Range-partition and sort by the keys, so that Parquet statistics enable data skipping.

    The source partition ID is the last range key, which splits even a heavily skewed key.
    If ``ties`` gives a tie-breaking order, each key stays in one partition instead, so a window
    over the keys in that order needs no extra shuffle or sort. The caller must then keep the
    number of rows per key small.
    """
    if ties:
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys, *ties)
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, "_source")
        .drop("_source")
        .sortWithinPartitions(*keys)
    )


def save_for_lookups(
    reviews: DataFrame,
    name: str,
    path: str,
    row_group_bytes: int = LOOKUP_ROW_GROUP_BYTES,
) -> DataFrame:
    """Create or replace a table of raw reviews for lookups by vote, creation time and game.

    The table is partitioned by vote and ``created_year``. Each partition is sorted by game and
    time, so a row group covers few games and its statistics let lookups for other games skip it.
    """
    partition_columns = ["voted_up", YEAR]
    reviews_with_year = reviews.withColumn(
        YEAR, _year_partition(F.col("timestamp_created"))
    )
    clustered_df = cluster_by(
        reviews_with_year, [*partition_columns, "game", "timestamp_created"]
    )
    return save_table(
        clustered_df,
        name,
        path,
        partitionBy=partition_columns,
        **{_ROW_GROUP_SIZE_OPTION: row_group_bytes},
    )


def created_between(start: datetime, end: datetime) -> Column:
    """Build a ``[start, end)`` filter that prunes a ``save_for_lookups`` table by year."""
    first = F.lit(math.ceil(start.timestamp()))
    last = F.lit(math.ceil(end.timestamp()) - 1)
    partition_filter = F.col(YEAR).between(
        _year_partition(first), _year_partition(last)
    )
    return partition_filter & F.col("timestamp_created").between(first, last)


def _year_partition(unix_seconds: Column) -> Column:
    """Return the UTC year, clamping null and out-of-range times to the 32-bit Unix time range."""
    clamped_seconds = F.least(F.greatest(unix_seconds, F.lit(0)), F.lit(2**32))
    return F.year(utc_day(F.timestamp_seconds(clamped_seconds)))


def bucket_by_game(
    df: DataFrame, sort_columns: Sequence[str] = (), ties: Sequence[Column] = ()
) -> DataFrame:
    """Add each game's bucket ID as ``shelf``, and cluster by bucket, game and ``sort_columns``."""
    return cluster_by(
        df.withColumn(BUCKET_COLUMN, _bucket_id("game")),
        [BUCKET_COLUMN, "game", *sort_columns],
        ties,
    )


def write_bucketed(
    df: DataFrame, path: str, sort_columns: Sequence[str] = (), *, shelved: bool = False
) -> None:
    """Write the rows of any number of games for ``read_bucketed``, overwriting existing output.

    Games are hashed into a fixed number of buckets, each sorted by game and ``sort_columns``.
    Set ``shelved`` if the input is already bucketed, to write it without reclustering.
    """
    bucketed_df = df if shelved else bucket_by_game(df, sort_columns)
    bucketed_df.write.option(_ROW_GROUP_SIZE_OPTION, LOOKUP_ROW_GROUP_BYTES).parquet(
        path, mode="overwrite", partitionBy=BUCKET_COLUMN, compression=COMPRESSION
    )


def read_bucketed(
    spark: SparkSession, path: str, schema_ddl: str, games: Sequence[str]
) -> DataFrame:
    """Read the given games with ``schema_ddl``, scanning only their buckets and row groups."""
    bucket_ids = spark.range(1, numPartitions=1).select(_bucket_ids(games)).first()[0]
    df = spark.read.schema(f"{schema_ddl}, {BUCKET_COLUMN} int").parquet(path)
    predicate = F.col(BUCKET_COLUMN).isin(bucket_ids) & F.col("game").isin(list(games))
    return df.filter(predicate).drop(BUCKET_COLUMN)


def _bucket_id(game: Column | str) -> Column:
    return F.pmod(F.hash(game), F.lit(NUM_BUCKETS))


def _bucket_ids(games: Sequence[str]) -> Column:
    return F.array_distinct(
        F.transform(F.lit(list(games)).cast("array<string>"), _bucket_id)
    )


def write_by_game(df: DataFrame, path: str, *, keep_other_games: bool = False) -> None:
    """Write Parquet partitioned by game.

    The whole target is overwritten, unless ``keep_other_games`` limits that to the games in ``df``.
    Rebalancing writes a small game to one file and splits a large game across many tasks.
    """
    game = F.col("game")
    needs_prefix = game.isin(*NULL_PARTITION_VALUES) | game.startswith(
        PARTITION_VALUE_PREFIX
    )
    partition_value = F.when(
        needs_prefix, F.concat(F.lit(PARTITION_VALUE_PREFIX), game)
    ).otherwise(game)
    (
        df.withColumn("game", partition_value)
        .hint("rebalance", "game")
        .write.option(
            "partitionOverwriteMode", "dynamic" if keep_other_games else "static"
        )
        .parquet(path, mode="overwrite", partitionBy="game", compression=COMPRESSION)
    )


def read_by_game(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_by_game``. A filter on ``game`` prunes partitions.

    The schema is required because Spark would otherwise infer a name like 0712 as a number.
    """
    partition_value = F.col("game")
    unprefixed = F.substr(partition_value, F.lit(len(PARTITION_VALUE_PREFIX) + 1))
    game = F.when(
        partition_value.startswith(PARTITION_VALUE_PREFIX), unprefixed
    ).otherwise(partition_value)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .withColumn("game", game)
        .select(*schema.names)
    )
