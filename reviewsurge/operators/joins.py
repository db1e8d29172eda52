"""Joins that broadcast a table only after checking its row count, and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits are in rows; the tables they apply to hold keys and a few numbers, never review text.
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 250_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table of up to ``max_rows``. Joins shuffle larger ones."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def _filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str,
    max_broadcast_rows: int,
    rows_per_salt: int,
) -> DataFrame:
    if keys.count() <= max_broadcast_rows:
        lookup = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
        conditions = [
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
        ]
        return df.join(F.broadcast(lookup), conditions, how)

    # A struct join key is null-safe in its fields. The salt only assigns a row to a task, so the
    # source partition ID is sufficient, and it can spread even duplicate rows across tasks.
    join_key = F.struct(*keys.columns).alias("_key")
    keyed = df.select("*", join_key, F.spark_partition_id().alias("_origin"))
    key_sizes = df.groupBy(join_key).agg(F.count("*").alias("size"))
    lookup = keys.select(join_key).distinct()
    joined = _join_salted(
        keyed, lookup, ["_key"], key_sizes, "_origin", how, rows_per_salt
    )
    return joined.drop("_key", "_origin")


def keep_matching(
    df: DataFrame,
    keys: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, using a null-safe semi join.

    A small ``keys`` table is broadcast, so ``df`` is not shuffled. A large one uses a salted join,
    which first counts the rows per key in ``df``. ``keys`` is evaluated twice.
    """
    return _filter_by_keys(df, keys, "left_semi", max_broadcast_rows, rows_per_salt)


def drop_matching(
    df: DataFrame,
    keys: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the rows that ``keep_matching`` excludes, using a null-safe anti join."""
    return _filter_by_keys(df, keys, "left_anti", max_broadcast_rows, rows_per_salt)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    key_sizes: DataFrame,
    salt_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, handling key skew.

    A small lookup is broadcast. Otherwise each hot key gets salt buckets in proportion to its size:
    its rows are distributed by a hash of ``salt_by``, and its lookup row is replicated for every
    bucket. ``key_sizes`` holds the join keys and their row counts in ``size``.
    """
    join_keys = list(join_keys)
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), join_keys, how)
    return _join_salted(df, lookup, join_keys, key_sizes, salt_by, how, rows_per_salt)


def _join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    key_sizes: DataFrame,
    salt_by: str,
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    hot_keys = F.broadcast(
        key_sizes.filter(F.col("size") > rows_per_salt)
        .orderBy(F.desc("size"), *join_keys)
        .limit(MAX_BROADCAST_ROWS)
        .select(*join_keys, F.ceil(F.col("size") / rows_per_salt).alias("_parts"))
    )
    n_salts = F.coalesce("_parts", F.lit(1))
    salted = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
