"""Skew-resistant group operations that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def set_bit_positions(mask: Column) -> Column:
    """Return the positions of the set bits in a 64-bit mask."""
    positions = F.sequence(F.lit(0), F.lit(MASK_BITS - 1))
    return F.filter(positions, lambda position: F.getbit(mask, position) == 1)


def with_group_aggregates(
    input_df: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: str,
    having: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window function.

    Groups are partially aggregated in each task. The aggregates are joined back on the keys and a
    salt derived from ``salt_by``. They are replicated only for the salts that occur, so small
    groups incur no overhead. Adaptive query execution can split the join further.

    Drops rows with a null key and groups for which the aggregate ``having`` is not true.
    ``input_df`` is evaluated twice.
    """
    salted_df = input_df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(MASK_BITS)))
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.bit_or(bit_mask(F.col("_salt"))).alias("_salts"),
        (F.lit(True) if having is None else having).alias("_wanted"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    replicated_df = aggregated_df.filter("_wanted").select(
        *keys, *totals, F.explode(set_bit_positions(F.col("_salts"))).alias("_salt")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would pick a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop("_salt")


def filter_shared_keys(
    input_df: DataFrame, keys: Sequence[str], *, salt_by: str, **totals: Column
) -> DataFrame:
    """Apply ``with_group_aggregates``, keeping only groups with more than one row."""
    return with_group_aggregates(
        input_df, keys, salt_by=salt_by, having=F.count("*") > 1, **totals
    )


def assign_tiles(input_df: DataFrame, partition_by: str) -> DataFrame:
    """Add ``host_part`` and ``guest_part`` so that each host-guest pair shares exactly one tile.

    Each row needs an ``is_host`` flag and its group's ``host_parts`` and ``guest_parts`` counts.
    Rows are hash-partitioned on their own side and replicated to every partition of the other.
    """

    def explode_partition_ids(side: str, is_own_side: Column) -> Column:
        num_partitions = F.col(f"{side}_parts")
        own_partition = F.array(F.pmod(F.xxhash64(partition_by), num_partitions))
        return F.explode(
            F.when(is_own_side, own_partition).otherwise(
                F.sequence(F.lit(0), num_partitions - 1)
            )
        )

    with_host_part = input_df.withColumn(
        "host_part", explode_partition_ids("host", F.col("is_host"))
    )
    return with_host_part.withColumn(
        "guest_part", explode_partition_ids("guest", ~F.col("is_host"))
    )
