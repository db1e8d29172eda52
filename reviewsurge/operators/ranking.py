"""Top-N queries, row numbers and running totals that never send an unbounded group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.sources.scratch import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id() puts the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def top_rows(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits at most ``n`` rows.

    Spark warns about the unpartitioned window, but it only ever receives those ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def top_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark applies the limit before the shuffle too, so a huge group arrives as ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a table of any size and add a global 1-based row number as ``position``.

    Rows are numbered within each range partition, then offset by the sizes of earlier partitions.
    The checkpoint fixes the range boundaries, which Spark would resample on each evaluation.
    """
    numbered = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_index = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return numbered.withColumn(
        "position", F.lit(list(offsets))[partition_id] + row_index
    ).drop("_id")


def with_running_totals(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each group's cumulative sum as ``running_<column>`` and total as ``total_<column>``.

    Groups are split across evenly sized range partitions. A row's running total is the cumulative
    sum within its partition plus the group's total from earlier partitions, so a group of any size
    is distributed across tasks.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_part"), *by)
        )
    )
    group_window = Window.partitionBy(*(F.col("_slice")[name] for name in by)).orderBy(
        "_slice._part"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in columns
            ),
            *(F.sum(name).over(full_window).alias(f"total_{name}") for name in columns),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        partitioned.join(offsets, "_slice").withColumns(running_totals).drop("_slice")
    )
