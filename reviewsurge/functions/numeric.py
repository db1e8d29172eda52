"""Comparisons, ratios and rounding that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsurge.functions.columns import as_column

# The last digits of a floating-point sum depend on summation order, so comparisons ignore
# differences below this tolerance.
TOLERANCE = 1e-9

# Wide enough for any product of a 64-bit value and a row count.
WIDE_INTEGER = "decimal(38,0)"


def exceeds(value: Column | str, threshold: float) -> Column:
    """Check whether the value exceeds the threshold by more than the tolerance; false for null."""
    return F.coalesce(as_column(value) > threshold + TOLERANCE, F.lit(False))


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that ties values that are equal when rounded to nine decimal places."""
    return F.floor(as_column(value) * 1e9 + 0.5)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if either operand is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide an integer by a count, rounding half away from zero.

    Integer arithmetic prevents an exact tie such as 201/200 from being evaluated as 1.00499...
    Returns null if the count is 0.
    """
    scale = 10**decimals
    dividend = as_column(numerator).cast(WIDE_INTEGER)
    divisor = F.nullif(as_column(denominator), F.lit(0)).cast(WIDE_INTEGER)
    scaled_abs = F.call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    return F.when(dividend < 0, -scaled_abs).otherwise(scaled_abs) / scale


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group's non-null values differ. Exact, unlike comparing stddev with 0."""
    return F.min(value) < F.max(value)
