"""Timestamp conversion and UTC date bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsurge.functions.columns import as_column

SECONDS_PER_DAY = 86_400

# A timestamp is a signed 64-bit count of microseconds.
MAX_UNIX_SECONDS = (2**63 - 1) // 1_000_000


def seconds_to_timestamp(unix_seconds: Column | str) -> Column:
    """Convert Unix seconds to a timestamp, returning null for out-of-range values."""
    seconds = as_column(unix_seconds)
    in_range = seconds.between(-MAX_UNIX_SECONDS, MAX_UNIX_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
