"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that emits one row per mapping of column names to expressions or literals.

    Selected from a global aggregate, it gives a report a fixed set of rows even for empty input.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))
