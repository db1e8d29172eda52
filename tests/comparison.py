"""Helpers to inspect Spark results and compare them with DuckDB queries over the same files."""

from __future__ import annotations

import io
import math
import threading
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewsurge.schema import TABLES

_STDOUT_LOCK = threading.Lock()


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output, including per-operator details."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    columns = columns or tuple(df.columns)
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    tables = [
        actual.toArrow(),
        expected.toArrow() if isinstance(expected, DataFrame) else expected,
    ]
    left, right = map(_normalize_table, tables)
    assert left.schema == right.schema, f"{left.schema}\n!=\n{right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (left, right)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}\n!=\n{expected_row}"
