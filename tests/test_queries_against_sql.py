"""Test that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewsurge.queries import Query, all_queries
from tests.comparison import assert_same_rows, run_sql
from tests.plans import UNSCALABLE_OPERATORS, find_operators, recorded_plans


def sql_of(query: Query) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


@pytest.mark.parametrize("query", list(filter(sql_of, all_queries().values())))
def test_query_matches_reference_sql(
    spark, sample_tables, awkward_tables, empty_tables, query
):
    def assert_matches_sql(data_dir: str) -> None:
        try:
            assert_same_rows(
                plans.add(query(spark, data_dir)), run_sql(data_dir, sql_of(query))
            )
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    with recorded_plans() as plans, ThreadPoolExecutor() as pool:
        list(
            pool.map(assert_matches_sql, [sample_tables, awkward_tables, empty_tables])
        )
    assert find_operators(plans, UNSCALABLE_OPERATORS) == []
