"""Integration tests for the predefined queries and the corpus pipeline."""

from __future__ import annotations

import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reviewsurge.llm import queries, query_sql
from reviewsurge.sources.scratch import stage
from tests.comparison import assert_same_rows, values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.plans import UNSCALABLE_OPERATORS, find_operators, recorded_plans
from tests.test_executor_loss import simulate_executor_loss

QUERIES = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function)
    and "sf_dir" in inspect.signature(function).parameters
]


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_documents, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql_after_executor_loss(spark, sample_tables, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(
            connection.sql(getattr(query_sql, f"{query.__name__.upper()}_SQL"))
        )
    with recorded_plans() as plans:
        result_df = plans.add(query(spark, sample_tables))
    assert find_operators(plans, UNSCALABLE_OPERATORS) == []
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicate_documents, queries.secret_report, queries.mixing_schedule],
)
def test_no_python_runs_on_executors(spark, sample_tables, query):
    with recorded_plans() as plans:
        plans.add(query(spark, sample_tables))
    assert (
        find_operators(
            plans, ["Python", "Pandas", "Arrow", "RDD", *UNSCALABLE_OPERATORS]
        )
        == []
    )


def test_empty_input_returns_no_rows(spark, sample_tables, tmp_path):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}").empty_table(), tmp_path / name
        )

    def collect_rows(query) -> list:
        return query(spark, str(tmp_path)).collect()

    with ThreadPoolExecutor() as pool:
        assert (
            list(pool.map(collect_rows, [*QUERIES, corpus_pipeline.run])) == [[]] * 11
        )


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    duplicate_row = (50, "a repeated row", "en", "web")
    rows = [(doc_id, text, "en", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        duplicate_row,
        duplicate_row,
        (None, "no id", None, "web"),
        (51, "very long " * 100_000, "en", "web"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None,) * 4], "lang", "source")
    )
    language_filtered, exact_deduped, near_deduped, mixed, encoded = (
        values(transform(spark, docs, ""), "doc_id")
        for _, transform in corpus_pipeline.STAGES
    )

    assert language_filtered == [None, 4, 5, *range(7, 13), 50, 50, 51]
    assert exact_deduped == [None, *range(3, 13), 50, 51]
    assert near_deduped == [None, None, *range(5), *range(6, 13), 50, 50, 51]
    assert set(range(4, 13)) <= set(mixed) and set(mixed).isdisjoint([0, 1, 2, 3, 51])
    assert encoded == values(docs, "doc_id")


def test_pipeline_produces_expected_output_at_each_stage(spark):
    rng = random.Random(4)
    clean_texts = {doc_id: random_text(rng, 100) for doc_id in range(120)}
    dirty_texts = {
        200: None,
        201: "404 - 500",
        202: f"{clean_texts[1]}\n",
        203: f"{clean_texts[2]} and more",
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id % 9 == 0 else "xx",
            "small" if doc_id < 20 else None,
        )
        for doc_id, text in [
            *clean_texts.items(),
            *dirty_texts.items(),
            (3, clean_texts[3]),
        ]
    ]
    docs = input_df = with_clashing_columns(documents(spark, rows, "lang", "source"))
    ids_by_stage = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = stage(transform(spark, docs, ""), name)
        ids_by_stage.append(values(docs, "doc_id"))

    language_filtered, exact_deduped, near_deduped, mixed, encoded = ids_by_stage
    assert language_filtered == sorted([*clean_texts, 3, 202, 203])
    assert exact_deduped == sorted({*clean_texts, 202, 203} - {1})
    assert near_deduped == sorted({*clean_texts, 202} - {1})
    assert sum(doc_id < 20 for doc_id in mixed) > 0.35 * len(mixed)
    assert len(mixed) == pytest.approx(0.8 * len(near_deduped), abs=2)
    assert encoded == mixed
    assert set(values(docs, "round_trip")) == {True}
