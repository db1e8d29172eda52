"""Tests for exact deduplication against a Python reference that groups by full text."""

from __future__ import annotations

import re
from collections import defaultdict

from reviewsurge.llm import exact_dedup
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    with_clashing_columns,
)

LONG_TEXT = "long text " * 100_000
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "a b c"),
    (21, "abc"),
    (22, "a\tb\nc"),
    (23, "a\xa0bc"),
    (24, LONG_TEXT + "x"),
    (25, LONG_TEXT + "y"),
    (26, LONG_TEXT + " y"),
    (27, "repeated row"),
    (27, "repeated row"),
    (27, "same id, other text"),
    (None, "a b c"),
    (None, "unnamed"),
    *((doc_id, "a crowd of copies") for doc_id in range(100, 400)),
]


def groups() -> list[list[tuple]]:
    """Group the rows by normalized text, with the retained row first in each group."""
    rows_by_text = defaultdict(list)
    for row in ROWS:
        rows_by_text[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return [
        sorted(rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        for rows in rows_by_text.values()
    ]


def test_assigns_every_row_to_its_duplicate_group(spark):
    actual = exact_dedup.find_duplicate_groups(
        with_clashing_columns(documents(spark, ROWS))
    )
    expected = [
        (row[0], rows[0][0], len(rows), row == rows[0])
        for rows in groups()
        for row in rows
    ]
    assert values(actual) == sort_nulls_first(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped = exact_dedup.drop_duplicates(docs)
    assert deduped.columns == docs.columns
    assert values(deduped, "doc_id", "text", "row") == sort_nulls_first(
        (*rows[0], "row") for rows in groups()
    )


def test_only_rows_with_matching_length_and_prefix_are_candidates(spark):
    docs = documents(spark, enumerate(["abcd1", "abcd2", "xbcd1", "abcd12"]))
    assert values(
        exact_dedup._find_candidate_ids(exact_dedup._compute_fingerprints(docs, " ", 4))
    ) == [0, 1]
