"""Test suffix arrays, and repeated-passage removal against a sliding-window reference."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewsurge.llm import queries
from reviewsurge.llm.repeated_passages import remove_repeated_passages
from reviewsurge.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    random_text,
    sample_rows,
    with_clashing_columns,
)


def cut(rows: list[tuple], length: int) -> list[tuple]:
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], sort_key)
    results = []
    for (doc_id, _), (sort_key, text) in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < sort_key:
                removal_mask[start : start + length] = b"\1" * length
        deduped_text = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                deduped_text,
            )
        )
    return sort_nulls_first(results)


def make_overlapping_texts() -> list[tuple]:
    rng = random.Random(3)
    passage, line, phrase = (random_text(rng, count) for count in (80, 14, 7))
    digits = "".join(rng.choices("0123456789", k=150))
    texts = [
        f"{random_text(rng, 12)} {passage} {random_text(rng, 5)}" for _ in range(25)
    ]
    texts += [
        f"{rng.choice(digits)} {phrase} {random_text(rng, 4)}" for _ in range(150)
    ]
    texts += [
        f"{line}\n" * 40 + random_text(rng, 9) + line,
        f"x{line}y{line}z",
        line,
        line,
    ]
    texts += [
        digits,
        f"a{digits[:49]}b",
        f"c{digits[:50]}d",
        digits[100:] + digits[:50],
    ]
    texts += [
        "a" * 100_000,
        "a" * 70,
        "\0" * 90,
        "\0" * 60,
        "ab" * 200,
        "ba" * 30,
        "é" * 40,
    ] * 2
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    ids = rng.sample(range(-1000, -1), len(texts))
    duplicate_row = (500, random_text(rng, 30))
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (None, passage),
        (-2000, line * 9),
    ]
    return [*zip(ids, texts), *edge_cases]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(b"\0\1ab\xff"), st.booleans()), min_size=1),
    st.data(),
)
def test_suffix_and_lcp_arrays_match_brute_force(flagged_bytes, data):
    text = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array([flag for _, flag in flagged_bytes])
    depth = data.draw(st.integers(1, len(text) + 1))
    byte_array = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(byte_array, depth, mask)
    assert sorted(suffix_array) == list(np.flatnonzero(mask))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(byte_array, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("length", "hot_documents"), [(50, 1 << 20), (50, 3), (17, 20)]
)
def test_removes_repeated_passages_with_and_without_hot_keys(
    spark, length, hot_documents
):
    rows = make_overlapping_texts()
    docs = with_clashing_columns(documents(spark, rows))
    result_rows = remove_repeated_passages(
        docs, length, 20_000, hot_documents
    ).collect()
    actual = [
        (row[0], row[1], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_nulls_first(actual) == cut(rows, length)


def test_sample_documents_match_reference(spark, sample_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in cut(sample_rows(sample_tables), 50)
    ]
    assert values(queries.repeated_passage_report(spark, sample_tables)) == expected
