"""Test the trigram-indexed secret scan against a full scan that runs every rule on every text."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewsurge.llm import queries
from reviewsurge.llm.secret_scan import RULES, find_secrets
from reviewsurge.llm.trigram_index import build_index, search
from reviewsurge.llm.trigram_queries import (
    ALWAYS,
    AllOf,
    AnyOf,
    Query,
    required_trigrams,
)
from reviewsurge.sources.scratch import stage
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    sample_rows,
    with_clashing_columns,
)

# All credentials below are synthetic test data.
TEXTS = [
    "😀 İ é PassWord\" = 'hunter2hunter2' and API_KEY:abcdefgh, apikey=short",
    "token: secret: abcdefghij and passwd=12345678",
    f"AKIA{'A1' * 6} AKIASHORT akia{'a' * 20}",
    f"{'ab12' * 8} {'f' * 31} {'F' * 40} token={'0' * 64}",
    "-----BEGIN RSA PRIVATE KEY----- Authorization: Bearer " + "x" * 20,
    f"ghp_{'z' * 36} xoxb-{'1' * 12} sk_live_{'q' * 20} AIza{'y' * 35}",
    f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9} ftp://name:word@host.example",
    "word " * 200_000 + "secret=at-the-very-end",
    "token=abcdefghi " * 3000,
]

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return sorted(spans, key=lambda span: span[1])


def all_spans(text: str) -> list[tuple]:
    return base_spans(text) + [
        (rule.kind, *match.span())
        for rule in RULES[3:]
        for match in re.finditer(rule.pattern, text, re.ASCII)
    ]


def matches_query(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("ab_?c", AnyOf((AllOf(("ab_", "b_c")), "abc"))),
        ("abc.*(def|ghi)", AllOf(("abc", AnyOf(("def", "ghi"))))),
        ("[0-9a-f]{32,}", ALWAYS),
        ("abc|x", ALWAYS),
        ("(abc)*", ALWAYS),
        (r"abc\p{L}", ALWAYS),
        ("[a[b]cde]", ALWAYS),
    ],
)
def test_derives_trigram_query_from_regex(pattern, query):
    assert required_trigrams(pattern) == query


def combined(parts: st.SearchStrategy) -> st.SearchStrategy:
    quantifiers = st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{4,5}"])
    return st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.lists(parts, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds("(?:{}){}".format, parts, quantifiers),
    )


@settings(max_examples=200, deadline=None)
@given(
    st.recursive(st.sampled_from("a Bc def [ab] [^a] . é".split()), combined), st.data()
)
def test_trigram_prefilter_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert matches_query(required_trigrams(pattern), text)


def test_index_search_returns_only_matching_documents(spark):
    docs = documents(
        spark, [(-70, "ABCD"), (3, "abc bc"), (63, "bcd xabc"), (64, "xyz"), (9, "")]
    )
    matches_df = search(
        build_index(docs), {"both": AllOf(("abc", "bcd")), "one": "xyz"}
    )
    assert values(matches_df) == [(-70, ["both"]), (63, ["both"]), (64, ["one"])]


@pytest.mark.parametrize("stored_index", [False, True])
def test_finds_all_secret_spans(spark, stored_index):
    rows = [
        *enumerate(TEXTS + EDGE_CASE_TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[1]),
        (None, TEXTS[2]),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    secrets_df = find_secrets(
        docs, index=stage(build_index(docs), "index") if stored_index else None
    )
    expected = {
        (doc_id, *span) for doc_id, text in rows for span in all_spans(text or "")
    }
    assert {span[1] for span in expected} == {rule.kind for rule in RULES}
    assert values(secrets_df) == sort_nulls_first(expected)


def test_sample_documents_match_reference(spark, sample_tables):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = [build_expected_row(*row) for row in sample_rows(sample_tables)]
    assert values(queries.secret_report(spark, sample_tables)) == sorted(expected)
