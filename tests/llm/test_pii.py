"""Test rule-based PII spans against reference regexes, and weak supervision on synthetic data."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewsurge.llm import label_model, pii, queries
from reviewsurge.llm.pii_candidates import PII_PATTERNS, candidates
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)


def digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def is_card(span: str) -> bool:
    luhn_terms = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(span)))
    )
    return (
        12 <= len(digits(span)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}

# All names, addresses and numbers below are synthetic test data.
PARTS = [
    *"ab@.+- ()_0179é",
    "x@y.z",
    "255.",
    "256.",
    "1.2.3.4",
    "4111111111111111",
    "+1 555 0100",
]
EXPECTED = {
    "😀 mail ann@example.org or 10.0.0.255": ["ann@example.org", "10.0.0.255"],
    "an address of signs alone: -@-.-": ["-@-.-"],
    "version 1.2.3.4 is certain all the same": ["1.2.3.4"],
    "call +1 (555) 555-0100 or (555) 555-0199": ["+1 (555) 555-0100", "(555) 555-0199"],
    "my ssn is 078-05-1120; I was born 1990-02-03": ["078-05-1120", "1990-02-03"],
    "transfer to GB82 WEST 1234 5698 7654 32": ["GB82 WEST 1234 5698 7654 32"],
    "write to ann [at] example [dot] org": ["ann [at] example [dot] org"],
    "ask Maria Schmidt, who lives at 12 Example Street": [
        "Maria Schmidt",
        "12 Example Street",
    ],
    "order 1234567890123 of release 2020-01-02, under the General Public License": [],
    "Plain Words here, and 300.1.2.3456": [],
}


def base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PARTS)).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        span[:3] for span in candidates(text, PII_PATTERNS) if span.certain
    ] == base_spans(text)


def test_labeler_votes_add_spans_without_flagging_non_pii_numbers(spark):
    long_runs = [
        "a" * 500_000 + "@",
        "1" * 200_000,
        "+1" + " " * 200_000,
        "Ab" * 100_000 + " Ab",
    ]
    texts = [*EXPECTED, *EDGE_CASE_TEXTS, *long_runs]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    rows = pii.detect_pii(docs, keep=["text", "spans"]).collect()
    assert len(rows) == len(texts)
    for text, spans in rows:
        assert [text[span.start : span.end] for span in spans] == EXPECTED.get(text, [])


def make_text_with_pii(rng: random.Random) -> tuple[str, str]:
    """Return (text, span) for a synthetic text containing one PII span and one hard negative."""
    choice, randint = rng.choice, rng.randint
    date = f"{randint(1950, 2005)}-{randint(1, 12):02}-{randint(1, 28):02}"
    name, first_name = (random_text(rng, 1).title() for _ in range(2))
    context, span = choice(
        [
            (choice(["call", "or"]), f"({randint(200, 999)}) 555-01{randint(10, 99)}"),
            ("born on", date),
            ("ssn", f"{randint(100, 665)}-{randint(10, 99)}-{randint(1000, 9999)}"),
            (
                choice(["lives at", "near"]),
                f"{randint(1, 999)} {name} {choice(['Road', 'Lane'])}",
            ),
            ("with", f"{choice(['Anna', 'Pierre'])} {name}"),
            ("dear", f"{first_name} {name}"),
        ]
    )
    hard_negative = choice(
        [f"release {date}", f"order {randint(10**9, 10**10)}", f"{name} Museum", date]
    )
    return (
        f"{random_text(rng, 9)} {hard_negative} {random_text(rng, 9)} {context} {span}.",
        span,
    )


def test_span_model_precision_and_recall_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(doc_id, *make_text_with_pii(rng)) for doc_id in range(1200)]
    model = pii.fit_span_model(
        pii.apply_labelers(documents(spark, rows[:800], "planted"))
    )
    held_out_df = pii.apply_labelers(
        documents(spark, rows[800:], "planted"), ["text", "planted"]
    )
    is_correct = [
        text[span.start : span.end] == expected_span
        for text, expected_span, spans in pii.classify_spans(
            held_out_df, model
        ).collect()
        for span in spans
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95
    assert sum(is_correct) / 400 >= 0.95


def make_synthetic_votes(accuracies: list[float]) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    y_true = rng.choice([-1, 1], size=(40_000, 1))
    accuracy_draws, coverage_draws = rng.random((2, len(y_true), len(accuracies)))
    return (
        np.where(accuracy_draws < accuracies, y_true, -y_true) * (coverage_draws < 0.7),
        y_true.ravel(),
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    accuracies = [0.95, 0.85, 0.7, 0.6]
    patterns, counts = np.unique(
        make_synthetic_votes(accuracies)[0], axis=0, return_counts=True
    )
    assert label_model.estimate_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_outperforms_majority_vote_on_held_out_spans():
    votes, y_true = make_synthetic_votes([0.97, 0.62, 0.62, 0.62, 0.8])
    patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)
    soft_labels = label_model.compute_soft_labels(
        patterns, label_model.estimate_accuracies(patterns, counts)
    )
    margins = votes[30_000:] @ label_model.fit_classifier(patterns, soft_labels, counts)
    majority_accuracy = np.mean(
        (votes[30_000:].sum(axis=1) > 0) == (y_true[30_000:] > 0)
    )
    assert np.mean((margins > 0) == (y_true[30_000:] > 0)) > majority_accuracy + 0.05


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
    assert values(queries.pii_report(spark, sample_tables)) == sorted(expected)
