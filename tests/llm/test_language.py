"""Test language identification against a reference n-gram classifier and on held-out data."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
import regex

from reviewsurge.llm import language, queries
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)

LABELED = [
    (100, "the quick brown fox jumps over the lazy dog and then the other one", "en"),
    (
        101,
        "der schnelle braune Fuchs springt über den faulen Hund und dann weiter",
        "de",
    ),
    (
        101,
        "der schnelle braune Fuchs springt über den faulen Hund und dann weiter",
        "de",
    ),
    (102, "zzz zzz unlabeled", None),
    (103, None, "xx"),
]


def top_ngrams(text: str, size: int) -> list[str]:
    counts = Counter(
        padded[start : start + length]
        for padded in (f" {word} " for word in regex.findall(r"\p{L}+", text.lower()))
        for length in (1, 2, 3)
        for start in range(len(padded) - length + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(text: str | None, profiles: dict[str, list[str]], size: int) -> tuple:
    ngrams = top_ngrams(text or "", size)
    penalty = max(map(len, profiles.values()))
    if not ngrams:
        return "und", 0

    def rank_distance(lang: str) -> int:
        ranks = {ngram: rank for rank, ngram in enumerate(profiles[lang])}
        return sum(
            abs(ranks[g] - rank) if g in ranks else penalty
            for rank, g in enumerate(ngrams)
        )

    best_lang = min(sorted(profiles), key=rank_distance)
    return best_lang, pytest.approx(
        1 - rank_distance(best_lang) / (penalty * len(ngrams))
    )


def test_fit_profiles_ranks_ngrams_of_labeled_texts(spark):
    docs = with_clashing_columns(documents(spark, LABELED, "lang"))
    assert language.fit_profiles(docs, profile_size=50) == {
        "de": top_ngrams(LABELED[1][1], 50),
        "en": top_ngrams(LABELED[0][1], 50),
    }


def test_predicts_nearest_profile_using_full_text(spark):
    profiles = {lang: top_ngrams(text, 80) for _, text, lang in LABELED[:2]}
    texts = [
        *EDGE_CASE_TEXTS,
        "über den Hund",
        "the other dog " * 500 + "und dann der Hund " * 20_000,
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    actual = values(
        language.identify_languages(docs, profiles, 30), "doc_id", "lang_pred", "score"
    )
    assert actual == [
        (doc_id, *nearest(text, profiles, 30)) for doc_id, text in enumerate(texts)
    ]
    assert actual[-1][1] == "de"


def test_filter_drops_texts_matching_no_profile(spark):
    rows = [
        *LABELED[:2],
        (1, "the other dog", None),
        (2, "日本語のテキスト", None),
        (3, "42", "en"),
    ]
    docs = with_clashing_columns(documents(spark, rows, "lang"))
    filtered_df = language.filter_by_language(docs, language.fit_profiles(docs))
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [1, 100, 101]


def test_accuracy_on_held_out_documents(spark, sample_tables):
    labels = {doc_id: lang for doc_id, _, lang in sample_rows(sample_tables, "lang")}
    predictions = (
        queries.document_language_report(spark, sample_tables)
        .filter("held_out")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row.doc_id for row in predictions} == held_out_ids
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
