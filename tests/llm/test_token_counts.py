"""Test token counts against full-text encoding with the tokenizers library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reviewsurge.llm import queries, token_counts
from reviewsurge.llm.documents import resolve_tokenizer_path
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [*" \n\t\r.,'<\xa0 　̸́\x1c\x85Σİ7", "'s", "the", "<|endoftext|>"]


def reference_token_counts(tokenizer_path, rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return sorted(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    )


@pytest.mark.parametrize("name", FILES)
def test_counts_tokens_in_edge_case_and_long_texts(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "many words, " * 50_000, "x" * 20_000]),
        (4, "one"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    counts_df = token_counts.count_tokens(docs, resolve_tokenizer_path(name))
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens") == reference_token_counts(
        resolve_tokenizer_path(name), rows
    )


@pytest.mark.parametrize("name", FILES)
def test_per_word_counting_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    counter = token_counts._TokenCounter(
        tokenizer.to_str(), token_counts.find_single_token_strings(tokenizer), True
    )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
    def check_token_count(text):
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert counter(pa.array([text]))[1].tolist() == [expected]

    check_token_count()


def test_single_token_fast_path_excludes_entries_unreachable_by_merges(spark, tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc Ġ Ċ".split())
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert token_counts.find_single_token_strings(tokenizer) == vocabulary.keys() - {
        "abc"
    }

    tokenizer.save(path := str(tmp_path / "tiny.json"))
    rows = [(1, "abc ab\nbc abc")]
    counts_df = token_counts.count_tokens(documents(spark, rows), path, keep=["doc_id"])
    assert values(counts_df) == reference_token_counts(path, rows)


def test_sample_documents_match_reference(spark, sample_tables):
    expected = reference_token_counts(
        resolve_tokenizer_path(queries.WORD_TOKENIZER), sample_rows(sample_tables)
    )
    actual = values(queries.document_token_counts(spark, sample_tables))
    assert actual == [(*row, row[2] > 2048) for row in expected]
