"""Test subword segmentation against exhaustive enumeration and the SentencePiece library."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reviewsurge.llm import pieces, queries
from reviewsurge.llm.documents import resolve_tokenizer_path
from reviewsurge.llm.piece_model import IRREGULAR_PENALTY, PieceModel
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)

# Appending these bytes to a model file sets its type to unigram without changing its vocabulary.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


def segmentations(
    model: PieceModel, text: str, n_best: int
) -> list[tuple[float, list[int]]]:
    ids, (score,), (alternatives,) = pieces._Encoder(model, n_best)(pa.array([text]))
    results = [(score, ids[0].as_py())]
    for alternative_score, edits in alternatives:
        results.append((alternative_score, ids[0].as_py()))
        for start, length, replacement_ids in reversed(edits):
            results[-1][1][start : start + length] = replacement_ids
    return results


@settings(max_examples=100, deadline=None)
@given(text=st.text("the ring.é", min_size=1, max_size=12), n_best=st.integers(1, 9))
def test_n_best_matches_exhaustive_search(model, library, text, n_best):
    @cache
    def enumerate_paths(suffix: str) -> list[tuple[int, ...]]:
        ids_by_end = {
            end: library.piece_to_id(suffix[:end]) for end in range(1, len(suffix) + 1)
        }
        known_ids = {
            end: piece
            for end, piece in ids_by_end.items()
            if not library.is_unknown(piece)
        }
        paths = [
            (piece, *tail)
            for end, piece in known_ids.items()
            for tail in enumerate_paths(suffix[end:])
        ]
        return paths if suffix else [()]

    @cache
    def score_path(ids: tuple[int, ...]) -> float:
        if len(ids) == 1 and library.id_to_piece(ids[0]) == "▁":
            return model.scores[ids[0]]
        penalty = IRREGULAR_PENALTY * (
            library.encode(library.decode(list(ids)))[-1] != ids[-1]
        )
        return (
            model.scores[ids[-1]] - penalty + (score_path(ids[:-1]) if ids[1:] else 0)
        )

    scores = {ids: score_path(ids) for ids in enumerate_paths(library.normalize(text))}
    actual = segmentations(model, text, n_best)
    assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
        :n_best
    ]
    assert all(scores[tuple(ids)] == score for score, ids in actual)
    assert len({tuple(ids) for _, ids in actual}) == len(actual)


def test_unigram_n_best_matches_sentencepiece(model_path, tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(
        model_path.read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    model = PieceModel.load(path)
    processor = SentencePieceProcessor(model_file=str(path))
    for text in ("hello world", "unbelievable segmentation", "déjà vu, again"):
        actual = [ids for _, ids in segmentations(model, text, 5)]
        assert actual == processor.nbest_encode_as_ids(text, 5)


def test_encoding_matches_sentencepiece_and_round_trips(model, library):
    encoder = pieces._Encoder(model, 2)
    decoder = pieces._Decoder(model)
    piece_strategy = st.integers(0, len(library) - 1).map(library.decode)
    text_strategy = st.lists(
        piece_strategy | st.text(max_size=3) | st.text(" \n\ra▁;")
    ).map("".join)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def check_encoding(texts):
        ids, _, _ = encoder(pa.array(texts))
        assert decoder(ids)[0].to_pylist() == [text.encode() for text in texts]
        for actual_ids, text in zip(ids.to_pylist(), texts):
            assert actual_ids == library.encode(text) or "▁" in text

    check_encoding()


def test_segmentations_of_edge_case_and_long_texts_round_trip(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, "some words " * 300_000, "a" * 5000]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    encoded_df = pieces.encode(docs, model_path, n_best=3)
    # The three empty texts and the whitespace and symbol texts have fewer than three segmentations.
    for rank, expected_count in [(0, len(texts)), (2, len(texts) - 5)]:
        selected_df = encoded_df.withColumn(
            "ids", pieces.segmentation_ids(rank)
        ).dropna(subset="ids")
        round_trip_df = pieces.decode(selected_df, model_path).selectExpr(
            "decoded = coalesce(text, '') AS same"
        )
        assert values(round_trip_df) == [True] * expected_count


def test_decode_handles_null_special_and_invalid_ids(spark, model_path, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [None, [], [library.bos_id(), word_id, None, -1, 10**6], [lead_byte_id]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded = values(pieces.decode(ids_df, model_path, keep=["doc_id"]))
    assert decoded == list(enumerate(["", "", "the", "�"]))


def test_sample_documents_match_sentencepiece(spark, sample_tables, library):
    actual = values(
        queries.piece_encodings(spark, sample_tables), "doc_id", "ids", "round_trip"
    )
    rows = sorted(sample_rows(sample_tables))
    assert actual == [(doc_id, library.encode(text), True) for doc_id, text in rows]
