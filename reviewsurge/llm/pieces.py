"""SentencePiece n-best encoding and decoding.

A segmentation's score is the sum of its piece scores. Each text is split into words at boundaries
that no piece can span, so its lattice is a chain of word lattices and each distinct word is solved
once per batch. The n best paths can differ from the best path only in the n - 1 words with the
smallest gap between their top two scores, so A* searches only those words and remains exact.

For unigram models, the segmentations match SentencePiece's. For BPE models, SentencePiece returns
only one. Here, pieces that deviate from the merge rules are penalised, so the best path matches
that segmentation and the rest are its most likely variants. Unlike SentencePiece, this module does
not treat a literal U+2581 as a space, so every text round-trips exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.llm.arrays import (
    from_byte_buffer,
    split_and_dictionary_encode,
    to_byte_buffer,
    lengths_to_offsets,
)
from reviewsurge.llm.documents import Worker, add_columns, named, text_or_empty
from reviewsurge.llm.piece_lattice import Lattice
from reviewsurge.llm.piece_model import MergeRule, PieceModel

N_BEST = 4

EDIT_SCHEMA = "struct<start: int, length: int, ids: array<int>>"
ALTERNATIVE_SCHEMA = f"struct<score: double, edits: array<{EDIT_SCHEMA}>>"
ENCODING_SCHEMA = (
    f"ids array<int>, score double, alternatives array<{ALTERNATIVE_SCHEMA}>"
)


def encode(
    docs: DataFrame,
    model_path: str | Path,
    n_best: int = N_BEST,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the best segmentation's ``ids`` and ``score``, plus ``alternatives``, to every row.

    ``alternatives`` holds up to ``n_best - 1`` further segmentations in rank order. Each has a
    score and a list of edits to ``ids``, which ``segmentation_ids`` applies. Ties go to the path
    with the longer last piece. Null or empty text yields no ids and a score of 0. Texts are never
    truncated, duplicate rows are preserved, and empty input gives empty output. The columns in
    ``keep`` (all by default) are retained unless an output column has the same name.
    """
    model_broadcast = _broadcast_model(docs, model_path)
    return add_columns(
        docs,
        text_or_empty(),
        ENCODING_SCHEMA,
        lambda: _Encoder(PieceModel(*model_broadcast.value), n_best),
        keep,
    )


def segmentation_ids(rank: int) -> Column:
    """Return the token ids of the segmentation at zero-based ``rank``, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    if rank == 0:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["edits"]), "ids", apply_edit
    )


def decode(
    df: DataFrame,
    model_path: str | Path,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``decoded`` column with the exact text that the token ids in ``ids_col`` encode.

    Null and empty arrays decode to an empty string. Control pieces, null ids and out-of-vocabulary
    ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = _broadcast_model(df, model_path)
    decoded_df = add_columns(
        df,
        named(ids_col),
        "decoded binary",
        lambda: _Decoder(PieceModel(*model_broadcast.value)),
        keep,
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def encode_and_check(
    docs: DataFrame,
    model_path: str | Path,
    n_best: int = N_BEST,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``encode``, but add ``n_tokens`` and ``round_trip`` (whether ids decode to the text)."""
    model_broadcast = _broadcast_model(docs, model_path)

    def create_worker() -> Worker:
        model = PieceModel(*model_broadcast.value)
        encoder = _Encoder(model, n_best)
        decoder = _Decoder(model)

        def encode_batch(texts: pa.Array) -> list:
            ids, scores, alternatives = encoder(texts)
            (decoded,) = decoder(ids)
            round_trip_ok = pc.equal(decoded, texts.cast(decoded.type))
            return [ids.value_lengths(), ids, scores, alternatives, round_trip_ok]

        return encode_batch

    schema = f"n_tokens long, {ENCODING_SCHEMA}, round_trip boolean"
    return add_columns(docs, text_or_empty(), schema, create_worker, keep)


def _broadcast_model(df: DataFrame, path: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(tuple(PieceModel.load(path)))


class _Encoder:
    def __init__(self, model: PieceModel, n_best: int) -> None:
        self._model, self._n_best = model, n_best
        self._rule = MergeRule(model) if model.bpe_file else None
        non_start_positions = np.setdiff1d(
            np.arange(len(model.spellings)), model.spelling_offsets
        )
        self._separable = np.zeros((256, 256), bool)
        self._separable[:, np.arange(256) & 0xC0 != 0x80] = True
        self._separable[
            model.spellings[non_start_positions - 1],
            model.spellings[non_start_positions],
        ] = False

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, list, list]:
        data, offsets = to_byte_buffer(texts)
        if self._model.prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(self._model.prefix))
            offsets = offsets + lengths_to_offsets(non_empty)
        if not len(data):
            empty_lists = [[]] * len(texts)
            return (
                pa.array(empty_lists, pa.list_(pa.int32())),
                [0.0] * len(texts),
                empty_lists,
            )

        split_mask = self._separable.take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )
        words, word_ids, text_offsets = split_and_dictionary_encode(
            data, offsets, split_mask
        )
        lattice = Lattice(self._model, self._rule, words)
        word_tokens = pa.ListArray.from_arrays(
            lattice.best_offsets, lattice.best_pieces
        ).take(word_ids)
        token_offsets = word_tokens.offsets.to_numpy()

        scores, alternatives = [], []
        for start, end in pairwise(text_offsets):
            score = lattice.best_scores.take(word_ids[start:end]).sum()
            relative_offsets = token_offsets[start:end] - token_offsets[start]
            alternative_paths = self._alternatives(
                lattice, word_ids[start:end], relative_offsets
            )
            scores.append(score)
            alternatives.append(
                [(score - score_gap, edits) for score_gap, edits in alternative_paths]
            )
        return (
            pa.ListArray.from_arrays(token_offsets[text_offsets], word_tokens.values),
            scores,
            alternatives,
        )

    def _alternatives(
        self, lattice: Lattice, word_ids: np.ndarray, token_offsets: np.ndarray
    ) -> list[tuple[float, list[tuple]]]:
        """Return each alternative path's score gap and edits relative to the text's best path."""
        count = min(self._n_best - 1, len(word_ids))
        if count < 1:
            return []
        word_gaps = lattice.regrets.take(word_ids)
        candidates = np.flatnonzero(
            word_gaps <= np.partition(word_gaps, count - 1)[count - 1]
        )
        positions = np.sort(
            candidates[np.argsort(word_gaps[candidates], kind="stable")[:count]]
        )
        search_words = word_ids[positions].tolist()
        starts = token_offsets[positions].tolist()
        best_path = list(map(lattice.best, search_words))
        return [
            (
                score_gap,
                [
                    (start, len(old), new)
                    for start, old, new in zip(starts, best_path, path)
                    if new != old
                ],
            )
            for score_gap, path in islice(
                lattice.n_best(search_words, self._n_best), 1, None
            )
        ]


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._prefix = model.prefix
        offsets = np.append(model.spelling_offsets, model.spelling_offsets[-1])
        self._spellings = from_byte_buffer(model.spellings, offsets)

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        empty_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        data, offsets = to_byte_buffer(self._spellings.take(ids))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = from_byte_buffer(data, offsets[list_offsets])
        unprefixed = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return [pc.if_else(pc.starts_with(texts, self._prefix), unprefixed, texts)]
