"""The pieces and scores of a SentencePiece model, as arrays that tasks can search."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from reviewsurge.llm.arrays import from_byte_buffer, lengths_to_offsets

SPACE_MARK = "\u2581"

# SentencePiece scores a character without a piece this far below the worst piece.
UNKNOWN_PENALTY = 10.0

# With a BPE model, this is lost by each piece in which the merges would not end the text so far.
IRREGULAR_PENALTY = 1000.0
PAIR_CACHE_SIZE = 1_048_573

# Part of no piece, so nothing merges across it.
BARRIER = "\U0010ffff"

# A normaliser that changes anything at all changes one of these characters or spaces.
PROBE_TEXT = " A  \ufb01\te\u0301\n\uff21 "


class PieceModel(NamedTuple):
    """Arrays by piece id, and a trie that reads the pieces' bytes from last to first.

    The child of trie node n for the byte b is node ``base[n] + b``, if that one's parent is n.
    ``bpe_file`` is the content of the model's file if it is a BPE model, and otherwise empty.
    """

    bpe_file: bytes
    prefix: bytes
    spellings: np.ndarray
    spelling_offsets: np.ndarray
    scores: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Read a lossless model: one with byte fallback that does not normalise its input.

        A unigram model's scores are log-probabilities. A BPE model's only rank its pieces, so they
        are turned into log-probabilities by Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefix, probe, rest = (
            model.normalize(PROBE_TEXT).replace(SPACE_MARK, " ").partition(PROBE_TEXT)
        )
        if rest or not probe or not all(map(model.is_byte, byte_pieces)):
            raise ValueError(f"{path} normalises text or has no byte fallback")

        unmatched = model.is_control, model.is_unknown, model.is_unused, model.is_byte
        pieces = {
            piece: model.id_to_piece(piece).replace(SPACE_MARK, " ")
            for piece in range(len(model))
            if not any(is_kind(piece) for is_kind in unmatched)
        }
        spellings = [pieces.get(piece, "").encode() for piece in range(len(model))]
        trie = _build_reverse_trie(spellings)
        scores = np.array([model.get_score(piece) for piece in range(len(model))])
        is_bpe = not _supports_n_best(model)
        if is_bpe:
            scores[list(pieces)] = _zipf_scores(scores[list(pieces)])
        unknown = scores[list(pieces)].min() - UNKNOWN_PENALTY
        for byte, piece in enumerate(byte_pieces):
            spellings[piece] = bytes([byte])
            scores[piece] = 0 if byte & 0xC0 == 0x80 else unknown
        return cls(
            model.serialized_model_proto() if is_bpe else b"",
            prefix.encode(),
            np.frombuffer(b"".join(spellings), np.uint8),
            lengths_to_offsets(list(map(len, spellings))),
            scores,
            np.array([len(pieces.get(piece, "")) == 1 for piece in range(len(model))]),
            np.array(byte_pieces, np.int32),
            *trie,
        )

    def pieces_ending(
        self, data: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length in bytes: at which of ``ends`` a piece of that length ends, and its id.

        ``ends`` holds positions of last bytes. No piece reaches back across a byte 0xFF, with
        which ``data`` must begin.
        """
        alive = np.arange(len(ends), dtype=np.int32)
        nodes, length = np.zeros(len(ends), np.int32), 0
        while len(alive):
            children = self.base.take(nodes) + data.take(ends)
            found = np.flatnonzero(self.parent.take(children) == nodes)
            alive = alive.take(found)
            nodes = children.take(found)
            ends = ends.take(found) - 1
            length += 1
            pieces = self.piece_at.take(nodes)
            whole = np.flatnonzero(pieces >= 0)
            yield length, alive.take(whole), pieces.take(whole)


class MergeRule:
    """Which pieces of a BPE model can follow each other.

    A sequence of pieces is what the merges make of its text exactly if every two neighbours in it
    are. So merges are only ever run on pairs, and a table of fixed size remembers the outcomes.
    """

    def __init__(self, model: PieceModel) -> None:
        self._library = SentencePieceProcessor(model_proto=model.bpe_file)
        self._is_byte = np.isin(np.arange(len(model.scores)), model.byte_pieces)
        spellings = from_byte_buffer(
            model.spellings, model.spelling_offsets
        ).to_pylist()
        self._texts = [
            "" if skip else one.decode() for one, skip in zip(spellings, self._is_byte)
        ]
        self._pairs = np.full(PAIR_CACHE_SIZE, -1)
        self._outcomes = np.zeros(PAIR_CACHE_SIZE, bool)

    def allows(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Whether the merges end each pair's text in its later piece. Bytes merge with nothing."""
        pairs = earlier * len(self._texts) + later
        slots = pairs % PAIR_CACHE_SIZE
        allowed = self._outcomes.take(slots)
        missing = np.flatnonzero(self._pairs.take(slots) != pairs)
        if len(missing):
            new, places = np.unique(pairs[missing], return_inverse=True)
            allowed[missing] = self._try_out(*np.divmod(new, len(self._texts)))[places]
            self._pairs[slots[missing]] = pairs[missing]
            self._outcomes[slots[missing]] = allowed[missing]
        return allowed

    def _try_out(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        texts = [
            BARRIER + self._texts[one] + self._texts[two]
            for one, two in zip(earlier, later)
        ]
        last = [ids[-1] for ids in self._library.encode(texts, num_threads=1)]
        return (last == later) | self._is_byte[later]


def _supports_n_best(model: SentencePieceProcessor) -> bool:
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _zipf_scores(priorities: np.ndarray) -> np.ndarray:
    """Rounded to a binary fraction, so that sums are exact and equal ones tie."""
    shares = 1 / (1 + np.argsort(np.argsort(-priorities, kind="stable")))
    return np.round(np.log(shares / shares.sum()) * 2**20) / 2**20


def _build_reverse_trie(
    spellings: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children: dict[bytes, set[int]] = {}
    for spelling in spellings:
        for start, byte in enumerate(spelling):
            children.setdefault(spelling[start + 1 :], set()).add(byte)

    size = 2 * 256 + sum(max(group) - min(group) + 1 for group in children.values())
    base, parent, piece_at = (np.full(size, value, np.int32) for value in (0, -1, -1))
    nodes, free = {b"": 0}, 256
    for ending in sorted(children, key=len):
        node, group = nodes[ending], children[ending]
        base[node] = first = free - min(group)
        free = first + max(group) + 1
        for byte in group:
            nodes[bytes([byte]) + ending] = first + byte
            parent[first + byte] = node
    for piece, spelling in enumerate(spellings):
        if spelling:
            piece_at[nodes[spelling]] = piece
    return base, parent, piece_at
