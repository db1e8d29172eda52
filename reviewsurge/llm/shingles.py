"""Task-local word shingling: circulant MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reviewsurge.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    ranges_to_indices,
)

# Bit width of the shingle hash universe that both permutations operate on.
UNIVERSE_BITS = 20
SHINGLES_PER_BATCH = 512
WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A document is represented by its set of shingles of ``shingle_words`` words, after lowercasing
    A-Z and splitting on ASCII whitespace. A shorter document has one shingle, or none if it has no
    words. ``miss_chance`` is the target false negative rate: the probability that a pair with a
    Jaccard similarity of exactly ``threshold`` shares no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 7
    miss_chance: float = 1e-5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return intersection_sizes * denominator >= union_sizes * numerator


def split_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return text.lower().split()


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes of a non-empty list of words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_size = min(shingle_size, len(words))
    hashes = np.zeros(len(words) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * WORD_MULTIPLIER
    return _distinct(hashes)


class CirculantSketcher:
    """C-MinHash (Li and Li, 2022), which computes a full signature from two permutations.

    The first permutation randomizes a set's positions in the universe. Coordinate k is the set's
    minimum under the second, shifted circularly by k positions. A shingle's values for all
    coordinates are therefore contiguous in memory and need no further hashing.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        rng = np.random.default_rng(similarity.seed)
        shape = similarity.bands, similarity.rows_per_band
        signature_length = math.prod(shape)
        self._width = similarity.shingle_words
        self._scatter = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        permutation = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        self._shifted = sliding_window_view(
            np.append(permutation, permutation[:signature_length]), signature_length
        )
        self._band_weights = rng.integers(1 << 63, size=shape) * 2 + 1

    def __call__(self, texts: pa.Array) -> list[tuple]:
        """Return shingle set sizes, word sequence fingerprints and band keys for binary texts."""
        return list(zip(*map(self._sketch, texts.to_pylist())))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty set of shingle hashes."""
        positions = self._scatter[hashes >> np.uint64(64 - UNIVERSE_BITS)]
        min_hashes = self._shifted[positions[0]]
        for start in range(0, len(positions), SHINGLES_PER_BATCH):
            batch_hashes = self._shifted[positions[start : start + SHINGLES_PER_BATCH]]
            min_hashes = np.minimum(min_hashes, batch_hashes.min(axis=0))
        return min_hashes

    def _sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        words = split_words(text)
        if not words:
            return 0, None, None
        hashes = shingle_hashes(words, self._width)
        bands = self.signature(hashes).reshape(self._band_weights.shape)
        fingerprint = hashlib.sha256(b" ".join(words)).digest()
        return len(hashes), fingerprint, (bands * self._band_weights).sum(axis=1)


class ShingleSets:
    """A collection of sets stored for fast one-to-many intersection."""

    def __init__(self, elements: pa.Array, lengths: np.ndarray) -> None:
        encoded = elements.dictionary_encode()
        set_ids = np.repeat(np.arange(len(lengths)), lengths)
        members = _distinct(set_ids << 32 | encoded.indices.to_numpy())
        self.sizes = np.bincount(members >> 32, minlength=len(lengths))
        self._offsets = lengths_to_offsets(self.sizes)
        self._members = members & 0xFFFFFFFF
        self._marked = np.zeros(len(encoded.dictionary), bool)

    @classmethod
    def of_shingles(cls, texts: list[bytes], shingle_size: int) -> ShingleSets:
        """Build exact shingle sets, identifying shingles by their words rather than by hashes."""
        vocabulary = defaultdict(count().__next__)
        shingles = []
        for text in texts:
            word_ids = list(map(vocabulary.__getitem__, split_words(text)))
            padded = np.array(
                word_ids + [-1] * (shingle_size - len(word_ids)), np.int32
            )
            shingles.append(sliding_window_view(padded, shingle_size)[: len(word_ids)])
        shingle_bytes = np.concatenate(shingles).ravel().view(np.uint8)
        elements = from_byte_buffer(
            shingle_bytes, np.arange(0, len(shingle_bytes) + 1, 4 * shingle_size)
        )
        return cls(elements, np.array(list(map(len, shingles))))

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``set_id`` with each non-empty set in ``other_ids``."""
        members = self._members[self._offsets[set_id] : self._offsets[set_id + 1]]
        sizes = self.sizes[other_ids]
        self._marked[members] = True
        is_shared = self._marked[
            self._members[ranges_to_indices(self._offsets[other_ids], sizes)]
        ]
        self._marked[members] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


def find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the clusters in a tile that are connected by a verified near-duplicate pair.

    Two rows are compared if they share one of their ``buckets``, their ``side`` values sum to zero,
    and they are not yet connected; rows with the same ``label`` start out connected. Returns a
    ``(label, joined)`` edge for each label merged into an earlier one. ``leader`` rows sort first.
    """
    tile = tile.sort_by([("leader", "descending"), ("label", "ascending")])
    labels = tile["label"].to_numpy()
    sides = tile["side"].to_numpy()
    bucket_lists = tile["buckets"].combine_chunks()
    bucket_sets = ShingleSets(
        bucket_lists.flatten(), bucket_lists.value_lengths().to_numpy()
    )
    shingle_sets = ShingleSets.of_shingles(
        tile["text"].to_pylist(), similarity.shingle_words
    )
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]

    for row in np.flatnonzero(shingle_sets.sizes)[1:]:
        size = shingle_sets.sizes[row]
        sizes = shingle_sets.sizes[:row]
        passes_size_filter = similarity.holds(
            np.minimum(sizes, size), np.maximum(sizes, size)
        )
        needs_comparison = (roots[:row] != roots[row]) & (sides[:row] == -sides[row])
        candidates = np.flatnonzero(passes_size_filter & needs_comparison)
        shared_bucket_counts = bucket_sets.overlaps(row, candidates)
        candidates = candidates[
            np.argsort(-shared_bucket_counts)[: np.count_nonzero(shared_bucket_counts)]
        ]
        # Check the likeliest candidates first: after one match, the rest of its cluster is skipped.
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            intersection_sizes = shingle_sets.overlaps(row, batch)
            matches = batch[
                similarity.holds(
                    intersection_sizes, size + sizes[batch] - intersection_sizes
                )
            ]
            if len(matches):
                roots_to_merge = roots[np.append(matches, row)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                candidates = candidates[roots[candidates] != roots[row]]

    merged_indices = first_indices[roots[first_indices] != first_indices]
    return pa.table(
        {"label": labels[merged_indices], "joined": labels[roots[merged_indices]]}
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
