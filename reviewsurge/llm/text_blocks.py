"""Task-local document blocks and their minimizer-based segmentation.

A window is a substring of the minimum match length. Its anchor is the smallest hash among its
substrings of two fifths that length (a minimizer; Roberts et al., 2004), so equal windows have
equal anchors wherever they occur. A segment is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reviewsurge.llm.arrays import (
    from_byte_buffer,
    ranges_to_mask,
    to_byte_buffer,
    lengths_to_offsets,
    ranges_to_indices,
)
from reviewsurge.llm.documents import ID, TEXT

MAX_SEGMENT_WINDOWS = 32
WINDOWS_PER_BATCH = 1 << 15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_ID = np.iinfo(np.int64).max

SEGMENT_DTYPE = np.dtype(
    [("start", np.int64), ("windows", np.int64), ("anchor", np.uint64)]
)


class TextBlock:
    """Document texts concatenated into one buffer, in a deterministic order across tasks."""

    def __init__(self, docs: pa.Table, window_size: int) -> None:
        docs = docs.sort_by([(ID, "ascending"), (TEXT, "ascending")])
        data, self.offsets = to_byte_buffer(docs[TEXT])
        self._padded = np.concatenate(
            [data, np.zeros(window_size + MAX_SEGMENT_WINDOWS, np.uint8)]
        )
        self._order = docs[ID].fill_null(MAX_ID).to_numpy()
        self.data = self._padded[: len(data)]
        self.ids = docs[ID]
        self.window = window_size

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document row index for each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id for each byte position, with null ids mapped to ``MAX_ID``."""
        return self._order[self.rows_at(positions)]

    def segments(self) -> np.ndarray:
        """Return the segments of all windows that do not cross a document boundary."""
        window_counts = np.maximum(np.diff(self.offsets) - self.window + 1, 0)
        is_window_start = ranges_to_mask(
            len(self.data), self.offsets[:-1], window_counts
        )
        segment_batches = [np.empty(0, SEGMENT_DTYPE)]
        for batch_start in range(0, len(self.data), WINDOWS_PER_BATCH):
            is_valid = is_window_start[batch_start : batch_start + WINDOWS_PER_BATCH]
            anchors = self._smallest_hashes(batch_start, len(is_valid))
            is_boundary = (anchors[1:] != anchors[:-1]) | (
                is_valid[1:] != is_valid[:-1]
            )
            starts = np.flatnonzero(np.append(True, is_boundary))
            runs = np.empty(len(starts), SEGMENT_DTYPE)
            runs["start"], runs["windows"] = starts + batch_start, np.diff(
                starts, append=len(is_valid)
            )
            runs["anchor"] = _mix_bits(_mix_bits(anchors[starts]))
            segment_batches.append(
                _split_segments(runs.compress(is_valid[starts]), MAX_SEGMENT_WINDOWS)
            )
        return np.concatenate(segment_batches)

    def single_windows(self, segments: np.ndarray) -> np.ndarray:
        """Split segments into single windows, each anchored by a hash of all its bytes."""
        windows = _split_segments(segments, 1)
        words = self._words()
        hashes = np.zeros(len(windows), np.uint64)
        for offset in _word_offsets(self.window):
            hashes = _mix_bits(hashes ^ words[windows["start"] + offset])
        windows["anchor"] = _mix_bits(hashes)
        return windows

    def contents(self, segments: np.ndarray) -> pa.Array:
        """Return the bytes covered by each segment's windows."""
        lengths = segments["windows"] + self.window - 1
        max_length = lengths.max(initial=self.window)
        byte_windows = sliding_window_view(self._padded, max_length)
        starts = segments["start"]
        masks = np.arange(max_length) < np.arange(max_length + 1)[:, None]
        batches = np.array_split(
            np.arange(len(segments)), len(segments) // WINDOWS_PER_BATCH + 1
        )
        data = np.concatenate(
            [byte_windows[starts[batch]][masks[lengths[batch]]] for batch in batches]
        )
        return from_byte_buffer(data, lengths_to_offsets(lengths))

    def _words(self) -> np.ndarray:
        """Return a view of the 64-bit word starting at each byte position."""
        return np.ndarray(len(self._padded) - 7, "<u8", self._padded, strides=1)

    def _smallest_hashes(self, start: int, num_windows: int) -> np.ndarray:
        ngram_length = max(8, self.window * 2 // 5)
        ngrams_per_window = self.window - ngram_length + 1
        words = _mix_bits(self._words()[start : start + num_windows + self.window - 8])
        hashes = np.zeros(num_windows + ngrams_per_window - 1, np.uint64)
        for offset in _word_offsets(ngram_length):
            hashes ^= words[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        ngrams_covered = 1
        while ngrams_covered < ngrams_per_window:
            step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            ngrams_covered += step
        return hashes


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte reads needed to cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _split_segments(segments: np.ndarray, max_windows: int) -> np.ndarray:
    """Split segments so that each has at most ``max_windows`` windows."""
    part_counts = -(-segments["windows"] // max_windows)
    part_offsets = (
        ranges_to_indices(np.zeros_like(part_counts), part_counts) * max_windows
    )
    parts = np.repeat(segments, part_counts)
    parts["start"] += part_offsets
    parts["windows"] = np.minimum(parts["windows"] - part_offsets, max_windows)
    return parts
