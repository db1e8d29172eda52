"""Task-local suffix arrays via two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reviewsurge.llm.arrays import lengths_to_offsets, ranges_to_indices

SUFFIXES_PER_BATCH = 1 << 14


def build_suffix_array(
    text: np.ndarray, depth: int, is_selected: np.ndarray
) -> np.ndarray:
    """Return the positions where ``is_selected`` is true, sorted by their ``depth``-byte prefixes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison; they fill
    the tail of their first byte's bucket. A left-to-right scan of the buckets then induces the
    L-type suffixes: each scanned suffix places its L-type predecessor, if any, in the next free
    slot of the predecessor's bucket. The text must be non-empty and is treated as zero-padded.
    """
    is_s_type = _s_type_mask(text)
    is_required = _include_inducing_suffixes(is_selected, is_s_type)
    is_induced = np.append(is_required & ~is_s_type, False)
    bucket_offsets = lengths_to_offsets(np.bincount(text[is_required], minlength=256))
    suffix_array = np.empty(bucket_offsets[-1], np.int64)

    s_suffixes = np.flatnonzero(is_required & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_prefix_windows(text, depth)[s_suffixes].view(f"S{depth}").ravel())
    ]
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[ranges_to_indices(bucket_offsets[1:] - s_counts, s_counts)] = (
        s_suffixes
    )

    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[ranges_to_indices(bucket_heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # A run of equal bytes induces suffixes into the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array[is_selected[suffix_array]]


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefix_windows(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), SUFFIXES_PER_BATCH):
        batch = prefixes[suffix_array[start - 1 : start + SUFFIXES_PER_BATCH]]
        is_mismatch = batch[1:] != batch[:-1]
        is_mismatch[:, depth] = True
        lcp[start : start + SUFFIXES_PER_BATCH] = is_mismatch.argmax(axis=1)
    return np.minimum(
        lcp, len(text) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    )


def _prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    tie_positions = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(tie_positions, append=-1) != 1)
    is_s_type[tie_positions] = np.repeat(
        is_s_type[tie_positions[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _include_inducing_suffixes(
    is_selected: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Return a mask of the selected suffixes and the successors needed to induce them."""
    is_required = np.append(is_selected, True)
    missing = np.flatnonzero(is_selected & ~is_s_type & ~is_required[1:]) + 1
    while len(missing):
        is_required[missing] = True
        missing = missing[~is_s_type[missing] & ~is_required[missing + 1]] + 1
    return is_required[:-1]
