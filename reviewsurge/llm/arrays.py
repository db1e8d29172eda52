"""Helpers for converting between Arrow columns and flat NumPy arrays within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a mask that is true inside the given ranges, which must be sorted and disjoint."""
    bounds = np.column_stack([starts, starts + lengths]).ravel()
    run_lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs of true values in a mask."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2] - bounds[::2]


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column without nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_before: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded segments so each distinct segment is processed once.

    Returns the dictionary of distinct segments, the dictionary index of every segment in text
    order, and the offsets of each text's segments in that index array.
    """
    is_boundary = np.append(split_before, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = from_byte_buffer(data, bounds).dictionary_encode()
    return (
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )
