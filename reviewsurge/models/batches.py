"""Convert between Arrow batches and NumPy matrices, and sum per-batch results over a DataFrame."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

# Approximate maximum number of partial sums merged by a single task or by the driver.
MERGE_FAN_IN = 16

# Sparse multiplication gathers this many dense rows at a time to keep them in the CPU cache.
GATHER_ROWS = 2_048

Sums = list[np.ndarray]


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its maximum number of passes."""


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_dense_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert matrix rows to a column of Spark ML dense vectors."""
    return to_struct(
        type=np.ones(len(matrix), np.int8),
        size=pa.nulls(len(matrix), pa.int32()),
        indices=pa.nulls(len(matrix), pa.list_(pa.int32())),
        values=to_lists(matrix),
    )


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse vectors in CSR format; row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> SparseRows:
        """Build a batch from a column of Spark ML sparse vectors."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        offsets = indices.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_vectors(self, n_cols: int) -> pa.StructArray:
        """Convert the rows to a column of Spark ML sparse vectors."""
        return to_struct(
            type=np.zeros(len(self), np.int8),
            size=np.full(len(self), n_cols, np.int32),
            indices=self.per_row(self.indices.astype(np.int32)),
            values=self.per_row(self.values),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, entries: np.ndarray | pa.Array) -> pa.ListArray:
        """Group a flat array of per-entry values into one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entries)

    def row_of_entries(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        sums = np.bincount(
            self.row_of_entries(), self.values * weights[self.indices], len(self)
        )
        return sums.astype(np.float64, copy=False)

    def column_sums(self, n_cols: int, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        sums = np.bincount(
            self.indices, self.values * row_weights[self.row_of_entries()], n_cols
        )
        return sums.astype(np.float64, copy=False)

    def first_columns(self, n_cols: int) -> np.ndarray:
        """Return the first ``n_cols`` columns as a dense float32 matrix."""
        dense = np.zeros((len(self), n_cols), np.float32)
        in_range = self.indices < n_cols
        dense[self.row_of_entries()[in_range], self.indices[in_range]] = self.values[
            in_range
        ]
        return dense

    def transposed(self, n_cols: int) -> SparseRows:
        """Return the transpose, which has ``n_cols`` rows."""
        order = np.argsort(self.indices, kind="stable")
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(self.indices, minlength=n_cols))]
        )
        return SparseRows(offsets, self.row_of_entries()[order], self.values[order])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of stored entries."""
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        lengths = np.diff(self.offsets)
        values = self.values.astype(dense.dtype, copy=False)
        for length in np.unique(lengths[lengths > 0]):
            same_length_rows = np.flatnonzero(lengths == length)
            step = max(GATHER_ROWS // length, 1)
            for start in range(0, len(same_length_rows), step):
                rows = same_length_rows[start : start + step]
                entries = self.offsets[rows, None] + np.arange(length)
                product[rows] = (
                    values[entries][:, None] @ dense[self.indices[entries]]
                )[:, 0]
        return product


def _merge_sums(partials: Iterable[Sums]) -> Sums | None:
    totals = None
    for partial in partials:
        if totals is None:
            totals = [np.array(addend) for addend in partial]
        else:
            for total, addend in zip(totals, partial):
                total += addend
    return totals


def _deserialize_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[Sums]:
    for batch in batches:
        yield from (pickle.loads(value.as_buffer()) for value in batch["sums"])


def _sum_per_task(
    df: DataFrame, get_partials: Callable[[Iterator[pa.RecordBatch]], Iterable[Sums]]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _merge_sums(get_partials(batch for batch in batches if batch.num_rows))
        if totals is not None:
            yield pa.record_batch({"sums": [pickle.dumps(totals)]})

    return df.mapInArrow(sum_partition, "sums binary")


def sum_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Sums],
    max_collected: int = MERGE_FAN_IN,
) -> Sums | None:
    """Sum the fixed-size arrays that ``summarize`` returns per batch; return None for empty input.

    Each task sums its own batches. The partial sums are then tree-aggregated until at most
    ``max_collected`` remain to be collected to the driver.
    """
    partials = _sum_per_task(df, lambda batches: map(summarize, batches))
    n_partials = df.rdd.getNumPartitions()
    while n_partials > max_collected:
        n_partials = math.ceil(n_partials / MERGE_FAN_IN)
        partials = _sum_per_task(partials.repartition(n_partials), _deserialize_sums)
    return _merge_sums(_deserialize_sums(partials.toArrow().to_batches()))


@contextmanager
def shared(spark: SparkSession, *arrays: np.ndarray) -> Iterator[Broadcast]:
    """Broadcast fixed-size arrays as a tuple for one pass, and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(arrays)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
