"""Distributed truncated SVD of an uncentred, row-partitioned matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.models.batches import (
    SparseRows,
    Sums,
    ConvergenceError,
    shared,
    sum_batches,
    to_dense_vectors,
    to_lists,
    to_matrix,
    to_struct,
)
from reviewsurge.operators.sampling import SEED, sample_exact
from reviewsurge.sources.scratch import checkpoint

# Number of SVD components for classification and clustering, and the sample size for plots.
CLASSIFIER_COMPONENTS = 100
CLUSTER_COMPONENTS = 50
MAP_SAMPLE_SIZE = 30_000

# Number of most frequent features (the head) whose exact singular vectors initialize the fit.
HEAD_FEATURES = 512

# Extra basis vectors, added once for the head and once for the remaining features (the tail).
OVERSAMPLING = 10
MAX_PASSES = 100

# The fit has converged when no singular value changes by more than this fraction in a pass.
CONVERGENCE_TOLERANCE = 0.005

# Squared singular values below this fraction of the largest are rounding noise.
_RANK_CUTOFF = 1e-12


@dataclass(frozen=True)
class LatentSpace:
    """A fitted truncated SVD, with components ordered by descending singular value.

    ``directions`` holds the right singular vectors as columns and is zero-padded beyond the
    matrix rank. The other two arrays are not padded.
    """

    directions: np.ndarray
    singular_values: np.ndarray
    variance_ratios: np.ndarray

    @property
    def n_components(self) -> int:
        """The output dimension of ``project``."""
        return self.directions.shape[1]

    @property
    def explained_variance(self) -> float:
        """The fraction of total feature variance explained by the components."""
        return min(float(self.variance_ratios.sum()), 1.0)

    def to_table(self) -> pa.Table:
        """Return one row per component with its singular value and cumulative variance ratio."""
        return pa.table(
            {
                "component": np.arange(
                    1, len(self.singular_values) + 1, dtype=np.int32
                ),
                "singular_value": self.singular_values,
                "cumulative_variance_ratio": np.minimum(
                    np.cumsum(self.variance_ratios), 1.0
                ),
            }
        )

    def project(self, vector: Column | str) -> Column:
        """Project a sparse vector into the latent space as an array of doubles."""
        directions = self.directions

        @F.arrow_udf("array<double>")
        def latent_coordinates(vectors: pa.Array) -> pa.Array:
            return to_lists(SparseRows.from_vectors(vectors).times(directions))

        return latent_coordinates(vector)

    def project_to_features(self, vector: Column | str) -> Column:
        """Project a sparse vector into the latent space as a dense ML vector for training."""
        directions = self.directions

        @F.arrow_udf(VectorUDT())
        def latent_features(vectors: pa.Array) -> pa.Array:
            return to_dense_vectors(SparseRows.from_vectors(vectors).times(directions))

        return latent_features(vector)


def _top_eigenpairs(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` non-zero eigenvalues, largest first, and their eigenvectors."""
    values, vectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(values > _RANK_CUTOFF * values.max(initial=0.0))[::-1][
        :k
    ]
    return values[top_indices], vectors[:, top_indices]


def _flip_signs_and_pad(components: np.ndarray, n_components: int) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive; zero-pad to ``n_components``."""
    padded = np.zeros((len(components), n_components))
    for index, component in enumerate(components.T):
        padded[:, index] = component * np.sign(component[np.abs(component).argmax()])
    return padded


def _compute_initial_stats(
    vectors: DataFrame, n_features: int, n_head: int
) -> Sums | None:
    """Compute the head Gram matrix, tail Gram row sums, column sums, sum of squares and row count.

    The tail Gram matrix covers only the features outside the head.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> Sums:
        rows = SparseRows.from_vectors(batch["features"])
        head_matrix = rows.first_columns(n_head)
        return [
            (head_matrix.T @ head_matrix).astype(np.float64),
            rows.column_sums(n_features, rows.dot(np.arange(n_features) >= n_head))[
                n_head:
            ],
            rows.column_sums(n_features, np.ones(len(rows))),
            rows.values @ rows.values,
            len(rows),
        ]

    return sum_batches(vectors, compute_partial_sums)


def _build_initial_basis(
    head_gram: np.ndarray, tail_row_sums: np.ndarray, k: int
) -> np.ndarray:
    """Build the initial basis from the top head eigenvectors and random probe vectors for the tail.

    Rare features can also form large components, e.g. from a copy-pasted slogan. By Gershgorin's
    theorem, the tail has at most one eigenvalue of a given size or more per Gram row sum that
    reaches that size, which bounds the number of probe vectors needed.
    """
    head_eigvals, head_eigvecs = _top_eigenpairs(head_gram, k + OVERSAMPLING)
    n_head, n_eigvecs = head_eigvecs.shape
    if n_eigvecs >= k:
        tail_weights = np.minimum(tail_row_sums / head_eigvals[k - 1], 1.0) ** 2
    else:
        tail_weights = np.ones(len(tail_row_sums))
    n_probes = min(np.count_nonzero(tail_weights == 1), k) + OVERSAMPLING
    noise = np.random.default_rng(SEED).standard_normal((len(tail_weights), n_probes))
    probes = np.linalg.qr(noise * tail_weights[:, None]).Q
    basis = np.zeros((n_head + len(probes), n_eigvecs + probes.shape[1]))
    basis[:n_head, :n_eigvecs], basis[n_head:, n_eigvecs:] = head_eigvecs, probes
    return basis


def _run_subspace_iteration(vectors: DataFrame, basis: np.ndarray) -> Sums:
    """Run one pass over the feature matrix X and return Y'Y and X'Y, where Y = X @ basis.

    X'Y is large and only used to derive the next basis, so it is transferred in single precision.
    """
    with shared(vectors.sparkSession, basis) as broadcast:

        def compute_partial_sums(batch: pa.RecordBatch) -> Sums:
            rows = SparseRows.from_vectors(batch["features"])
            (local_basis,) = broadcast.value
            projected = rows.times(local_basis)
            next_basis = rows.transposed(len(local_basis)).times(
                projected.astype(np.float32)
            )
            return [projected.T @ projected, next_basis]

        return sum_batches(vectors, compute_partial_sums, max_collected=1)


def fit_latent_space(
    examples: DataFrame,
    n_features: int,
    n_components: int,
    max_passes: int = MAX_PASSES,
) -> LatentSpace:
    """Fit a truncated SVD on the cached, sparse ``features`` column (most frequent features first).

    Uses warm-started subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass updates all
    components at once, so about three suffice where a Lanczos solver needs hundreds of scans.
    Raises ``ConvergenceError`` if the fit has not converged after ``max_passes``.
    """
    vectors = examples.select("features")
    stats = _compute_initial_stats(vectors, n_features, min(HEAD_FEATURES, n_features))
    if stats is None:
        return LatentSpace(
            np.zeros((n_features, n_components)), np.zeros(0), np.zeros(0)
        )
    head_gram, tail_row_sums, column_sums, sum_of_squares, n_rows = stats

    next_basis = _build_initial_basis(head_gram, tail_row_sums, n_components)
    values = np.zeros(0)
    for _ in range(max_passes):
        basis = np.ascontiguousarray(np.linalg.qr(next_basis.astype(np.float64)).Q)
        gram, next_basis = _run_subspace_iteration(vectors, basis)
        eigvals, rotation = _top_eigenpairs(gram, n_components)
        previous, values = values, np.sqrt(eigvals)
        if len(values) == len(previous) and np.allclose(
            values, previous, CONVERGENCE_TOLERANCE, 0
        ):
            break
    else:
        raise ConvergenceError(
            f"The components were still changing after {max_passes} passes"
        )

    components = basis @ rotation
    mean = column_sums / n_rows
    variances = np.maximum(eigvals / n_rows - (mean @ components) ** 2, 0.0)
    total_var = sum_of_squares / n_rows - mean @ mean
    ratios = (
        variances / total_var if total_var > _RANK_CUTOFF else np.zeros_like(variances)
    )
    return LatentSpace(_flip_signs_and_pad(components, n_components), values, ratios)


def project_sample_to_plane(
    points: DataFrame, key: str, sample_size: int = MAP_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a uniform sample and project its dense ``vector`` to ``x`` and ``y`` for plotting.

    The axes are the top two right singular vectors of the sample itself.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> Sums:
        matrix = to_matrix(batch["vector"])
        return [matrix.T @ matrix]

    sample = checkpoint(
        sample_exact(points, sample_size, key, purpose="map", seed=seed).hint(
            "rebalance"
        )
    )
    (gram,) = sum_batches(sample.select("vector"), compute_partial_sums) or [
        np.zeros((0, 0))
    ]
    axes = _flip_signs_and_pad(_top_eigenpairs(gram, 2)[1], 2)

    @F.arrow_udf("x double, y double")
    def project_to_2d(vectors: pa.Array) -> pa.Array:
        x, y = ((to_matrix(vectors) * axis).sum(axis=1) for axis in axes.T)
        return to_struct(x=x, y=y)

    return sample.withColumn("plane", project_to_2d("vector")).select(
        *points.columns, "plane.*"
    )
