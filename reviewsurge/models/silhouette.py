"""Sampled Euclidean silhouette scores (Rousseeuw, 1987) and silhouette-based selection of k.

MLlib's evaluator uses squared distances, which gives different and higher scores. Euclidean
distances must be computed pairwise, so the score uses a fixed-size sample. Each task processes
small blocks of rows and immediately sums distances per cluster, never materializing pairs as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.models.batches import Sums, shared, sum_batches, to_matrix
from reviewsurge.models.kmeans import Clustering, fit_kmeans, nearest
from reviewsurge.operators.sampling import SEED, sample_exact

# Sample size for the silhouette score, and the candidate values of k.
SILHOUETTE_SAMPLE_SIZE = 25_000
CLUSTER_COUNTS = (2, 3, 4, 5, 6)

_ROWS_PER_BLOCK = 64

# Reduce squared norms by this fraction so equal vectors have zero distance despite rounding error.
_NORM_TOLERANCE = 1e-14


def _distances(
    block: np.ndarray, sample: np.ndarray, sq_norms: np.ndarray
) -> np.ndarray:
    sq_distances = (-2 * sample[block]) @ sample.T
    sq_distances += sq_norms
    sq_distances += sq_norms[block, None]
    return np.sqrt(np.maximum(sq_distances, 0.0, out=sq_distances), out=sq_distances)


def _sum_silhouette_scores(
    distance_sums: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> float:
    """Sum the silhouette scores of rows, given their total distance to each cluster."""
    rows = np.arange(len(labels))
    intra_dist = distance_sums[rows, labels] / np.maximum(sizes[labels] - 1, 1)
    mean_distances = distance_sums / sizes
    mean_distances[rows, labels] = np.inf
    inter_dist = mean_distances.min(axis=1)
    denominator = np.maximum(intra_dist, inter_dist)
    is_valid = (sizes[labels] > 1) & (denominator > 0)
    return ((inter_dist - intra_dist)[is_valid] / denominator[is_valid]).sum()


def _compute_mean_silhouettes(
    spark: SparkSession, sample: np.ndarray, assignments: Sequence[np.ndarray]
) -> list[float | None]:
    """Return the sample's mean silhouette per clustering, or None for fewer than two clusters.

    Rows that share a label in every clustering form a group. Distances are computed and summed
    once per group, then rolled up to cluster totals for each clustering.
    """
    labels = np.column_stack(
        [np.unique(ids, return_inverse=True)[1] for ids in assignments]
    )
    groups, group_ids = np.unique(labels, axis=0, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(len(groups)))

    with shared(spark, sample[order] - sample.mean(axis=0), labels[order]) as broadcast:

        def compute_partial_sums(batch: pa.RecordBatch) -> Sums:
            points, clusters = broadcast.value
            sq_norms = (points**2).sum(axis=1) * (1 - _NORM_TOLERANCE)
            sizes = [np.bincount(column) for column in clusters.T]
            rows = batch["id"].to_numpy()
            totals = np.zeros(len(sizes))
            for block in np.split(
                rows, range(_ROWS_PER_BLOCK, len(rows), _ROWS_PER_BLOCK)
            ):
                per_group = np.add.reduceat(
                    _distances(block, points, sq_norms), offsets, axis=1
                )
                for index, size in enumerate(sizes):
                    per_cluster = np.array(
                        [np.bincount(groups[:, index], row) for row in per_group]
                    )
                    totals[index] += _sum_silhouette_scores(
                        per_cluster, clusters[block, index], size
                    )
            return [totals]

        n_partitions = min(
            len(sample) // _ROWS_PER_BLOCK + 1, spark.sparkContext.defaultParallelism
        )
        (totals,) = sum_batches(
            spark.range(0, len(sample), 1, n_partitions), compute_partial_sums
        )
    means = (totals / len(sample)).tolist()
    return [mean if column.any() else None for mean, column in zip(means, labels.T)]


def _collect_sample(points: DataFrame, key: str, size: int, seed: int) -> pa.Table:
    return (
        sample_exact(points, size, key, purpose="silhouette", seed=seed)
        .toArrow()
        .sort_by(key)
    )


def sampled_silhouette(
    points: DataFrame,
    key: str,
    cluster_col: str,
    sample_size: int = SILHOUETTE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a one-row silhouette summary of existing clusters, excluding unassigned rows."""
    points = points.select(key, cluster_col, "vector").dropna(subset=cluster_col)
    sample = _collect_sample(points, key, sample_size, seed)
    score = None
    if sample.num_rows:
        labels = sample[cluster_col].to_numpy()
        (score,) = _compute_mean_silhouettes(
            points.sparkSession, to_matrix(sample["vector"]), [labels]
        )
    return points.agg(
        F.count("*").alias("n_vectors"),
        F.count_distinct(cluster_col).alias("n_clusters"),
        F.lit(sample.num_rows).cast("bigint").alias("n_sampled"),
        F.lit(score).cast("double").alias("silhouette"),
    )


@dataclass(frozen=True)
class ClusteringCandidate:
    """The best clustering for one value of k, its silhouette score and whether it was selected."""

    clustering: Clustering
    silhouette: float | None
    chosen: bool


def compare_cluster_counts(
    points: DataFrame,
    key: str,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    sample_size: int = SILHOUETTE_SAMPLE_SIZE,
    seed: int = SEED,
) -> list[ClusteringCandidate]:
    """Fit k-means on all rows for each k, and score the fits on one shared sample.

    Selects the highest silhouette, breaking ties by the smaller k. ``points`` should be cached.
    """
    fits = fit_kmeans(points, key, cluster_counts, seed=seed)
    if not fits:
        return []
    sample = to_matrix(
        _collect_sample(points.select(key, "vector"), key, sample_size, seed)["vector"]
    )
    assignments = [nearest(sample, fit.centres) for fit in fits]
    scores = _compute_mean_silhouettes(points.sparkSession, sample, assignments)
    best = np.argmax([-np.inf if score is None else score for score in scores])
    return [
        ClusteringCandidate(fit, score, fit is fits[best])
        for fit, score in zip(fits, scores)
    ]
