"""Euclidean k-means with restarts, on a dense array column named ``vector``.

Running ten restarts for each of five values of k sequentially would scan the table about a thousand
times. Instead, rows are first aggregated into weighted clusters around sampled seeds, and each
restart converges on that summary. All restarts are then refined together on the full data, so every
candidate shares the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.columns import as_column
from reviewsurge.models.batches import (
    Sums,
    ConvergenceError,
    sum_batches,
    to_matrix,
    to_struct,
)
from reviewsurge.operators.sampling import SEED, uniform

STARTS = 10
MAX_PASSES = 300

# Rows sampled per seeding pass: uniformly at first, then weighted by distance in later passes.
OVERSAMPLING = 400
SEEDING_PASSES = 2

# A candidate converges when moving its centres to the means cuts its cost by at most this fraction.
SETTLED_GAIN = 1e-4

# Over-relaxation saves passes: centres that keep their direction overshoot the means by this
# fraction of their step. Below 1 they still end closer to the means, so the cost keeps decreasing.
OVERSHOOT = 0.95

# Relative tolerance for floating-point rounding error.
_ROUNDING = 1e-12


class _SeedClusters(NamedTuple):
    """The mean and count of the rows nearest to each seed."""

    rows: np.ndarray
    weights: np.ndarray


def is_complete_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that an array has exactly ``dimensions`` elements and that all are finite."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        (F.size(as_column(vector)) == dimensions) & all_finite, F.lit(False)
    )


def nearest(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each row."""
    return ((centres**2).sum(axis=1) / 2 - matrix @ centres.T).argmin(axis=1)


@dataclass(frozen=True)
class Clustering:
    """A k-means fit: ``centres`` assign rows; ``means`` and ``cost`` describe the clusters."""

    centres: np.ndarray
    means: np.ndarray
    cost: float

    @property
    def k(self) -> int:
        """The number of clusters, all of which are non-empty."""
        return len(self.centres)

    def assign(self, vector: Column | str = "vector") -> Column:
        """Return a struct of the assigned ``cluster`` and the ``squared_distance`` to its mean."""
        centres, means = self.centres, self.means

        @F.arrow_udf("cluster int, squared_distance double")
        def nearest_cluster(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            clusters = nearest(matrix, centres).astype(np.int32)
            distances = ((matrix - means[clusters]) ** 2).sum(axis=1)
            return to_struct(cluster=clusters, squared_distance=distances)

        return nearest_cluster(vector)


def _cluster_sums(
    matrix: np.ndarray,
    candidates: Sequence[np.ndarray],
    weights: np.ndarray | None = None,
) -> Sums:
    """Return the rows' sum of squares, and the cluster sizes and vector sums of all candidates."""
    weights = np.ones(len(matrix)) if weights is None else weights
    membership = weights * np.vstack(
        [
            np.arange(len(centres))[:, None] == nearest(matrix, centres)
            for centres in candidates
        ]
    )
    return [
        weights @ np.vecdot(matrix, matrix),
        membership.sum(axis=1),
        membership @ matrix,
    ]


def _aggregate_cluster_sums(
    vectors: DataFrame, candidates: Sequence[np.ndarray]
) -> Sums:
    """Aggregate ``_cluster_sums`` over an entire DataFrame."""
    return sum_batches(
        vectors, lambda batch: _cluster_sums(to_matrix(batch["vector"]), candidates)
    )


def _run_lloyd(
    candidates: Sequence[np.ndarray],
    measure: Callable[[list[np.ndarray]], Sums],
    reseed_points: np.ndarray,
    max_passes: int,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all candidates together, calling ``measure`` once per iteration.

    An empty cluster is reseeded with the point in ``reseed_points`` furthest from the other centres.
    """
    active = dict(enumerate(candidates))
    converged = {}
    prev_steps = {}
    for _ in range(max_passes):
        sum_of_squares, all_sizes, all_sums = measure(list(active.values()))
        end_offsets = np.cumsum([len(centres) for centres in active.values()])
        for index, sizes, sums in zip(
            list(active),
            np.split(all_sizes, end_offsets),
            np.split(all_sums, end_offsets),
        ):
            non_empty = sizes > 0
            centres, sizes = active.pop(index)[non_empty], sizes[non_empty]
            means = sums[non_empty] / sizes[:, None]
            cost = max(sum_of_squares - sizes @ (means**2).sum(axis=1), 0.0)
            step = means - centres
            prev_step = prev_steps.pop(index, 0.0)
            gain = sizes @ (step**2).sum(axis=1)
            has_converged = gain <= SETTLED_GAIN * cost or np.allclose(
                means, centres, _ROUNDING, 0
            )
            next_centres = _fill_missing_centres(means, len(non_empty), reseed_points)
            if has_converged and len(next_centres) == len(means):
                converged[index] = Clustering(centres, means, float(cost))
            elif non_empty.all():
                same_direction = sizes @ (step * prev_step).sum(axis=1) > 0
                active[index], prev_steps[index] = (
                    means + OVERSHOOT * same_direction * step,
                    step,
                )
            else:
                active[index] = next_centres
        if not active:
            return [converged[index] for index in range(len(candidates))]
    raise ConvergenceError(f"k-means was still moving after {max_passes} passes")


def _fill_missing_centres(
    centres: np.ndarray, k: int, reseed_points: np.ndarray
) -> np.ndarray:
    """Add the furthest reseed points until there are ``k`` centres or no distinct point remains."""
    while len(centres) < k:
        distances = (
            (reseed_points - centres[nearest(reseed_points, centres)]) ** 2
        ).sum(axis=1)
        furthest = reseed_points[distances.argmax()]
        if distances.max() <= _ROUNDING * (furthest @ furthest):
            break
        centres = np.vstack([centres, furthest])
    return centres


def _init_kmeans_plus_plus(
    summary: _SeedClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with greedy k-means++: each is the best of a few distance-weighted draws."""
    rows, weights = summary

    def compute_costs(centre_index: int) -> np.ndarray:
        deltas = rows - rows[centre_index]
        return weights * np.vecdot(deltas, deltas)

    centre_indices = [rng.choice(len(rows), p=weights / weights.sum())]
    costs = compute_costs(centre_indices[0])
    while len(centre_indices) < k:
        trial_indices = rng.choice(len(rows), 2 + int(np.log(k)), p=costs / costs.sum())
        trial_costs = {
            index: np.minimum(costs, compute_costs(index)) for index in trial_indices
        }
        centre_indices.append(
            min(trial_costs, key=lambda index: trial_costs[index].sum())
        )
        costs = trial_costs[centre_indices[-1]]
    return rows[centre_indices]


def _sample_seeds(
    points: DataFrame, key: str, k: int, oversampling: int, seed: int
) -> np.ndarray:
    """Sample distinct seed vectors from the whole table using k-means|| (Bahmani et al., 2012).

    After an initial uniform sample, each full pass samples ``oversampling`` more rows with
    probability proportional to their squared distance from the nearest seed, so small, distant
    clusters are not missed. Returns at least ``k`` seeds if there are that many distinct vectors.
    """
    seeds, weight = np.empty(0), F.lit(1.0)
    for pass_index in count():
        # Taking the smallest exponential variates gives a weighted sample without replacement.
        sort_key = F.try_divide(
            -F.log(uniform(key, f"seeding {pass_index}", seed)), weight
        )
        keyed_df = points.select(key, "vector", sort_key.alias("waiting"))
        sample = (
            keyed_df.orderBy(F.asc_nulls_last("waiting"), key)
            .limit(oversampling)
            .toArrow()
        )
        if not len(sample):
            return seeds
        prev_count = len(seeds)
        seeds = np.unique([*seeds, *to_matrix(sample["vector"])], axis=0)
        if len(seeds) == prev_count or (
            pass_index >= SEEDING_PASSES and len(seeds) >= k
        ):
            return seeds
        weight = Clustering(seeds, seeds, cost=0.0).assign()["squared_distance"]


def fit_kmeans(
    points: DataFrame,
    key: str,
    cluster_counts: Sequence[int],
    n_init: int = STARTS,
    oversampling: int = OVERSAMPLING,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> list[Clustering]:
    """Fit k-means and return the restart with the lowest total cost for each k, in ascending k.

    Cluster counts are capped at the number of distinct vectors, and empty input gives an empty
    list. Raises ``ConvergenceError`` if any restart has not converged after ``max_passes``.
    ``points`` should be cached, and ``key`` must name a unique integer column.
    """
    seeds = _sample_seeds(points, key, max(cluster_counts), oversampling, seed)
    if not len(seeds):
        return []
    aggregate_all = partial(_aggregate_cluster_sums, points.select("vector"))
    _, sizes, sums = aggregate_all([seeds])
    summary = _SeedClusters(sums[sizes > 0] / sizes[sizes > 0, None], sizes[sizes > 0])

    k_values = sorted(
        {min(k, len(np.unique(summary.rows, axis=0))) for k in cluster_counts}
    )
    init_centres = [
        _init_kmeans_plus_plus(summary, k, np.random.default_rng([seed, k, restart]))
        for restart, k in product(range(n_init), k_values)
    ]
    aggregate_summary = partial(_cluster_sums, summary.rows, weights=summary.weights)
    candidates = [
        fit.means
        for fit in _run_lloyd(init_centres, aggregate_summary, summary.rows, max_passes)
    ]

    best_by_k: dict[int, Clustering] = {}
    for fit in _run_lloyd(candidates, aggregate_all, seeds, max_passes):
        # Restarts that find the same clusters differ only by rounding error, so keep the first.
        if fit.k not in best_by_k or fit.cost < best_by_k[fit.k].cost * (1 - 1e-9):
            best_by_k[fit.k] = fit
    return [best_by_k[k] for k in sorted(best_by_k)]
