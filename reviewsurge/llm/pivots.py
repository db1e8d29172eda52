"""Task-level operations for the vector range join: pivot-based partitioning and per-tile joins.

Vectors are L2-normalised, so a cosine similarity of t is a Euclidean distance of sqrt(2 - 2 t).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewsurge.llm.arrays import lengths_to_offsets

# Widen bounds by this tolerance so that rounding errors can only add candidates.
DISTANCE_TOLERANCE = 1e-6
PRODUCTS_PER_BATCH = 1 << 19


def max_link_distance(threshold: float) -> float:
    """Return the maximum distance between unit vectors that meet ``threshold``, plus tolerance."""
    return math.sqrt(2 - 2 * threshold) + DISTANCE_TOLERANCE


def iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(rows))
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def select_pivots(vectors: pa.Array, threshold: float) -> np.ndarray:
    """Greedily select zero-padded unit vectors with pairwise similarity below ``threshold``."""
    pivots = np.zeros(
        (len(vectors), pc.max(pc.list_value_length(vectors)).as_py() or 0)
    )
    for rows, matrix in iter_matrices_by_dimension(vectors):
        pivots[rows, : matrix.shape[1]] = _normalize_rows(matrix)
    n_selected = 0
    for pivot in pivots:
        if not (pivots[:n_selected] @ pivot >= threshold).any():
            pivots[n_selected], n_selected = pivot, n_selected + 1
    return pivots[:n_selected]


class PivotPartitioner:
    """Assign each vector to the core (cell 2 p) or shell (cell 2 p + 1) of its nearest pivot p.

    The core radius is half the link distance, so by the triangle inequality all vectors in a core
    are linked to each other.
    """

    def __init__(self, pivots: np.ndarray, threshold: float) -> None:
        self._pivots = pivots
        self._reach = max_link_distance(threshold)

    def home(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and its distance to that cell's pivot."""
        nearest = np.empty(len(vectors), np.int32)
        distances = np.empty(len(vectors))
        for rows, pivot_dists in self._distances(vectors):
            nearest[rows], distances[rows] = pivot_dists.argmin(
                axis=1
            ), pivot_dists.min(axis=1)
        return (
            2 * nearest + (distances > self._reach / 2 - DISTANCE_TOLERANCE),
            distances,
        )

    def visits(
        self, vectors: pa.Array, home_cells: np.ndarray, radii: np.ndarray
    ) -> pa.ListArray:
        """Return the other cells each vector must probe for matches, with their pivot distances.

        By the triangle inequality, a cell can be pruned if the distance to its pivot exceeds its
        radius plus the link distance. A link into the cell also crosses the hyperplane bisecting
        the two pivots, so one endpoint is within half the link distance of that hyperplane, and
        only that endpoint needs to be replicated. For shell-core links, the shell vector is always
        the one replicated, using the full link distance, to avoid replicating dense cores.
        """
        cell_ids = np.arange(len(radii), dtype=np.int32)
        batches = []
        for rows, pivot_dists in self._distances(vectors):
            home_cell = home_cells[rows, None]
            home_dists = np.take_along_axis(pivot_dists, home_cell // 2, axis=1)
            inter_pivot_dists = _cosine_to_euclidean(
                self._pivots[home_cells[rows] // 2] @ self._pivots.T
            )
            plane_dists = (pivot_dists**2 - home_dists**2 - DISTANCE_TOLERANCE) / (
                2 * inter_pivot_dists + DISTANCE_TOLERANCE
            )
            cell_dists = pivot_dists.repeat(2, axis=1)
            plane_dists = plane_dists.repeat(2, axis=1)
            should_replicate = np.where(
                cell_ids % 2 == home_cell % 2,
                (cell_ids != home_cell) & (plane_dists <= self._reach / 2),
                (home_cell % 2 == 1) & (plane_dists <= self._reach),
            )
            positions, cells = np.nonzero(
                should_replicate & (cell_dists <= radii + self._reach)
            )
            batches.append(
                (rows[positions], cell_ids[cells], cell_dists[positions, cells])
            )
        rows, cells, distances = map(np.concatenate, zip(*batches))
        order = np.argsort(rows, kind="stable")
        probe_cells = pa.StructArray.from_arrays(
            [cells[order], distances[order]], ["cell", "distance"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, None, len(vectors))), probe_cells
        )

    def _distances(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(1, PRODUCTS_PER_BATCH // len(self._pivots))
        for rows, matrix in iter_matrices_by_dimension(vectors):
            dim = min(matrix.shape[1], self._pivots.shape[1])
            for start in range(0, len(rows), batch_size):
                cosines = (
                    _normalize_rows(matrix[start : start + batch_size])[:, :dim]
                    @ self._pivots[:, :dim].T
                )
                yield rows[start : start + batch_size], _cosine_to_euclidean(cosines)


def join_tile(tile: pa.Table, pivots: np.ndarray, threshold: float) -> pa.Table:
    """Join a tile's host rows with its probe (non-host) rows on cosine similarity.

    A pair can appear in the ``home`` cell of either vector. To avoid double counting, its link is
    counted in the cell whose pivot is closer to its midpoint or, on a tie, where the probe has the
    smaller id. Returns each linked row's ``id``, the total ``copies`` of its matches, and the
    smallest id in its connected component within the tile.
    """
    tile = tile.sort_by("id")
    ids, copies, distances, is_host, home_cells = (
        tile[name].to_numpy()
        for name in ("id", "copies", "distance", "is_host", "home")
    )
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for rows, matrix in iter_matrices_by_dimension(tile["vector"]):
        for probes, hosts in _find_similar_pairs(
            matrix, distances[rows], is_host[rows], threshold
        ):
            margins = _midpoint_margins(matrix, home_cells[rows], pivots, probes, hosts)
            probes, hosts = rows[probes], rows[hosts]
            should_count = np.where(margins == 0, ids[probes] < ids[hosts], margins > 0)
            probes = probes[should_count]
            hosts = hosts[should_count]
            np.add.at(n_links, probes, copies[hosts])
            np.add.at(n_links, hosts, copies[probes])
            roots = _union_components(roots, probes, hosts)
    has_links = n_links > 0
    return pa.table(
        {
            "id": ids[has_links],
            "n_links": n_links[has_links],
            "root": ids[roots[has_links]],
        }
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _find_similar_pairs(
    matrix: np.ndarray, distances: np.ndarray, is_host: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching (probe, host) row indices, comparing only rows at similar pivot distances."""
    order = np.argsort(distances)
    max_distance = max_link_distance(threshold)
    hosts = order[is_host[order]]
    probes = order[~is_host[order]]
    host_vectors = _normalize_rows(matrix[hosts])
    host_distances = distances[hosts]
    batch_size = max(1, PRODUCTS_PER_BATCH // max(1, len(hosts)))
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        low, high = np.searchsorted(
            host_distances, distances[batch[[0, -1]]] + [-max_distance, max_distance]
        )
        cosines = _normalize_rows(matrix[batch]) @ host_vectors[low:high].T
        hits = np.flatnonzero(cosines >= threshold - DISTANCE_TOLERANCE)
        if len(hits):
            left = batch[hits // (high - low)]
            right = hosts[low + hits % (high - low)]
            # Normalisation adds rounding error, so recheck borderline pairs on the raw vectors.
            is_match = cosines.take(hits) >= threshold + DISTANCE_TOLERANCE
            is_match[~is_match] = (
                _cosine_similarities(matrix[left[~is_match]], matrix[right[~is_match]])
                >= threshold
            )
            if is_match.any():
                yield left[is_match], right[is_match]


def _midpoint_margins(
    matrix: np.ndarray,
    home_cells: np.ndarray,
    pivots: np.ndarray,
    probes: np.ndarray,
    hosts: np.ndarray,
) -> np.ndarray:
    """Return a signed margin per link, positive if its midpoint is closer to the host's pivot.

    The probe's cell sums the same terms in the same order with the opposite sign, so rounding
    cannot make the two cells disagree. A shell-core link is always assigned to the core.
    """
    host_cell = home_cells[hosts[0]]
    source_cells = home_cells[probes]
    dim = min(matrix.shape[1], pivots.shape[1])
    margins = np.where(source_cells == host_cell, 0.0, 1.0)
    projections = np.empty(len(matrix))
    for source_cell in np.unique(
        source_cells[(source_cells != host_cell) & (source_cells % 2 == host_cell % 2)]
    ):
        links = np.flatnonzero(source_cells == source_cell)
        endpoints = np.flatnonzero(np.bincount(np.append(probes[links], hosts[links])))
        normal = pivots[host_cell // 2, :dim] - pivots[source_cell // 2, :dim]
        projections[endpoints] = (
            _normalize_rows(matrix[endpoints])[:, :dim] * normal
        ).sum(axis=1)
        margins[links] = projections[probes[links]] + projections[hosts[links]]
    return margins


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return the lowest index in each row's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
