"""Test the cosine-similarity range join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reviewsurge.llm import vector_dedup
from reviewsurge.llm.pivots import PivotPartitioner, join_tile
from tests.comparison import values
from tests.llm.made_up import (
    sort_nulls_first,
    smallest_reachable,
    with_clashing_columns,
)


def make_clustered_vectors(dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(12, dim))
    noisy_vectors = centroids[rng.integers(12, size=400)] + rng.normal(
        0, 0.24, (400, dim)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.01, (200, dim))
    vectors = np.concatenate(
        [
            noisy_vectors,
            dense_cluster,
            np.tile(noisy_vectors[0], (50, 1)),
            3 * noisy_vectors[:5],
        ]
    )
    return rng.permutation(vectors).astype(np.float32).astype(float)


@pytest.mark.parametrize("width", [4, 48])
def test_finds_all_similar_pairs_across_cell_and_tile_boundaries(spark, width):
    vectors = make_clustered_vectors(width)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (a, b)
        for a, b in np.argwhere(normalized @ normalized.T >= 0.95).tolist()
        if a != b
    ]
    edges += [(-1, -2), (-2, -1)]

    truncated = vectors[0, 1:].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * width,
        [None, *truncated],
        [math.nan, *truncated],
        [math.inf, *truncated],
    ] * 2
    rows = [*enumerate(vectors.tolist()), *enumerate(invalid_vectors, 1000)]
    rows += [
        rows[0],
        (None, rows[0][1]),
        (-1, truncated),
        (-2, [2 * value for value in truncated]),
    ]
    roots = smallest_reachable((vec_id for vec_id, _ in rows), edges)
    degrees = Counter(src for src, _ in edges)

    schema = "vec_id long, embedding array<float>"
    embeddings_df = with_clashing_columns(spark.createDataFrame(rows, schema))
    expected = [
        (vec_id, degrees[vec_id], roots[vec_id], vec_id == roots[vec_id])
        for vec_id, _ in rows
    ]
    assert values(
        vector_dedup.find_near_duplicate_vectors(embeddings_df, cell_rows=40)
    ) == sort_nulls_first(expected)


def test_cosine_threshold_is_inclusive():
    rng = np.random.default_rng(0)
    for _ in range(50):
        vector = rng.choice([-3.0, 3.0], 40)
        flipped = vector * np.where(np.arange(40) == rng.integers(40), -1, 1)
        columns = {
            "id": [1, 2],
            "copies": [1, 1],
            "distance": [1.0, 1.0],
            "home": [0, 1],
        }
        tile = pa.table(
            {**columns, "vector": [vector, 7 * flipped], "is_host": [True, False]}
        )
        assert len(join_tile(tile, np.eye(1, 40), 0.95)) == 2
        assert len(join_tile(tile, np.eye(1, 40), math.nextafter(0.95, 1))) == 0


def test_only_boundary_vectors_are_replicated_to_other_cells():
    angles = np.radians([0, 30, 42, 47, 60, 90])
    vectors = pa.array(np.column_stack([np.cos(angles), np.sin(angles)]).tolist())
    partitioner = PivotPartitioner(np.eye(2), math.cos(math.radians(5)))
    home_cells, _ = partitioner.home(vectors)
    replicas = partitioner.visits(vectors, home_cells, np.array([0.0, 2.0, 0.0, 2.0]))
    assert home_cells.tolist() == [0, 1, 1, 3, 3, 2]
    assert replicas.value_lengths().to_pylist() == [0, 0, 0, 1, 0, 0]


def test_uniform_vectors_are_replicated_to_small_fraction_of_cells():
    vectors = np.random.default_rng(0).normal(size=(4196, 64))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    partitioner = PivotPartitioner(normalized[100:], 0.95)
    probes = pa.array(list(normalized[:100]))
    replicas = partitioner.visits(
        probes, partitioner.home(probes)[0], np.tile([0.0, 2.0], 4096)
    )
    assert len(replicas.values) < 0.06 * 100 * 4096


@pytest.mark.parametrize("threshold", [-0.31, 0.71, 0.93])
def test_pairs_bisected_by_cell_boundary_are_counted_once(spark, threshold):
    grid = np.array(
        [point for point in product(range(-2, 3), repeat=4) if any(point)], float
    )
    normalized = grid / np.linalg.norm(grid, axis=1, keepdims=True)
    expected_degrees = (normalized @ normalized.T >= threshold).sum(axis=1) - 1
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(grid)), "embedding": list(grid)})
    )
    result_df = vector_dedup.find_near_duplicate_vectors(
        embeddings_df, threshold, cell_rows=30
    )
    assert values(result_df, "vec_id", "n_links") == sort_nulls_first(
        list(enumerate(expected_degrees.tolist()))
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_join(tile, pivots, threshold):
        raise AssertionError("a tile was joined")

    monkeypatch.setattr(vector_dedup, "join_tile", fail_on_join)
    dense_cluster = 1 + np.random.default_rng(0).normal(0, 0.02, (3000, 16))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(dense_cluster)})
    )
    result_df = vector_dedup.find_near_duplicate_vectors(embeddings_df, cell_rows=40)
    assert set(values(result_df, "n_links", "component_id")) == {(2999, 0)}
