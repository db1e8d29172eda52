"""Tests for clustering, silhouette scores and 2D projections against brute-force references."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from reviewsurge.models import kmeans, latent, silhouette
from reviewsurge.models.batches import ConvergenceError
from reviewsurge.plans.clustering import cluster_reviews
from reviewsurge.queries import clusters
from reviewsurge.sources.tables import read_table
from tests import brute_force, made_up
from tests.comparison import values
from tests.corpus import to_sorted_pandas


def create_points_df(spark, matrix, **columns):
    table = pa.table({"id": np.arange(len(matrix)), "vector": list(matrix), **columns})
    return spark.createDataFrame(table)


def make_blobs(n_samples):
    rng = np.random.default_rng(3)
    labels = rng.choice(3, n_samples, p=[0.7, 0.2, 0.1])
    return 8 * np.eye(3)[labels] + rng.normal(size=(n_samples, 3)), labels


def test_kmeans_cost_matches_best_of_ten_restarts(spark, corpus):
    result = to_sorted_pandas(clusters.kmeans_vectors(spark, corpus.folder), "vec_id")
    cluster_ids = result.cluster.to_numpy()
    centroids = brute_force.cluster_means(corpus.points, cluster_ids)
    distances = brute_force.squared_distances(corpus.points, centroids)

    assert result.vec_id.tolist() == corpus.embeddings.vec_id.tolist()
    assert set(cluster_ids) == set(range(6))
    assert np.allclose(
        result.squared_distance,
        distances[np.arange(len(cluster_ids)), cluster_ids],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert result.squared_distance.sum() <= 1.01 * brute_force.best_kmeans_cost(
        corpus.points, 6
    )


def test_selects_cluster_count_with_highest_silhouette(spark, corpus):
    result = to_sorted_pandas(
        clusters.select_cluster_count(spark, corpus.folder), "k", "vec_id"
    )

    assert result.k.unique().tolist() == [2, 3, 4, 5, 6]
    assert set(result.k[result.chosen]) == {result.k[result.silhouette.idxmax()]}
    for k, fit in result.groupby("k"):
        cluster_ids = fit.cluster.to_numpy()
        assert set(cluster_ids) == set(range(k))
        assert np.allclose(
            fit.silhouette, brute_force.silhouette(corpus.points, cluster_ids), 0, 1e-7
        )
        cost = brute_force.kmeans_cost(corpus.points, cluster_ids)
        assert cost <= 1.01 * brute_force.best_kmeans_cost(corpus.points, k)


def test_silhouette_of_existing_labels_matches_brute_force(spark, corpus):
    has_label = corpus.embeddings.label.notna().to_numpy()
    labels = corpus.embeddings.label[has_label].to_numpy()
    expected = pytest.approx(
        brute_force.silhouette(corpus.points[has_label], labels), abs=1e-7
    )
    result_df = clusters.sampled_silhouette(spark, corpus.folder)
    assert values(result_df) == [(len(labels), len(set(labels)), len(labels), expected)]


def test_2d_projection_uses_top_two_singular_vectors(spark, corpus):
    result = to_sorted_pandas(clusters.project_2d(spark, corpus.folder), "vec_id")
    expected = corpus.points @ brute_force.svd(corpus.points, 2)[1]
    actual = result[["x", "y"]].to_numpy()

    assert result.label.equals(corpus.embeddings.label)
    assert np.allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-8
    )


def test_review_clusters_and_reports_match_brute_force(spark, corpus, workspace):
    labeled_df = read_table(spark, corpus.folder, "labeled_reviews")
    reports = cluster_reviews(labeled_df, corpus.stop_words, workspace)
    assignments = to_sorted_pandas(reports["assignments"], "recommendationid")
    cluster_ids = assignments.cluster.to_numpy()
    scores = to_sorted_pandas(reports["silhouettes"], "k")
    (chosen,) = scores[scores.chosen].itertuples()
    points = corpus.matrix @ brute_force.svd(corpus.matrix, 50)[1]

    assert set(cluster_ids) == set(range(chosen.k))
    assert chosen.silhouette == scores.silhouette.max()
    assert chosen.silhouette == pytest.approx(
        brute_force.silhouette(points, cluster_ids), abs=0.01
    )
    best_cost = brute_force.best_kmeans_cost(points, chosen.k)
    assert brute_force.kmeans_cost(points, cluster_ids) <= 1.03 * best_cost
    assert assignments.groupby(corpus.labeled.review).cluster.nunique().max() == 1
    assert to_sorted_pandas(reports["map"].drop("x", "y"), "recommendationid").equals(
        assignments
    )
    for profile in reports["profiles"].collect():
        in_cluster = cluster_ids == profile.cluster
        term_means = zip(
            corpus.matrix[in_cluster].mean(axis=0).round(9), corpus.tfidf.terms
        )
        top_terms = sorted((-mean, term) for mean, term in term_means if mean > 0)[:12]
        assert profile.size == in_cluster.sum()
        assert profile.label_rate == pytest.approx(
            corpus.labels[in_cluster].mean(), abs=5e-5
        )
        assert profile.top_terms == ", ".join(term for _, term in top_terms)


def test_review_cluster_queries_are_consistent(spark, tmp_path):
    labeled_rows = made_up.labeled(
        ["refund scam"] * 3 + ["great fun"] * 5, [1] * 3 + [0] * 5
    )
    data_dir = made_up.write_tables(tmp_path, {"labeled_reviews": labeled_rows})

    assignments_df = clusters.cluster_reviews(spark, data_dir)
    assert values(assignments_df) == values(
        clusters.review_map_2d(spark, data_dir).drop("x", "y")
    )
    assert values(clusters.review_cluster_silhouettes(spark, data_dir)) == [
        (2, 1.0, True)
    ]
    assert values(clusters.cluster_profiles(spark, data_dir).drop("cluster")) == [
        (3, 1.0, 0.375, "refund, scam"),
        (5, 0.0, 0.375, "fun, great"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        clusters.cluster_reviews,
        clusters.kmeans_vectors,
        clusters.select_cluster_count,
        clusters.project_2d,
    ],
)
def test_empty_input_returns_no_clusters(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_texts_without_terms_form_one_cluster(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"labeled_reviews": made_up.labeled(["?", "", "x"])}
    )
    assert values(clusters.cluster_reviews(spark, data_dir), "cluster") == [0, 0, 0]


def test_low_oversampling_recovers_true_clusters_regardless_of_partitioning(spark):
    matrix, true_labels = make_blobs(2_000)
    points_df = create_points_df(spark, matrix)
    (coalesced_fit,), (repartitioned_fit,) = (
        kmeans.fit_kmeans(df, "id", [3], oversampling=20)
        for df in (points_df.coalesce(1), points_df.repartition(20))
    )

    assert (
        len(set(zip(true_labels, kmeans.nearest(matrix, coalesced_fit.centres)))) == 3
    )
    assert coalesced_fit.cost == pytest.approx(
        brute_force.kmeans_cost(matrix, true_labels)
    )
    assert np.allclose(coalesced_fit.means, repartitioned_fit.means)


def test_distant_outliers_form_separate_clusters(spark):
    matrix = np.vstack(
        [make_blobs(3_000)[0], [[900.0, 0, 0], [900.0, 900.0, 0], [1_800.0, 0, 0]]]
    )
    (fit,) = kmeans.fit_kmeans(
        create_points_df(spark, matrix), "id", [6], oversampling=20
    )
    assert fit.cost <= 1.01 * brute_force.best_kmeans_cost(matrix, 6)


def test_initialization_scans_all_rows_and_finds_rare_vectors(spark):
    matrix = np.array([[0.0, 0.0]] * 500 + [[1.0, 0.0], [0.0, 1.0]])
    fits = kmeans.fit_kmeans(
        create_points_df(spark, matrix), "id", [2, 6], oversampling=1
    )
    assert [fit.k for fit in fits] == [2, 3]


def test_kmeans_raises_when_not_converged(spark):
    points_df = create_points_df(spark, np.random.default_rng(0).random((500, 2)))
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        kmeans.fit_kmeans(points_df, "id", [5], max_passes=1)


def test_empty_cluster_is_reinitialized():
    matrix, true_labels = make_blobs(300)
    centroids = np.array([[8.0, 0, 0], [0, 8, 0], [99, 99, 99]])
    (fit,) = kmeans._run_lloyd(
        [centroids], partial(kmeans._cluster_sums, matrix), matrix, 20
    )
    assert fit.k == 3
    assert fit.cost == pytest.approx(brute_force.kmeans_cost(matrix, true_labels))


def test_sampling_approximates_silhouette_and_limits_projection_size(spark):
    matrix, true_labels = make_blobs(1_500)
    points_df = create_points_df(spark, matrix, cluster=true_labels)
    expected = pytest.approx(brute_force.silhouette(matrix, true_labels), abs=0.02)

    result_df = silhouette.sampled_silhouette(
        points_df, "id", "cluster", sample_size=500
    )
    assert values(result_df) == [(1_500, 3, 500, expected)]
    assert (
        latent.project_sample_to_plane(points_df, "id", sample_size=400).count() == 400
    )


@pytest.mark.parametrize(
    ("places", "groups", "expected"),
    [
        ([0.0, 1.0, 5.0], [0, 0, 1], pytest.approx((4 / 5 + 3 / 4 + 0) / 3)),
        ([2.0, 2.0, 2.0, 2.0], [0, 0, 1, 1], 0.0),
        ([0.0, 1.0], [7, 7], None),
    ],
    ids=["singleton", "all_equal", "one_cluster"],
)
def test_silhouette_corner_cases(spark, places, groups, expected):
    points_df = create_points_df(spark, np.array(places)[:, None], cluster=groups)
    assert (
        silhouette.sampled_silhouette(points_df, "id", "cluster").first().silhouette
        == expected
    )


def test_over_relaxation_converges_faster_with_comparable_cost(monkeypatch):
    points = np.random.default_rng(0).uniform(size=(5000, 1))

    def run_kmeans() -> tuple[int, float]:
        calls = []

        def cluster_sums_spy(candidates):
            calls.append(candidates)
            return kmeans._cluster_sums(points, candidates)

        (fit,) = kmeans._run_lloyd(
            [np.sort(points, axis=0)[:6]], cluster_sums_spy, points, kmeans.MAX_PASSES
        )
        return len(calls), fit.cost

    passes, cost = run_kmeans()
    monkeypatch.setattr(kmeans, "OVERSHOOT", 0.0)
    baseline_passes, baseline_cost = run_kmeans()
    assert passes < 0.7 * baseline_passes
    assert cost <= 1.001 * baseline_cost
