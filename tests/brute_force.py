"""Brute-force, in-memory reference implementations of the text models and clustering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

import numpy as np
import regex


def terms(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


class Tfidf:
    """A dense TF-IDF vectorizer whose vocabulary is limited to the most frequent terms."""

    def __init__(
        self, texts: Sequence[str], stop_words: Collection[str], size: int = 20_000
    ):
        documents = [terms(text) for text in texts]
        term_counts = Counter(term for document in documents for term in document)
        doc_freq = Counter(term for document in documents for term in set(document))
        candidate_terms = term_counts.keys() - set(stop_words)
        self.terms = sorted(
            candidate_terms, key=lambda term: (-term_counts[term], term)
        )[:size]
        self.idf = 1 + np.log(
            [(1 + len(texts)) / (1 + doc_freq[term]) for term in self.terms]
        )

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        term_index = {term: column for column, term in enumerate(self.terms)}
        weights = np.zeros((len(texts), len(self.terms)))
        for row, text in enumerate(texts):
            for column in (
                term_index[term] for term in terms(text) if term in term_index
            ):
                weights[row, column] += self.idf[column]
        norms = np.linalg.norm(weights, axis=1, keepdims=True)
        return weights / np.where(norms > 0, norms, 1)


def _class_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def predict_probabilities(features: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Return positive-class probabilities. ``params`` is the coefficients, then the intercept."""
    return 1 / (1 + np.exp(-(features @ params[:-1] + params[-1])))


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, params: np.ndarray
) -> float:
    probs = predict_probabilities(features, params)
    losses = -np.log(np.where(labels == 1, probs, 1 - probs))
    return _class_weights(labels) @ losses + params[:-1] @ params[:-1] / 2


def logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by minimizing ``logistic_objective`` with Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = _class_weights(labels)
    penalty_mask = np.append(np.ones(features.shape[1]), 0)
    params = np.zeros(design.shape[1])
    for _ in range(50):
        probs = predict_probabilities(features, params)
        gradient = design.T @ (weights * (probs - labels)) + penalty_mask * params
        if np.abs(gradient).max() < 1e-8:
            return params
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.diag(
            penalty_mask
        )
        params -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


def bayes_predictions(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    smoothed_counts = np.array(
        [1 + x_train[y_train != label].sum(axis=0) for label in (0, 1)]
    )
    scores = (
        x_test @ -np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).T
    )
    return (scores[:, 1] - scores[:, 0] > 1e-9).astype(int)


def f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def svd(matrix: np.ndarray, max_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values, up to the rank, and right singular vectors as columns."""
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    num_components = min(max_components, (singular_values > 1e-9).sum())
    return singular_values[:num_components], right_vectors[:num_components].T


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([((points - other) ** 2).sum(axis=1) for other in others]).T


def cluster_means(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def kmeans_cost(points: np.ndarray, clusters: np.ndarray) -> float:
    cluster_indices = np.unique(clusters, return_inverse=True)[1]
    return ((points - cluster_means(points, clusters)[cluster_indices]) ** 2).sum()


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost over ten k-means++ initializations, each run to convergence."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        clusters = squared_distances(points, centroids).argmin(axis=1)
        prev_clusters = None
        while not np.array_equal(clusters, prev_clusters):
            distances = squared_distances(points, cluster_means(points, clusters))
            clusters, prev_clusters = distances.argmin(axis=1), clusters
        costs.append(kmeans_cost(points, clusters))
    return min(costs)


def silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    scores = []
    for distances, cluster in zip(np.sqrt(squared_distances(points, points)), clusters):
        num_other_members = (clusters == cluster).sum() - 1
        intra_dist = distances[clusters == cluster].sum() / max(num_other_members, 1)
        inter_dist = min(
            distances[clusters == other].mean() for other in set(clusters) - {cluster}
        )
        max_dist = max(intra_dist, inter_dist)
        scores.append(
            (inter_dist - intra_dist) / max_dist
            if num_other_members and max_dist
            else 0.0
        )
    return float(np.mean(scores))
