"""Weak supervision from labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fit on distinct patterns of votes and features, weighted by their corpus counts.
"""

from __future__ import annotations

import numpy as np

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20.0

# Labelers are assumed to be better than chance, which resolves the label-switching ambiguity.
MIN_ACCURACY = 0.55

# Soft label for a span on which all labelers abstain.
UNSUPPORTED_VOTE_WEIGHT = 0.05

L2_PENALTY = 1.0
TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    A single vote gives no evidence of accuracy, so only spans with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_ITERATIONS):
        p_positive = compute_soft_labels(votes, accuracies)
        correct_votes = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = np.maximum(
            (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / total_votes, MIN_ACCURACY
        )
        if np.abs(accuracies - prev_accuracies).max() < TOLERANCE:
            return accuracies
    raise RuntimeError("The labelers' accuracies have not settled")


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each span is positive, assuming independent labeler errors."""
    return np.where(
        votes.any(axis=1), _sigmoid(votes @ _logit(accuracies)), UNSUPPORTED_VOTE_WEIGHT
    )


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to soft labels using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + L2_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + L2_PENALTY * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            return weights
    raise RuntimeError("The span classifier has not settled")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)
