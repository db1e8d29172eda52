"""Linear classifiers that predict ``label`` (0 or 1) from an ML vector column named ``features``."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.models.batches import SparseRows, to_struct
from reviewsurge.models.latent import LatentSpace
from reviewsurge.sources.scratch import cached

LABELS = (0, 1)
DECISION_THRESHOLD = 0.5

# Logistic regression regularization (relative to the summed loss) and stopping criteria.
L2_PENALTY = 1.0
MAX_ITERATIONS = 1_000
GRADIENT_TOLERANCE = 1e-4

BAYES_SMOOTHING = 1.0

# Approximate curvature of a single review's log loss, p * (1 - p), near the optimum.
_TYPICAL_CURVATURE = 0.2
_NEGLIGIBLE_WEIGHT = 1e-20


@dataclass(frozen=True)
class LinearModel:
    """A linear scoring model; higher scores favour label 1."""

    coefficients: np.ndarray
    intercept: float = 0.0

    @property
    def knows_both_labels(self) -> bool:
        """False for the constant model that ``fit_logistic`` returns when a label is missing."""
        return math.isfinite(self.intercept)


def linear_scores(vector: Column | str, models: Mapping[str, LinearModel]) -> Column:
    """Return a struct of a sparse vector's non-zero count (``n_terms``) and each model's score."""
    parameters = {
        name: (model.coefficients, model.intercept) for name, model in models.items()
    }

    @F.arrow_udf(", ".join(["n_terms int", *(f"{name} double" for name in parameters)]))
    def scores(vectors: pa.Array) -> pa.Array:
        rows = SparseRows.from_vectors(vectors)
        model_scores = {
            name: rows.dot(weights) + bias
            for name, (weights, bias) in parameters.items()
        }
        return to_struct(n_terms=np.diff(rows.offsets), **model_scores)

    return scores(vector)


def probability(score: Column) -> Column:
    """Convert a logit to the probability of label 1."""
    return 1 / (1 + F.exp(-score))


def logistic_prediction(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability for a logit exceeds ``threshold``, otherwise 0."""
    return (probability(score) > threshold).cast("int")


def _build_preconditioning_row(
    spark: SparkSession, n_features: int, penalty: float
) -> DataFrame:
    """Build a negligible-weight row that speeds up MLlib convergence without moving the optimum.

    MLlib scales features by their standard deviations. Rare terms have near-zero variance, so their
    penalty dominates in the scaled space and convergence takes hundreds of passes. This row adds
    the penalty's share of the curvature to each variance, which turns the scaling into a diagonal
    preconditioner.
    """
    value = (penalty / _TYPICAL_CURVATURE / _NEGLIGIBLE_WEIGHT) ** 0.5
    # Read the feature count from a column so the large array is not constant-folded into the plan.
    return spark.range(n_features, n_features + 1, numPartitions=1).select(
        F.lit(0).alias("label"),
        array_to_vector(F.array_repeat(F.lit(value), F.col("id").cast("int"))).alias(
            "features"
        ),
        F.lit(_NEGLIGIBLE_WEIGHT).alias("weight"),
    )


def fit_logistic(
    train_df: DataFrame,
    n_features: int,
    penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit a class-balanced logistic regression. ``train_df`` should be cached.

    Minimizes the summed log loss plus ``penalty`` times half the squared L2 norm of the
    coefficients. Both classes have equal total weight, and the weights sum to the row count. The
    intercept is not regularized, so single-class data gives a constant model that predicts that
    class with probability 1.
    """
    class_counts = train_df.agg(
        *(F.count_if(F.col("label") == label) for label in LABELS)
    ).first()
    if not all(class_counts):
        return LinearModel(
            np.zeros(n_features), math.inf if class_counts[1] else -math.inf
        )
    if n_features == 0:
        return LinearModel(np.zeros(0))

    n_rows = sum(class_counts)
    weight = F.lit([n_rows / (len(LABELS) * count) for count in class_counts])[
        F.col("label")
    ]
    weighted_df = train_df.select("label", "features", weight.alias("weight"))
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=GRADIENT_TOLERANCE,
    )
    model = estimator.fit(
        weighted_df.union(
            _build_preconditioning_row(train_df.sparkSession, n_features, penalty)
        )
    )
    return LinearModel(model.coefficients.toArray(), model.intercept)


def fit_latent_logistic(train_df: DataFrame, space: LatentSpace) -> LinearModel:
    """Run ``fit_logistic`` in the latent space and map the model back to the original features.

    The projection and the score are both linear, so no projection is needed at scoring time.
    """
    latent_df = train_df.select(
        "label", space.project_to_features("features").alias("features")
    )
    with cached(latent_df):
        model = fit_logistic(latent_df, space.n_components)
    return LinearModel(space.directions @ model.coefficients, model.intercept)


def fit_complement_bayes(
    train_df: DataFrame, n_features: int, smoothing: float = BAYES_SMOOTHING
) -> tuple[LinearModel, LinearModel]:
    """Fit complement naive Bayes (Rennie et al., 2003) and return one scoring model per label.

    The predicted label is the one with the higher score. A feature's weight for a label is the
    negative log of its smoothed relative frequency in the other label.
    """
    complement_counts = np.full((len(LABELS), n_features), smoothing)
    if n_features:
        totals = train_df.groupBy("label").agg(Summarizer.sum(F.col("features")))
        for label, total in totals.collect():
            complement_counts[1 - label] += total.toArray()
    weights = -np.log(complement_counts / complement_counts.sum(axis=1, keepdims=True))
    return LinearModel(weights[0]), LinearModel(weights[1])
