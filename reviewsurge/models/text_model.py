"""The text model that scoring jobs use: a vocabulary and two classifiers, stored as one table."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.functions.numeric import exceeds
from reviewsurge.functions.text import has_visible_text
from reviewsurge.models import classifiers
from reviewsurge.models.classifiers import DECISION_THRESHOLD, LinearModel
from reviewsurge.models.vocabulary import Vocabulary
from reviewsurge.schema import MODEL_TERMS

# Key of the logistic intercept row. The parentheses prevent collisions with real terms.
INTERCEPT_TERM = "(intercept)"

# Every task gets a copy of the model, so its size is checked when it is loaded.
MAX_MODEL_TERMS = 1_000_000


@dataclass(frozen=True)
class TextModel:
    """Text-only review classifier. ``bayes`` is the label-1 score minus the label-0 score."""

    vocabulary: Vocabulary
    logistic: LinearModel
    bayes: LinearModel

    @classmethod
    def fit(cls, vocabulary: Vocabulary, examples: DataFrame) -> TextModel:
        """Fit both classifiers on cached rows with ``label`` and the vocabulary's ``features``."""
        logistic = classifiers.fit_logistic(examples, len(vocabulary))
        normal, bombing = classifiers.fit_complement_bayes(examples, len(vocabulary))
        return cls(
            vocabulary,
            logistic,
            LinearModel(bombing.coefficients - normal.coefficients),
        )

    @classmethod
    def from_frame(
        cls,
        model_terms: DataFrame,
        intercept: float | None = None,
        max_terms: int = MAX_MODEL_TERMS,
    ) -> TextModel:
        """Load a stored model. Pass ``intercept`` for a table that has no intercept row."""
        table = model_terms.select(*MODEL_TERMS.names).limit(max_terms + 1).toArrow()
        if table.num_rows > max_terms:
            raise ValueError(f"The stored model has more than {max_terms} terms")
        is_intercept = pc.field("term") == INTERCEPT_TERM
        if intercept is None:
            stored_intercepts = table.filter(is_intercept)[
                "logistic_weight"
            ].to_pylist()
            if not stored_intercepts:
                raise ValueError(f"The stored model has no {INTERCEPT_TERM} row")
            intercept = stored_intercepts[0]
        table = table.filter(~is_intercept).sort_by("term")
        return cls(
            Vocabulary.from_table(table),
            LinearModel(table["logistic_weight"].to_numpy(), intercept),
            LinearModel(table["bayes_weight"].to_numpy()),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model for ``from_frame``: one row per term and one for the intercept."""
        return self.vocabulary.to_frame(
            spark,
            [{"term": INTERCEPT_TERM, "logistic_weight": self.logistic.intercept}],
            logistic_weight=self.logistic.coefficients,
            bayes_weight=self.bayes.coefficients,
        )

    def predict(
        self, reviews: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Add ``n_terms``, ``probability``, ``prediction`` and ``bayes_prediction`` to every row.

        Scoring is a narrow transformation, so it needs no shuffle and supports streaming input.
        """
        models = {"logistic": self.logistic, "bayes": self.bayes}
        scores = classifiers.linear_scores(self.vocabulary.vector(), models)
        logistic_score = F.col("_scores.logistic")
        return (
            reviews.withColumn("_scores", scores)
            .withColumns(
                {
                    "n_terms": F.col("_scores.n_terms"),
                    "probability": classifiers.probability(logistic_score),
                    "prediction": classifiers.logistic_prediction(
                        logistic_score, threshold
                    ),
                    "bayes_prediction": exceeds("_scores.bayes", 0).cast("int"),
                }
            )
            .drop("_scores")
        )

    def score(
        self, reviews: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Run ``predict`` on reviews with visible text, dropping whitespace-only reviews."""
        return self.predict(reviews.filter(has_visible_text("review")), threshold)
