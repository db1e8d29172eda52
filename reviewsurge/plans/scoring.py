"""Score reviews with a text model, explain the scores and compare them with rule-based labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.models.classifiers import DECISION_THRESHOLD
from reviewsurge.models.term_reports import explain_scores, score_with_explanations
from reviewsurge.models.text_model import TextModel
from reviewsurge.operators import detection
from reviewsurge.operators.detection import DEFAULT_RULE, GAME_DAY, BombingRule
from reviewsurge.operators.sampling import sample_per_class
from reviewsurge.plans.training import load_model
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.workspace import Workspace


def score_and_explain(
    reviews: DataFrame,
    workspace: Workspace,
    key_col: str = REVIEW_ID,
    threshold: float = DECISION_THRESHOLD,
) -> dict[str, DataFrame]:
    """Return ``scores`` and per-term ``explanations`` for reviews with non-blank text."""
    model = load_model(workspace)
    scored = model.score(reviews, threshold)
    return {
        "scores": scored.select(key_col, "n_terms", "probability", "prediction"),
        "explanations": explain_scores(reviews, model, key_col),
    }


def score_examples(labeled: DataFrame, model: TextModel) -> DataFrame:
    """Return a small random sample per label, with predictions and their contributing terms."""
    sampled = sample_per_class(labeled)
    examples = sampled.select("label", "position", REVIEW_ID, "review", *GAME_DAY)
    return score_with_explanations(examples, model)


def score_spikes(
    reviews: DataFrame, model: TextModel, rule: BombingRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rule-based ``label`` and aggregated model predictions for each volume spike.

    Spikes are detected from counts first, so only reviews from spike days are tokenized.
    """
    day_labels = detection.label_days(detection.daily_activity(reviews), rule)
    spikes = checkpoint(day_labels.filter(rule.is_spike()))
    spike_reviews = detection.attach_day_columns(
        detection.with_day(reviews), spikes, ["label"]
    )
    return (
        model.predict(spike_reviews)
        .groupBy(*GAME_DAY)
        .agg(
            F.count("*").alias("n_reviews"),
            F.max("label").alias("label"),
            F.avg("probability").alias("mean_probability"),
            F.sum("prediction").alias("n_flagged"),
        )
    )
