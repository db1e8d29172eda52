"""Supervised jobs that train classifiers to detect review bombing from review text alone."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.numeric import exceeds
from reviewsurge.models import classifiers
from reviewsurge.models.latent import CLASSIFIER_COMPONENTS, fit_latent_space
from reviewsurge.models.text_model import TextModel
from reviewsurge.models.vocabulary import VOCABULARY_SIZE, Vocabulary, featurized
from reviewsurge.operators import evaluation, sampling
from reviewsurge.operators.cleaning import drop_null_text
from reviewsurge.plans.stages import store_training_set
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import cached, checkpoint
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)

TEXT_MODEL = "text_model"

# Listed in order of preference, which breaks ties on F1.
MODEL_NAMES = ("logistic", "bayes", "lsa")


def save_model(model: TextModel, workspace: Workspace) -> None:
    """Save the vocabulary and both classifiers, overwriting any existing model."""
    workspace.store(TEXT_MODEL, model.to_frame(workspace.spark))


def load_model(workspace: Workspace) -> TextModel:
    """Load the model written by ``save_model``."""
    return TextModel.from_frame(workspace.load(TEXT_MODEL))


def train_text_model(labeled: DataFrame, stop_words: Collection[str]) -> TextModel:
    """Fit a vocabulary and both classifiers on all given reviews."""
    with featurized(labeled, stop_words) as (vocabulary, examples):
        return TextModel.fit(vocabulary, examples)


def _log_rows(title: str, summary: DataFrame) -> None:
    for row in summary.collect():
        log.info("%s: %s", title, row.asDict())


def _fit_and_predict(
    dataset: DataFrame, vocabulary: Vocabulary, n_components: int, workspace: Workspace
) -> DataFrame:
    base_cols = [REVIEW_ID, "label", "split"]
    with cached(
        dataset.select(*base_cols, vocabulary.vector().alias("features"))
    ) as examples:
        train = examples.filter("split = 'train'")
        model = TextModel.fit(vocabulary, train)
        if model.logistic.knows_both_labels:
            save_model(model, workspace)
        else:
            log.warning(
                "The model was not saved, because the training rows lack one of the labels"
            )
        space = fit_latent_space(train, len(vocabulary), n_components)
        log.info(
            "Latent components keep %.1f%% of the variance",
            100 * space.explained_variance,
        )
        lsa_model = classifiers.fit_latent_logistic(train, space)

        models = {"logistic": model.logistic, "bayes": model.bayes, "lsa": lsa_model}
        scored = examples.withColumn(
            "scores", classifiers.linear_scores("features", models)
        )
        predictions = scored.select(
            *base_cols,
            classifiers.logistic_prediction(F.col("scores.logistic")).alias(
                "logistic_prediction"
            ),
            exceeds("scores.bayes", 0).cast("int").alias("bayes_prediction"),
            classifiers.logistic_prediction(F.col("scores.lsa")).alias(
                "lsa_prediction"
            ),
        )
        return workspace.store("training/predictions", predictions)


def train_classifiers(
    labeled: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    n_terms: int = VOCABULARY_SIZE,
    n_components: int = CLASSIFIER_COMPONENTS,
) -> DataFrame:
    """Train and evaluate three classifiers on a stratified 80/20 train/test split.

    Writes the evaluation reports and the text model. Returns each review's ``split``, the three
    predictions, and ``best_model``, the model with the highest test F1 for label 1.
    """
    _log_rows("Class", evaluation.class_balance(labeled))
    dataset = sampling.stratified_split(drop_null_text(labeled))
    vocabulary = Vocabulary.fit(dataset.filter("split = 'train'"), stop_words, n_terms)
    predictions = _fit_and_predict(dataset, vocabulary, n_components, workspace)
    _log_rows("Split", evaluation.group_composition(predictions, "split"))

    pred_cols = {name: f"{name}_prediction" for name in MODEL_NAMES}
    outcomes = checkpoint(
        evaluation.count_outcomes(predictions.filter("split = 'test'"), pred_cols)
    )
    reports = workspace.store_reports(
        "training",
        {
            "classification_reports": evaluation.classification_report(outcomes),
            "confusion_matrices": evaluation.confusion_matrix(outcomes),
            "comparison": evaluation.compare_models(outcomes, MODEL_NAMES),
        },
    )
    best = reports["comparison"].filter("chosen").first()
    log.info("The best model is %s, with an F1 of %.3f", best.model, best.f1)
    return predictions.withColumn("best_model", F.lit(best.model))


def train_and_score(
    clean_reviews: DataFrame, stop_words: Collection[str], workspace: Workspace
) -> DataFrame:
    """Apply rule-based labels to stored clean reviews, train on a balanced set, and score them all.

    Returns each review's ``role`` ('train', 'test' or 'unused') and the ``probability`` predicted
    by the saved model, which is null if either class is missing from the training data.
    """
    training_set = store_training_set(clean_reviews, workspace)
    is_test = sampling.is_held_out(training_set.rows)
    role = (
        F.when(~F.col("in_training_set"), "unused")
        .when(is_test, "test")
        .otherwise("train")
    )
    labeled = training_set.candidates.withColumn("role", role)
    fitted_model = train_text_model(training_set.rows.filter(~is_test), stop_words)

    if fitted_model.logistic.knows_both_labels:
        save_model(fitted_model, workspace)
        model = load_model(workspace)
        test_predictions = model.predict(training_set.rows.filter(is_test))
        outcomes = evaluation.count_outcomes(
            test_predictions, {"logistic": "prediction"}
        )
        report = workspace.store(
            "training/held_out", evaluation.classification_report(outcomes)
        )
        _log_rows("Held-out scores", report)
        scored = model.predict(labeled)
    else:
        log.warning(
            "No model was trained, because the training rows lack one of the labels"
        )
        scored = labeled.withColumn("probability", F.lit(None).cast("double"))
    return scored.select(REVIEW_ID, "game", "day", "label", "role", "probability")
