"""Inference, explanation and evaluation queries for the stored text model.

No training happens here. Out-of-vocabulary terms are ignored, so a review with no known terms is
scored by the intercept alone. A probability above 0.5 is classified as review bombing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.models import term_reports
from reviewsurge.operators import detection, evaluation, selection
from reviewsurge.operators.cleaning import convert_timestamps, drop_null_text
from reviewsurge.plans.scoring import score_examples, score_spikes
from reviewsurge.queries import shared_sql as sql
from reviewsurge.queries.inputs import labeled_texts, stop_words, stored_model
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.tables import read_table

_SCORED_TEXTS = f"{sql.TEXTS}, {sql.scored('texts')}"


def _raw_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_null_text(read_table(spark, sf_dir, "raw_reviews", spread=True))


def _predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored_model(spark, sf_dir).predict(labeled_texts(spark, sf_dir))


def _logistic_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    predictions_df = _predictions(spark, sf_dir)
    return evaluation.count_outcomes(predictions_df, {"logistic": "prediction"}).drop(
        "model"
    )


def _class_scores_sql(actual: str, predicted: str) -> str:
    true_positives = f"count(*) FILTER ({actual} AND {predicted})"
    n_actual = f"count(*) FILTER ({actual})"
    n_predicted = f"count(*) FILTER ({predicted})"
    return f"""
        coalesce({true_positives} / nullif({n_predicted}, 0), 0) AS "precision",
        coalesce({true_positives} / nullif({n_actual}, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""


def score_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the review-bombing probability of each raw review, excluding blank reviews."""
    scored_df = stored_model(spark, sf_dir).score(_raw_texts(spark, sf_dir))
    return scored_df.select(REVIEW_ID, "game", "n_terms", "probability", "prediction")


SCORE_REVIEWS_SQL = f"""
    WITH {sql.scored("raw_reviews")}
    SELECT recommendationid, game, n_terms, probability, prediction FROM scored
    WHERE {sql.HAS_VISIBLE_TEXT}
"""


def explain_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed record's top ten contributing terms per class (bombing and normal)."""
    feed_df = drop_null_text(read_table(spark, sf_dir, "review_feed", spread=True))
    return term_reports.explain_scores(feed_df, stored_model(spark, sf_dir), "feed_id")


EXPLAIN_TERMS_SQL = f"""
    WITH {sql.weights("review_feed", "feed_id", "model_terms")},
    sided AS (
        SELECT *, weight * logistic_weight AS contribution, unnest(['bombing', 'normal']) AS side,
               unnest([-1, 1]) AS direction
        FROM weights
    )
    SELECT feed_id, side, row_number() OVER (
               PARTITION BY feed_id, side ORDER BY direction * round(contribution, 9), term
           )::INTEGER AS position, term, contribution
    FROM sided QUALIFY position <= 10
"""


def score_example_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three example reviews per label with their scores and contributing terms."""
    return score_examples(
        read_table(spark, sf_dir, "labeled_reviews"), stored_model(spark, sf_dir)
    )


def bombing_day_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten terms by total score contribution for each game and bombing day."""
    bombing_df = labeled_texts(spark, sf_dir).filter(F.col("label") == 1)
    return term_reports.top_terms_by_contribution(
        bombing_df, stored_model(spark, sf_dir), detection.GAME_DAY
    )


BOMBING_DAY_TERMS_SQL = f"""
    WITH {sql.weights("labeled_reviews", "recommendationid", "model_terms")},
    totals AS (
        SELECT game, day, term, sum(weight * logistic_weight) AS contribution, count(*) AS n_reviews
        FROM weights JOIN labeled_reviews USING (recommendationid) WHERE label = 1 GROUP BY ALL
    )
    SELECT game, day, row_number() OVER (
               PARTITION BY game, day ORDER BY round(contribution, 9) DESC, term
           )::INTEGER AS position, term, contribution, n_reviews
    FROM totals QUALIFY position <= 10
"""


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report vocabulary coverage and the number of reviews with no known terms, per language.

    Reviews with no known terms (``n_blind_reviews``) all receive the same score.
    """
    vocabulary = stored_model(spark, sf_dir).vocabulary
    return term_reports.compute_vocabulary_coverage(
        _raw_texts(spark, sf_dir), vocabulary, stop_words(spark, sf_dir)
    )


VOCABULARY_COVERAGE_SQL = f"""
    WITH texts AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_id FROM raw_reviews WHERE review IS NOT NULL
    ),
    occurrences AS (
        SELECT * FROM (SELECT row_id, unnest({sql.TERMS}) AS term FROM texts)
        LEFT JOIN model_terms USING (term) WHERE term NOT IN (SELECT word FROM stop_words)
    )
    SELECT language, count(DISTINCT row_id) AS n_reviews, count(term) AS n_occurrences,
           count(idf) AS n_known, n_known / nullif(n_occurrences, 0) AS known_share,
           n_reviews - count(DISTINCT row_id) FILTER (idf IS NOT NULL) AS n_blind_reviews
    FROM texts LEFT JOIN occurrences USING (row_id) GROUP BY language
"""


def text_versus_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the rule-based label with text model scores for each English review volume spike.

    Restricting to spikes controls for volume, which tests whether text alone identifies bombing.
    """
    english_df = convert_timestamps(selection.in_language(_raw_texts(spark, sf_dir)))
    return score_spikes(english_df, stored_model(spark, sf_dir))


TEXT_VERSUS_RULE_SQL = f"""
    WITH english AS (SELECT * FROM raw_reviews WHERE language = 'english' AND review IS NOT NULL),
    {sql.scored("english")}, {sql.days("scored")}
    SELECT game, day, n_reviews, label, avg(probability) AS mean_probability,
           count(*) FILTER (probability > 0.5) AS n_flagged
    FROM dated JOIN days USING (game, day) WHERE is_spike GROUP BY ALL
"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the labeled reviews by actual and predicted class."""
    return evaluation.confusion_matrix(_logistic_outcomes(spark, sf_dir))


CONFUSION_MATRIX_SQL = f"""
    WITH {_SCORED_TEXTS}
    SELECT label, prediction, count(row_id) AS n_reviews
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (label, prediction)
    LEFT JOIN scored USING (label, prediction) GROUP BY ALL
"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    return evaluation.classification_report(_logistic_outcomes(spark, sf_dir))


CLASSIFICATION_REPORT_SQL = f"""
    WITH {_SCORED_TEXTS},
    classes AS (
        SELECT 'label_0' AS entry, {_class_scores_sql("label = 0", "prediction = 0")},
               count(*) FILTER (label = 0) AS support
        FROM scored
        UNION ALL
        SELECT 'label_1', {_class_scores_sql("label = 1", "prediction = 1")},
               count(*) FILTER (label = 1)
        FROM scored
    ),
    entries AS (
        SELECT * FROM classes
        UNION ALL
        SELECT 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
        UNION ALL
        SELECT 'weighted', sum("precision" * support) / greatest(sum(support), 1),
               sum(recall * support) / greatest(sum(support), 1),
               sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
        FROM classes
    )
    SELECT *, (SELECT coalesce(avg((label = prediction)::INTEGER), 0) FROM scored) AS accuracy
    FROM entries
"""


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two stored classifiers on the bombing class and select the one with higher F1.

    The classes are imbalanced, so accuracy would reward always predicting the normal class.
    """
    prediction_cols = {"logistic": "prediction", "bayes": "bayes_prediction"}
    outcomes_df = evaluation.count_outcomes(
        _predictions(spark, sf_dir), prediction_cols
    )
    return evaluation.compare_models(outcomes_df, list(prediction_cols))


COMPARE_MODELS_SQL = f"""
    WITH {_SCORED_TEXTS},
    models AS (
        SELECT 'logistic' AS model, {_class_scores_sql("label = 1", "prediction = 1")} FROM scored
        UNION ALL
        SELECT 'bayes', {_class_scores_sql("label = 1", "bayes_prediction = 1")} FROM scored
    )
    SELECT *, row_number() OVER (ORDER BY round(f1, 12) DESC, model DESC) = 1 AS chosen FROM models
"""


def decision_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the false positive/false negative trade-off at thresholds from 5% to 95%."""
    return evaluation.threshold_sweep(_predictions(spark, sf_dir))


DECISION_THRESHOLD_SWEEP_SQL = f"""
    WITH {_SCORED_TEXTS},
    thresholds AS (SELECT unnest(range(5, 100, 5))::INTEGER AS threshold_percent),
    decided AS (
        SELECT *, probability > threshold_percent / 100 AS flagged
        FROM (SELECT label, probability, unnest(range(5, 100, 5)) AS threshold_percent FROM scored)
    )
    SELECT threshold_percent, count(*) FILTER (flagged AND label = 1) AS true_positives,
           count(*) FILTER (flagged AND label = 0) AS false_positives,
           count(*) FILTER (NOT flagged AND label = 1) AS false_negatives,
           count(*) FILTER (NOT flagged AND label = 0) AS true_negatives,
           {_class_scores_sql("label = 1", "flagged")}
    FROM thresholds LEFT JOIN decided USING (threshold_percent) GROUP BY threshold_percent
"""


def errors_by_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report classification errors per game, including bombing days with no true positives."""
    return evaluation.errors_by_game(_predictions(spark, sf_dir))


ERRORS_BY_GAME_SQL = f"""
    WITH {_SCORED_TEXTS}
    SELECT game, count(*) AS n_reviews, count(*) FILTER (label = 1) AS n_label_1,
           count(*) FILTER (label > prediction) AS false_negatives,
           count(*) FILTER (label < prediction) AS false_positives,
           avg(prediction) FILTER (label = 1) AS recall,
           count(DISTINCT day) FILTER (label = 1) AS n_bombing_days,
           n_bombing_days - count(DISTINCT day) FILTER (label = 1 AND prediction = 1)
               AS n_missed_days
    FROM scored GROUP BY game
"""
