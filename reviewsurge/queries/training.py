"""Queries that train text classifiers and apply them to the review feed.

Review text is the only feature, because game and day would leak the label. Queries that return a
logistic model or its feed scores are empty unless the training data contains both labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.functions.numeric import exceeds
from reviewsurge.models import classifiers, latent
from reviewsurge.models.text_model import INTERCEPT_TERM
from reviewsurge.models.vocabulary import Vocabulary, featurized
from reviewsurge.operators.cleaning import drop_null_text
from reviewsurge.plans import training, validation
from reviewsurge.queries import shared_sql as sql
from reviewsurge.queries.inputs import labeled_texts, staged_clean_texts, stop_words
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace


def _feed_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_null_text(read_table(spark, sf_dir, "review_feed", spread=True))


def _empty_unless_both_labels(
    model: classifiers.LinearModel, df: DataFrame
) -> DataFrame:
    return df if model.knows_both_labels else df.limit(0)


def train_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression on TF-IDF; return term coefficients and intercept."""
    reviews_df = labeled_texts(spark, sf_dir)
    with featurized(reviews_df, stop_words(spark, sf_dir)) as (vocabulary, train_df):
        model = classifiers.fit_logistic(train_df, len(vocabulary))
    intercept_row = {"term": INTERCEPT_TERM, "coefficient": model.intercept}
    coefficients_df = vocabulary.to_frame(
        spark, [intercept_row], coefficient=model.coefficients
    )
    return _empty_unless_both_labels(model, coefficients_df)


def _fit_bayes(
    spark: SparkSession, sf_dir: str
) -> tuple[Vocabulary, classifiers.LinearModel, classifiers.LinearModel]:
    reviews_df = labeled_texts(spark, sf_dir)
    vocabulary = Vocabulary.fit(reviews_df, stop_words(spark, sf_dir))
    train_df = reviews_df.select("label", vocabulary.vector().alias("features"))
    return vocabulary, *classifiers.fit_complement_bayes(train_df, len(vocabulary))


def train_complement_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit complement naive Bayes on TF-IDF and return each term's weight for both labels."""
    vocabulary, normal_model, bombing_model = _fit_bayes(spark, sf_dir)
    weights = {
        "weight_0": normal_model.coefficients,
        "weight_1": bombing_model.coefficients,
    }
    return vocabulary.to_frame(spark, **weights).drop("idf")


_BAYES_WEIGHTS = f"""
    {sql.TFIDF},
    masses AS (
        SELECT term, vocabulary.idf, 1 + coalesce(sum(weight) FILTER (label <> 0), 0) AS mass_0,
               1 + coalesce(sum(weight) FILTER (label <> 1), 0) AS mass_1
        FROM vocabulary JOIN weights USING (term) JOIN texts USING (recommendationid) GROUP BY ALL
    ),
    bayes AS (
        SELECT term, idf, -ln(mass_0 / sum(mass_0) OVER ()) AS weight_0,
               -ln(mass_1 / sum(mass_1) OVER ()) AS weight_1
        FROM masses
    )"""

TRAIN_COMPLEMENT_BAYES_SQL = (
    f"WITH {_BAYES_WEIGHTS} SELECT term, weight_0, weight_1 FROM bayes"
)


def predict_complement_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train complement naive Bayes on the labeled reviews and classify the feed."""
    vocabulary, normal_model, bombing_model = _fit_bayes(spark, sf_dir)
    scores = classifiers.linear_scores(
        vocabulary.vector(), {"score_0": normal_model, "score_1": bombing_model}
    )
    return (
        _feed_texts(spark, sf_dir)
        .withColumn("scores", scores)
        .select("feed_id", "scores.score_0", "scores.score_1")
        .withColumn(
            "prediction", exceeds(F.col("score_1") - F.col("score_0"), 0).cast("int")
        )
    )


PREDICT_COMPLEMENT_BAYES_SQL = f"""
    WITH {_BAYES_WEIGHTS}, {sql.weights("review_feed", "feed_id", "bayes", name="feed_weights")}
    SELECT feed_id, coalesce(sum(weight * weight_0), 0) AS score_0,
           coalesce(sum(weight * weight_1), 0) AS score_1,
           (score_1 - score_0 > 1e-9)::INTEGER AS prediction
    FROM review_feed LEFT JOIN feed_weights USING (feed_id)
    WHERE review IS NOT NULL GROUP BY feed_id
"""


def train_lsa_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train logistic regression on 100 LSA components and score the feed."""
    reviews_df = labeled_texts(spark, sf_dir)
    with featurized(reviews_df, stop_words(spark, sf_dir)) as (vocabulary, train_df):
        lsa_space = latent.fit_latent_space(
            train_df, len(vocabulary), latent.CLASSIFIER_COMPONENTS
        )
        model = classifiers.fit_latent_logistic(train_df, lsa_space)
    score = classifiers.linear_scores(vocabulary.vector(), {"score": model})["score"]
    scored_df = _feed_texts(spark, sf_dir).select(
        "feed_id",
        classifiers.probability(score).alias("probability"),
        classifiers.logistic_prediction(score).alias("prediction"),
    )
    return _empty_unless_both_labels(model, scored_df)


def save_restore_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload the text model, then score the feed with both instances.

    Matching probabilities show that the saved model does not need access to the training data.
    """
    model = training.train_text_model(
        labeled_texts(spark, sf_dir), stop_words(spark, sf_dir)
    )
    workspace = Workspace.scratch(spark, "models")
    training.save_model(model, workspace)
    fitted_scores_df = model.predict(_feed_texts(spark, sf_dir)).select(
        "feed_id", "review", F.col("probability").alias("probability_fitted")
    )
    restored_scores_df = training.load_model(workspace).predict(fitted_scores_df)
    restored_prob = F.col("probability").alias("probability_restored")
    scored_df = restored_scores_df.select(
        "feed_id", "probability_fitted", restored_prob, "bayes_prediction"
    )
    return _empty_unless_both_labels(model.logistic, scored_df)


def train_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and evaluate three classifiers; return their predictions and the best model's name."""
    labeled_df = read_table(spark, sf_dir, "labeled_reviews", spread=True)
    workspace = Workspace.scratch(spark, "classifiers")
    return training.train_classifiers(labeled_df, stop_words(spark, sf_dir), workspace)


def classifier_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the three classifiers and compare their bombing-class metrics on the held-out set."""
    labeled_df = read_table(spark, sf_dir, "labeled_reviews", spread=True)
    workspace = Workspace.scratch(spark, "classifiers")
    training.train_classifiers(labeled_df, stop_words(spark, sf_dir), workspace)
    return workspace.load("training/comparison")


def unseen_game_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each review using one model with its game held out and one with its game included."""
    reviews_df = labeled_texts(spark, sf_dir)
    workspace = Workspace.scratch(spark, "validation")
    return validation.validate_on_unseen_games(
        reviews_df, stop_words(spark, sf_dir), workspace
    )


def train_and_score_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline: clean, label by rule, balance, train and score all labeled reviews."""
    clean_df = staged_clean_texts(spark, sf_dir)
    workspace = Workspace.scratch(spark, "study")
    return training.train_and_score(clean_df, stop_words(spark, sf_dir), workspace)
