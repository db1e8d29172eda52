"""Text feature extraction for labeled reviews: tokenization, TF-IDF and LSA.

A term's weight is its count times 1 + ln((1 + N) / (1 + df)). Each review's weights are
L2-normalized so that long reviews do not outweigh short ones. Reviews with null text are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.functions.text import terms
from reviewsurge.models import latent
from reviewsurge.models.term_reports import top_terms_by_mean_weight
from reviewsurge.models.vocabulary import Vocabulary, featurized, rank_terms
from reviewsurge.queries import shared_sql as sql
from reviewsurge.queries.inputs import labeled_texts, stop_words
from reviewsurge.schema import REVIEW_ID


def tokenize_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each review into lowercase terms, preserving order and removing stop words."""
    tokens = terms("review", stop_words(spark, sf_dir)).alias("terms")
    tokenized = labeled_texts(spark, sf_dir).select(REVIEW_ID, tokens)
    return tokenized.withColumn("n_terms", F.size("terms"))


TOKENIZE_REVIEWS_SQL = f"""
    WITH {sql.TEXTS}
    SELECT recommendationid,
           [term FOR term IN {sql.TERMS} IF NOT list_contains(stops, term)] AS terms,
           len(terms)::INTEGER AS n_terms
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM texts)
"""


def fit_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms with their document frequencies and IDF weights."""
    return rank_terms(labeled_texts(spark, sf_dir), stop_words(spark, sf_dir))


FIT_VOCABULARY_SQL = f"WITH {sql.TFIDF} SELECT * FROM vocabulary"


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and normalized TF-IDF weight of each vocabulary term in each review."""
    reviews = labeled_texts(spark, sf_dir)
    vocabulary = Vocabulary.fit(reviews, stop_words(spark, sf_dir))
    return reviews.select(REVIEW_ID, F.inline(vocabulary.entries()))


TFIDF_WEIGHTS_SQL = f"""
    WITH {sql.TFIDF}
    SELECT recommendationid, term, term_count::INTEGER AS term_count, weight FROM weights
"""


def group_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each game's top 12 terms by mean TF-IDF weight."""
    reviews = labeled_texts(spark, sf_dir)
    vocabulary = Vocabulary.fit(reviews, stop_words(spark, sf_dir))
    return top_terms_by_mean_weight(
        reviews.withColumn("features", vocabulary.vector()), vocabulary, "game"
    )


GROUP_TOP_TERMS_SQL = f"""
    WITH {sql.TFIDF},
    sizes AS (SELECT game, count(*) AS size FROM texts GROUP BY game),
    ranked AS (
        SELECT game, term, sum(weight) / size AS mean_weight,
               row_number() OVER (PARTITION BY game ORDER BY round(mean_weight, 9) DESC, term)
                   AS place
        FROM weights JOIN texts USING (recommendationid) JOIN sizes USING (game)
        GROUP BY game, term, size QUALIFY place <= 12
    )
    SELECT game, size, coalesce(string_agg(term, ', ' ORDER BY place), '') AS top_terms,
           min_by(mean_weight, place) AS top_weight
    FROM sizes LEFT JOIN ranked USING (game) GROUP BY game, size
"""


def lsa_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 LSA components and their explained variance ratios."""
    reviews = labeled_texts(spark, sf_dir)
    with featurized(reviews, stop_words(spark, sf_dir)) as (vocabulary, examples):
        lsa_model = latent.fit_latent_space(
            examples, len(vocabulary), latent.CLASSIFIER_COMPONENTS
        )
    return spark.createDataFrame(lsa_model.to_table())


def lsa_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each review to a 50-dimensional LSA vector."""
    reviews = labeled_texts(spark, sf_dir)
    with featurized(reviews, stop_words(spark, sf_dir)) as (vocabulary, examples):
        lsa_model = latent.fit_latent_space(
            examples, len(vocabulary), latent.CLUSTER_COMPONENTS
        )
    coordinates = lsa_model.project(vocabulary.vector()).alias("coordinates")
    return reviews.select(REVIEW_ID, "label", coordinates)
