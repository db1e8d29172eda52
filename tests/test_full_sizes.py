"""Test the default sample and vocabulary size limits on tables large enough to reach them."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewsurge.models.text_model import INTERCEPT_TERM
from reviewsurge.queries import clusters, samples, training
from tests import brute_force
from tests.comparison import values
from tests.corpus import Corpus


@pytest.fixture(scope="module")
def large() -> Corpus:
    return Corpus(str(Path(os.environ["TEST_DATA_DIR"], "sf0.1")))


def test_review_sample_has_default_size(spark, large):
    sampled_ids = values(
        samples.sample_reviews(spark, large.folder), "recommendationid"
    )
    assert len(set(sampled_ids)) == len(sampled_ids) == 25_000 < len(large.labeled)


def test_embedding_samples_have_default_sizes(spark, tmp_path):
    ids = np.arange(31_000)
    vectors = list(np.random.default_rng(0).random((len(ids), 64), np.float32))
    table = pa.table(
        {"vec_id": ids, "embedding": vectors, "label": ids.astype(np.int32) % 2}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    assert values(clusters.sampled_silhouette(spark, str(tmp_path)), "n_sampled") == [
        25_000
    ]
    assert clusters.project_2d(spark, str(tmp_path)).count() == 30_000


def test_logistic_regression_converges_on_full_vocabulary(spark, large):
    fitted = dict(
        values(training.train_logistic(spark, large.folder), "term", "coefficient")
    )
    intercept = fitted.pop(INTERCEPT_TERM)
    terms = large.tfidf.terms
    labels = large.labels
    assert fitted.keys() == set(terms) and len(terms) == 20_000

    term_index = {term: column for column, term in enumerate(terms)}
    term_counts = Counter(
        (row, term_index[term])
        for row, text in enumerate(large.labeled.review)
        for term in brute_force.terms(text)
        if term in term_index
    )
    rows, columns = np.array(list(term_counts)).T
    tfidf = np.array(list(term_counts.values())) * large.tfidf.idf[columns]
    tfidf /= np.sqrt(np.bincount(rows, tfidf**2))[rows]

    coefs = np.array([fitted[term] for term in terms])
    logits = np.bincount(rows, tfidf * coefs[columns], len(labels)) + intercept
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    objective = (
        sample_weights @ (np.logaddexp(0, logits) - labels * logits) + coefs @ coefs / 2
    )
    residuals = sample_weights * (1 / (1 + np.exp(-logits)) - labels)
    gradient = np.bincount(columns, tfidf * residuals[rows]) + coefs
    # The L2 penalty makes the objective strongly convex, so the gradient bounds the optimality gap.
    assert gradient @ gradient / 2 < 1e-4 * objective
    assert abs(residuals.mean()) < 1e-4
