"""Test the core formulas against precomputed expected values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewsurge.models.silhouette import sampled_silhouette
from reviewsurge.models.vocabulary import Vocabulary
from reviewsurge.operators import detection, evaluation, profiling, sampling
from reviewsurge.operators.cleaning import convert_timestamps
from tests.comparison import values
from tests.made_up import create_df, history


def near(*expected):
    return pytest.approx(expected, abs=1e-6)


def test_bombing_day_metrics(spark):
    reviews_df = create_df(spark, history("Alpha", [(10, 2)] * 19 + [(100, 90)]))
    daily_df = detection.daily_activity(convert_timestamps(reviews_df))

    spikes = values(
        detection.volume_spikes(daily_df), "volume_z", "mean_neg_rate", "neg_rate_gap"
    )
    assert spikes == [near(4.248529, 0.235, 0.665)]
    assert values(profiling.game_kpis(daily_df), "n_reviews", "neg_rate") == [
        near(290, 0.441379)
    ]


def test_tfidf_weights(spark):
    texts = ["Refund refund patch", "great patch", "the a x"]
    reviews_df = spark.createDataFrame(enumerate(texts), "id int, review string")
    weights_df = reviews_df.select(
        "id", F.inline(Vocabulary.fit(reviews_df, ["the"]).entries())
    )

    assert {
        (row.id, row.term): row.weight for row in weights_df.collect()
    } == pytest.approx(
        {
            (0, "refund"): 0.934702,
            (0, "patch"): 0.355432,
            (1, "great"): 0.795961,
            (1, "patch"): 0.605349,
        },
        abs=1e-6,
    )


def test_precision_recall_f1_and_accuracy(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] * 3 + [(1, 0)] + [(0, 0)] * 13
    predictions_df = spark.createDataFrame(pairs, "label int, prediction int")
    outcomes_df = evaluation.count_outcomes(predictions_df, {"any": "prediction"})

    bombing_metrics_df = evaluation.classification_report(outcomes_df).filter(
        "entry = 'label_1'"
    )
    assert values(bombing_metrics_df, "precision", "recall", "f1", "accuracy") == [
        near(0.5, 0.75, 0.6, 0.8)
    ]


def test_stratified_split_rounds_fractional_sizes(spark):
    labeled_df = spark.range(1_620_204).selectExpr("id", "int(id < 270034) AS label")
    held_out_df = sampling.stratified_split(labeled_df, key="id").filter(
        "split = 'test'"
    )
    assert values(held_out_df.groupBy("label").count()) == [(0, 270_034), (1, 54_007)]


def test_silhouette_uses_unsquared_distances(spark):
    rows = [(0, 0, [0.0]), (1, 0, [1.0]), (2, 1, [4.0]), (3, 1, [6.0])]
    points_df = spark.createDataFrame(
        rows, "id long, cluster int, vector array<double>"
    )
    assert values(sampled_silhouette(points_df, "id", "cluster")) == [
        near(4, 2, 4, 0.653734)
    ]
