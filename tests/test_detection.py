"""Tests for review bombing detection and its reports, on data small enough to verify by hand."""

from __future__ import annotations

import statistics
from datetime import timedelta

import pytest

from reviewsurge.operators import detection, profiling
from reviewsurge.operators.cleaning import convert_timestamps
from tests.comparison import values
from tests.made_up import FIRST_DAY, create_df, history, review

BASELINE_DAILY_COUNTS = [(2, 0)] * 30


def day(offset):
    return FIRST_DAY + timedelta(offset)


def compute_daily_activity(spark, reviews):
    return detection.daily_activity(convert_timestamps(create_df(spark, reviews)))


def test_only_negative_volume_spikes_are_flagged_as_bombing(spark):
    reviews = history("Protest", [*BASELINE_DAILY_COUNTS, (40, 36)]) + history(
        "Launch", [(40, 2), *BASELINE_DAILY_COUNTS]
    )
    daily_df = compute_daily_activity(
        spark, reviews + history("Grumbling", [*BASELINE_DAILY_COUNTS, (2, 2)])
    )
    volumes = [2] * 30 + [40]
    volume_z = (40 - statistics.mean(volumes)) / statistics.stdev(volumes)

    bombing_days_df = detection.bombing_days(detection.label_days(daily_df))
    assert values(bombing_days_df, "game", "day", *detection.DAY_SCORES) == [
        ("Protest", day(30), pytest.approx(volume_z), pytest.approx(0.9 - 0.9 / 31))
    ]
    ranked_df = detection.rank_spikes(daily_df)
    assert values(ranked_df, "position", "game") == [(1, "Protest"), (2, "Launch")]


def test_thresholds_are_exclusive(spark):
    # The last day has a volume z-score of exactly 3.75 and a negative-rate gap of exactly 0.75.
    daily_df = compute_daily_activity(
        spark, history("Alpha", [(1, 0)] * 15 + [(10, 8)])
    )

    def count_flagged_days(*thresholds):
        return sum(
            values(
                detection.label_days(daily_df, detection.BombingRule(*thresholds)),
                "label",
            )
        )

    assert [
        count_flagged_days(3.7, 0.7),
        count_flagged_days(3.75, 0.7),
        count_flagged_days(3.7, 0.75),
    ] == [1, 0, 0]


def test_baselines_skip_empty_days_and_weight_active_days_equally(spark):
    reviews = history("Gaps", [(1, 1), (0, 0), (0, 0), (9, 0)])
    daily_df = compute_daily_activity(
        spark, reviews + history("Even", [(2, 0), (2, 2)]) + history("Once", [(3, 3)])
    )

    assert values(detection.game_baselines(daily_df)) == [
        ("Even", 2, 2.0, 0.0, 0.5),
        ("Gaps", 2, 5.0, pytest.approx(32**0.5), 0.5),
        ("Once", 1, 3.0, None, 1.0),
    ]
    unscored_df = detection.label_days(daily_df).filter("game != 'Gaps'")
    assert values(unscored_df, "volume_z", "label") == [(None, 0)] * 3
    assert values(profiling.game_kpis(daily_df), "position", "neg_rate") == [
        (1, 0.5),
        (2, 0.1),
        (3, 1),
    ]


def test_positive_reviews_inherit_bombing_day_label(spark):
    null_key_rows = [review(game=None), review(timestamp_created=None)]
    rows = history("Alpha", [*BASELINE_DAILY_COUNTS, (40, 36)]) + null_key_rows
    reviews_df = detection.with_day(convert_timestamps(create_df(spark, rows)))
    labeled_df = detection.attach_labels(
        reviews_df, detection.label_days(compute_daily_activity(spark, rows))
    )
    counts_df = labeled_df.groupBy("label", "voted_up").count()
    assert values(counts_df) == [(0, 1, 60), (1, 0, 36), (1, 1, 4)]


def test_day_without_reviews_ends_episode(spark):
    spike_counts = [(40, 40), (50, 30), (50, 35), (0, 0), (40, 20), (4, 1)]
    daily_df = detection.label_days(
        compute_daily_activity(
            spark, history("Alpha", BASELINE_DAILY_COUNTS * 3 + spike_counts)
        )
    )

    assert values(detection.bombing_episodes(daily_df).drop("game", "peak_z")) == [
        (day(90), day(92), 3, 140, 105, day(91)),
        (day(94), day(94), 1, 40, 20, day(94)),
    ]
    assert values(
        detection.bombing_aftermath(daily_df, span=1).drop("game", "last_day")
    ) == [
        (day(90), 0.0, 0.75, None),
        (day(94), None, 0.5, 0.25),
    ]


def test_correlation_is_null_for_constant_column(spark):
    rows = [
        review(review="x" * n, votes_up=n, weighted_vote_score=0.1) for n in (1, 2, 7)
    ]
    result_df = profiling.correlations(
        profiling.replace_text_with_length(create_df(spark, rows))
    )
    assert values(result_df, "correlation") == [None, None, None, 1.0]
