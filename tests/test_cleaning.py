"""Tests for review deduplication, blank text detection and derived columns."""

from __future__ import annotations

import re
import sys
import unicodedata
from datetime import date
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F

from reviewsurge.functions.numeric import rounded_ratio
from reviewsurge.functions.text import (
    SPACE_SEPARATORS,
    has_visible_text,
    is_blank,
    terms,
)
from reviewsurge.functions.times import seconds_to_timestamp, utc_day, utc_month
from reviewsurge.operators import cleaning
from reviewsurge.plans import exploration, stages
from reviewsurge.queries import bombing
from reviewsurge.sources.tables import read_table
from tests.comparison import assert_same_rows, physical_plan, values
from tests.made_up import DAY, create_df, review
from tests.plans import find_operators, recorded_plans


def test_deduplication_keeps_earliest_row_and_breaks_ties_on_other_columns(spark):
    duplicates = [
        review(recommendationid=1, timestamp_created=None, review="no time"),
        review(recommendationid=1, timestamp_created=9, review="dated"),
        review(recommendationid=2, timestamp_updated=5, review="edited"),
        review(recommendationid=2, timestamp_updated=4, review="original"),
        review(recommendationid=3, review="é"),
        review(recommendationid=3, review="z"),
        review(recommendationid=None, timestamp_created=1, review="first without id"),
        review(recommendationid=None, timestamp_created=2, review="second without id"),
    ]
    clean_df = cleaning.distinct_reviews(
        create_df(spark, duplicates), ["recommendationid", "review"]
    )
    assert values(clean_df) == [
        (None, "first without id"),
        (1, "dated"),
        (2, "original"),
        (3, "z"),
    ]


def test_review_is_dropped_when_earliest_duplicate_is_blank(spark):
    raw_df = create_df(
        spark,
        [
            review(recommendationid=1, timestamp_created=1, review="\u3000"),
            review(recommendationid=1, timestamp_created=2),
            review(recommendationid=2, review="\n"),
            review(recommendationid=None, review=None),
            review(recommendationid=None),
        ],
    )
    assert values(cleaning.clean_reviews(raw_df), "recommendationid") == [None, 2]
    assert cleaning.quality_report(raw_df).first().asDict() == {
        "rows_before": 5,
        "n_duplicates": 3,
        "n_blank": 2,
        "n_null_text": 1,
        "rows_after": 2,
        "rows_removed": 3,
    }


def test_z_scores_exclude_dropped_rows_and_are_null_for_constant_column(spark):
    rows = [
        review(votes_up=votes, weighted_vote_score=0.1) for votes in (None, 1, 2, 3)
    ]
    clean_df = cleaning.clean_reviews(
        create_df(spark, [*rows, review(votes_up=999, review="")])
    )

    assert len(clean_df.columns) == 28
    assert values(clean_df, "votes_up_norm") == pytest.approx([None, -1.0, 0.0, 1.0])
    assert values(clean_df, "weighted_score_norm") == [None] * 4


def test_partial_deduplication_runs_before_shuffle(spark, sample_tables):
    deduplicated_df = cleaning.first_copies(
        read_table(spark, sample_tables, "raw_reviews")
    )
    assert "row_number(), 1, Partial" in physical_plan(deduplicated_df)


def test_deduplicated_measures_match_full_deduplication(spark, awkward_tables):
    raw_df = read_table(spark, awkward_tables, "raw_reviews")
    columns = ["recommendationid", "game", "timestamp_created", "voted_up", "votes_up"]
    expected_df = cleaning.distinct_reviews(raw_df, columns)
    assert_same_rows(
        cleaning.select_deduplicated_measures(raw_df, columns), expected_df
    )


def test_day_labels_shuffle_text_only_for_conflicting_ids(spark, sample_tables):
    with recorded_plans() as plans:
        plans.add(bombing.day_labels(spark, sample_tables))
    all_rows_plan, conflicting_ids_plan = plans
    exchanges = re.findall(r"\) Exchange\nInput .*", all_rows_plan)

    assert len(exchanges) == 1 and "review#" not in exchanges[0]
    assert "LeftSemi" in conflicting_ids_plan


def test_lookup_store_shuffles_text_once_without_broadcast(spark, sample_tables):
    with recorded_plans() as plans:
        bombing.look_up_game(spark, sample_tables)
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(plans))

    assert sum("review#" in exchange for exchange in exchanges) == 1
    assert find_operators(plans, ["BroadcastExchange"]) == []


def test_deduplicate_and_cluster_sorts_once(spark, sample_tables):
    clustered_df = cleaning.deduplicate_and_cluster(
        read_table(spark, sample_tables, "raw_reviews")
    )
    assert physical_plan(clustered_df).count(") Sort\n") == 1


@pytest.mark.usefixtures("many_partitions")
def test_deduplicate_and_cluster_matches_distinct_reviews_across_partitions(spark):
    # Synthetic duplicates: every pair of variants shares an id, and each also has a null-id row.
    choices = {
        "timestamp_created": [1, 2, None],
        "timestamp_updated": [1, None],
        "appid": [1, None],
        "game": ["Alpha", "Beta", None],
        "review": [" ", "bad", "good", None],
    }
    variants = [
        dict(zip(choices, combination)) for combination in product(*choices.values())
    ]
    groups = [*enumerate(combinations_with_replacement(variants, 2)), (None, variants)]
    duplicates = [
        review(recommendationid=key, **row) for key, group in groups for row in group
    ]
    raw_df = create_df(spark, duplicates)

    assert_same_rows(
        cleaning.deduplicate_and_cluster(raw_df).drop("shelf"),
        cleaning.distinct_reviews(raw_df),
    )


@pytest.mark.parametrize("kept", ["true", "review IS NULL", "false"])
def test_lookup_store_contains_all_clean_rows_and_columns(
    spark, awkward_tables, workspace, kept
):
    raw_df = read_table(spark, awkward_tables, "raw_reviews").filter(kept)
    clean_df = cleaning.distinct_reviews(raw_df)
    exploration.store_for_game_lookups(
        cleaning.deduplicate_and_cluster(raw_df), workspace, shelved=True
    )

    stored_df = spark.read.schema(clean_df.schema).parquet(
        workspace.require(exploration.GAME_STORE)
    )
    assert_same_rows(stored_df.drop("shelf"), clean_df)


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize("kept", ["true", "review IS NULL", "false"])
def test_cleaning_job_collects_quality_metrics_on_write(
    spark, settings, awkward_tables, workspace, adaptive, kept
):
    settings({"spark.sql.adaptive.enabled": adaptive})
    raw_df = read_table(spark, awkward_tables, "raw_reviews").filter(kept)
    report = cleaning.quality_report(raw_df).first().asDict()
    report["clean"], report["removed"] = report.pop("rows_after"), report.pop(
        "rows_removed"
    )
    assert stages.store_clean_reviews(raw_df, workspace).figures == report


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert SPACE_SEPARATORS == "".join(
        c for c in characters if unicodedata.category(c) == "Zs"
    )


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("text", "blank", "visible"),
    [
        ("", True, False),
        (" \u00a0", True, False),
        ("\t\n", False, False),
        (" ?", False, True),
    ],
)
def test_line_breaks_are_neither_blank_nor_visible_text(spark, text, blank, visible):
    assert evaluate(spark, is_blank(F.lit(text)), has_visible_text(F.lit(text))) == (
        blank,
        visible,
    )


def test_tokenization_preserves_accents_order_and_duplicates(spark):
    tokens = terms(F.lit("Don't BUY the Café x🎮a_1, buy e\u0301e"), ["the"])
    assert evaluate(spark, tokens) == (["don", "buy", "café", "a_1", "buy"],)


@pytest.mark.parametrize(
    ("seconds", "day", "month"),
    [
        (-1, date(1969, 12, 31), date(1969, 12, 1)),
        (31 * DAY - 1, date(1970, 1, 31), date(1970, 1, 1)),
        (2**62, None, None),
    ],
)
def test_day_and_month_use_utc(spark, seconds, day, month):
    timestamp = seconds_to_timestamp(F.col("id") + seconds)
    assert evaluate(spark, utc_day(timestamp), utc_month(timestamp)) == (day, month)


def test_exact_halves_round_away_from_zero(spark):
    ratios = [(201, 200), (-201, 200), (1, 3), (1, 0)]
    rounded = (rounded_ratio(F.lit(num), F.lit(denom), 2) for num, denom in ratios)
    assert evaluate(spark, *rounded) == (1.01, -1.01, 0.33, None)
