"""Test that samples are exact in size, uniform, and independent of partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewsurge.operators import sampling
from reviewsurge.queries import bombing, samples
from tests.comparison import values
from tests.corpus import to_sorted_pandas


def numbered(spark, n_rows, bombing_every=10, n_partitions=4):
    return spark.range(0, n_rows, 1, n_partitions).select(
        F.col("id").alias("recommendationid"),
        (F.col("id") % bombing_every == 0).cast("int").alias("label"),
    )


@pytest.mark.parametrize("n", [0, 1, 33_333, 100_000, 100_001])
def test_sample_exact_selects_rows_with_lowest_hashes(spark, n):
    df = numbered(spark, 100_000)
    sorted_df = df.orderBy(sampling.ticket("recommendationid", "sample", sampling.SEED))
    assert values(sampling.sample_exact(df, n)) == values(sorted_df.limit(n))


def test_extra_passes_for_large_tables_return_same_sample(spark, monkeypatch):
    df = numbered(spark, 5_000)
    expected = values(sampling.stratified_split(df))
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "_FEW_TICKETS", 10)
    assert values(sampling.stratified_split(df)) == expected


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    def sample_ids(df, seed):
        return values(sampling.sample_exact(df, 5_000, seed=seed), "recommendationid")

    df = numbered(spark, 50_000)
    ids = sample_ids(df, 1)

    assert ids == sample_ids(df.repartition(7), 1)
    assert len(set(ids) & set(sample_ids(df, 2))) < 650
    for buckets in (np.array(ids) % 20, np.array(ids) // 2_500):
        assert np.abs(np.bincount(buckets) - 250).max() < 4 * np.sqrt(250)


def test_sampling_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="repeated"):
        sampling.sample_exact(spark.range(10).withColumn("key", F.lit(1)), 5, "key")


@pytest.mark.parametrize(
    ("condition", "bombing_every", "expected"),
    [
        ("true", 20, [(0, 250), (1, 50)]),
        ("true", 4, [(0, 750), (1, 250)]),
        ("label = 0", 4, []),
    ],
    ids=["downsampled", "too_few_others", "no_bombing"],
)
def test_balance_classes_caps_ratio_at_five_to_one(
    spark, condition, bombing_every, expected
):
    df = numbered(spark, 1_000, bombing_every).where(condition)
    assert values(sampling.balance_classes(df).groupBy("label").count()) == expected


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5), st.fractions(0, 1))
def test_allocations_sum_to_total_and_are_proportional_within_one_row(sizes, fraction):
    total = int(fraction * sum(sizes))
    quotas = sampling.allocate_proportionally(total, dict(enumerate(sizes)))
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[i] * sum(sizes) - n * total) < sum(sizes)
        for i, n in enumerate(sizes)
    )


def test_stratified_split_holds_out_20_percent_per_label(spark, corpus):
    actual = to_sorted_pandas(
        samples.stratified_split(spark, corpus.folder), "recommendationid"
    )
    n_test = -(-len(corpus.labeled) // 5)
    test_counts = np.bincount(actual.label[actual.split == "test"])

    assert actual.drop(columns="split").equals(corpus.labeled.drop(columns="review"))
    assert test_counts.sum() == n_test
    assert (
        np.abs(test_counts - np.bincount(corpus.labels) * n_test / len(actual)).max()
        < 1
    )


def test_sampling_small_table_returns_all_rows(spark, corpus):
    actual = to_sorted_pandas(
        samples.sample_reviews(spark, corpus.folder), "recommendationid"
    )
    assert actual.equals(corpus.labeled)


def test_example_reviews_returns_three_source_rows_per_label(spark, corpus):
    actual = to_sorted_pandas(
        samples.example_reviews(spark, corpus.folder), "label", "position"
    )
    assert actual.position.tolist() == [1, 2, 3] * 2
    assert (
        actual.merge(corpus.sql("FROM labeled_reviews")).recommendationid.nunique() == 6
    )


def test_training_set_is_balanced_subset_of_labeled_reviews(spark, corpus):
    actual = to_sorted_pandas(
        bombing.build_training_set(spark, corpus.folder), "recommendationid"
    )
    labeled = corpus.sql(bombing.LABEL_REVIEWS_SQL)
    n_normal, n_bombing = np.bincount(labeled.label)
    matched = actual.merge(
        labeled, on=["recommendationid", "review", "label", "game", "day"]
    )

    assert np.bincount(actual.label).tolist() == [
        min(5 * n_bombing, n_normal),
        n_bombing,
    ]
    assert actual.recommendationid.is_unique and len(matched) == len(actual)
    assert np.allclose(matched.volume_z_x, matched.volume_z_y, equal_nan=True)
    assert np.allclose(matched.neg_rate_gap_x, matched.neg_rate_gap_y)
