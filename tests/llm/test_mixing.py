"""Test temperature mixing: exponent selection and sampling up to per-source quotas."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest

from reviewsurge.llm import mixing
from reviewsurge.llm.mixing import MixConfig
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

SIZES = [100_000, 8_000, 8_000, 500]
RECIPE = MixConfig(budget=1.0, evenness=0.95, max_epochs=6.0, block_tokens=200)
MAX_DOC_TOKENS = 40


def weights(exponent: float) -> list[float]:
    return [size**exponent / sum(other**exponent for other in SIZES) for size in SIZES]


def make_skewed_sources() -> list[tuple]:
    rng = random.Random(2)
    sources = ["web"] * 700 + ["books"] * 150 + [""] * 60 + [None] * 40
    rows = [
        (random_text(rng, rng.randint(1, MAX_DOC_TOKENS)), source) for source in sources
    ]
    rows += [(text, "web") for text in EDGE_CASE_TEXTS] + [(" ", "blank only")]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_exponent_meets_target_entropy():
    exponent = mixing.choose_exponent(
        Counter(SIZES), MixConfig(evenness=0.8, max_epochs=1000)
    )
    entropy = -sum(weight * math.log(weight) for weight in weights(exponent))
    assert entropy == pytest.approx(0.8 * math.log(len(SIZES)))


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = mixing.choose_exponent(
        Counter(SIZES), MixConfig(1.0, evenness=0.99, max_epochs=3)
    )
    assert weights(exponent)[-1] * sum(SIZES) / SIZES[-1] == pytest.approx(3)


def test_corpus_meeting_target_entropy_is_not_reweighted():
    assert mixing.choose_exponent(Counter(SIZES), MixConfig(evenness=0.1)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixConfig(budget=5, max_epochs=4)


def test_sources_are_sampled_in_blocks_up_to_quota(spark):
    rows = make_skewed_sources()
    docs = with_clashing_columns(documents(spark, rows, "source"))
    schedule = mixing.mix(docs, RECIPE).orderBy("position").collect()
    quotas = mixing.compute_source_quotas(docs, RECIPE).collect()
    assert {quota.source for quota in quotas} == {"web", "books", "", None}
    assert sum(quota.weight for quota in quotas) == pytest.approx(1)

    for quota in quotas:
        source_rows = [row for row in schedule if row.source == quota.source]
        texts = [text or "" for _, text, source in rows if source == quota.source]
        assert quota.tokens == sum(len(text.encode().split()) for text in texts)
        assert (
            quota.quota - MAX_DOC_TOKENS
            < sum(row.n_tokens for row in source_rows)
            <= quota.quota
        )
        repeat_counts = set(Counter(row.doc_id for row in source_rows).values())
        assert repeat_counts <= {math.floor(quota.epochs), math.ceil(quota.epochs)}

        block_keys = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(block_keys) == len(set(block_keys))
        assert [epoch for epoch, _ in block_keys] == sorted(
            epoch for epoch, _ in block_keys
        )
        if quota.epochs > 2:
            block_orders = {
                tuple(b for _, b in epoch)
                for _, epoch in groupby(block_keys, lambda key: key[0])
            }
            assert len(block_orders) > 2


def test_sample_is_independent_of_partitioning(spark):
    duplicate_row = (None, "a repeated row without an id", "books")
    docs = with_clashing_columns(
        documents(
            spark, [*make_skewed_sources(), duplicate_row, duplicate_row], "source"
        )
    )
    sample_df = mixing.resample(docs.coalesce(1), RECIPE)
    assert sample_df.columns == docs.columns
    assert values(sample_df, "doc_id") == values(
        mixing.mix(docs.repartition(7), RECIPE), "doc_id"
    )
