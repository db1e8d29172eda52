"""Test near-duplicate document detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from reviewsurge.llm import minhash, strays
from reviewsurge.llm.documents import text_bytes
from reviewsurge.llm.shingles import UNIVERSE_BITS, CirculantSketcher, SimilarityConfig
from tests.comparison import values
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    smallest_reachable,
    with_clashing_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def classes(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if a and None not in (left_id, right_id)
        if 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
    ]
    roots = smallest_reachable((doc_id for doc_id, _ in rows), edges)
    return sort_nulls_first(
        (doc_id, len(a), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, a in shingle_sets
    )


def make_near_duplicates() -> list[tuple]:
    rng = random.Random(7)

    def mutate(original: list[str], n_edits: int) -> list[str]:
        mutated = list(original)
        for position in rng.sample(range(len(mutated)), n_edits):
            mutated[position] = f"edit{rng.random()}"
        return mutated

    template, chain, boundary_doc, long_doc = (
        words(rng, n) for n in (150, 200, 104, 60_000)
    )
    texts = [mutate(template, rng.randint(1, 5)) for _ in range(250)]
    related_template = template[:120] + words(rng, 30)
    texts += [mutate(related_template, 1)[rng.randint(0, 25) :] for _ in range(120)]
    texts += [chain := mutate(chain, 2) for _ in range(20)]
    texts += [template] * 30 + [
        boundary_doc,
        boundary_doc[:89],
        boundary_doc[16:],
        boundary_doc[20:],
        long_doc,
        mutate(long_doc, 50),
    ]
    texts += [words(rng, 40) for _ in range(30)]
    ids = rng.sample(range(100, 10_000), len(texts))
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (4, "one"),
        (4, "same id"),
        (50, "Same ID"),
    ]
    return [*zip(ids, map(" ".join, texts)), *edge_cases]


@pytest.mark.parametrize("chunk_bytes", [12_000, 50_000])
def test_clusters_match_brute_force_when_large_groups_are_chunked(spark, chunk_bytes):
    rows = make_near_duplicates()
    docs = with_clashing_columns(documents(spark, rows))
    clusters_df = minhash.find_near_duplicate_clusters(
        docs, SimilarityConfig(0.85), chunk_bytes
    )
    assert values(clusters_df) == classes(rows, 85)


def test_deduplication_keeps_smallest_id_per_cluster(spark):
    rows = make_near_duplicates()
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = minhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [
        row[0] for row in classes(rows, 80) if row[3]
    ]


def test_prefix_filter_prunes_dissimilar_documents_sharing_a_template(spark):
    template = words(random.Random(1), 150)
    texts = [list(template) for _ in range(300)]
    for doc_id, text in enumerate(texts):
        text[5 + doc_id % 20 :: 40] = [f"own{doc_id}"] * 4
    docs = documents(spark, enumerate(map(" ".join, texts))).withColumn(
        "text", text_bytes()
    )
    prefix_df = strays.explode_prefix_shingles(docs, SimilarityConfig(0.85))
    labeled_df = prefix_df.selectExpr(
        "*", "doc_id AS label", "1 AS weight", "1 AS reach"
    )
    assert not prefix_df.isEmpty()
    assert strays.assign_all_pairs_tiles(
        strays.open_groups(labeled_df), chunk_bytes=10
    ).isEmpty()


def test_signature_matches_circulant_minhash_definition():
    rng = np.random.default_rng(SimilarityConfig().seed)
    size = 1 << UNIVERSE_BITS
    initial_perm = rng.permutation(size)
    circulant_perm = rng.permutation(size)
    elements = rng.integers(size, size=1500)
    signature = CirculantSketcher(SimilarityConfig()).signature(
        elements.astype(np.uint64) << np.uint64(64 - UNIVERSE_BITS)
    )
    expected = [
        circulant_perm[(initial_perm[elements] + shift) % size].min()
        for shift in range(len(signature))
    ]
    assert signature.tolist() == expected


@pytest.mark.parametrize("common", [100, 600, 900])
def test_signature_agreement_estimates_jaccard_similarity(common):
    sketcher = CirculantSketcher(SimilarityConfig())
    agreements = []
    for seed in range(30):
        hashes = np.random.default_rng(seed).integers(
            1 << 64, size=2000 - common, dtype=np.uint64
        )
        agreements.append(
            sketcher.signature(hashes[:1000]) == sketcher.signature(hashes[-1000:])
        )
    assert np.mean(agreements) == pytest.approx(common / (2000 - common), abs=0.02)
