"""Uniform samples of an exact size that do not depend on row order or file layout.

Each row gets a seeded hash of its unique integer key (``ticket``), and the rows with the lowest
hashes are selected. The hash is one-to-one on such keys, so there are no ties. The cutoff hash is
found from a few histograms over the key column; the sample itself is then a plain filter, with no
sort and no shuffle of the rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.operators.ranking import top_per_group
from reviewsurge.schema import REVIEW_ID

# The study's random seed, ratio of label 0 to label 1, and test set fraction.
SEED = 42
NORMAL_PER_BOMBING = 5
TEST_SHARE = 0.2

MAX_CLASSES = 100
_TICKET_BITS = 64
_BITS_PER_PASS = 12

# Once at most this many candidate hashes remain, the next pass collects them individually.
_FEW_TICKETS = 50_000

Sizes = Mapping[Hashable, int]


def ticket(key: str, purpose: str, seed: int) -> Column:
    """Return a seeded hash of ``key`` for random ordering, independent for each ``purpose``."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def uniform(key: str, purpose: str, seed: int) -> Column:
    """Scale a row's sampling hash to a number between 0 and 1."""
    return ticket(key, purpose, seed) / 2.0**_TICKET_BITS + 0.5


def _collect_class_histograms(
    df: DataFrame, shift: int
) -> dict[Hashable, list[tuple[int, int]]]:
    """Collect each class's row counts by hash prefix, in ascending prefix order."""
    limit = MAX_CLASSES << _BITS_PER_PASS
    counts = df.groupBy("class", F.shiftright("ticket", shift).alias("prefix")).count()
    buckets = counts.limit(limit + 1).toArrow()
    if buckets.num_rows > limit:
        raise ValueError(f"Exact sampling supports up to {MAX_CLASSES} classes")
    histograms = defaultdict(list)
    for bucket in buckets.sort_by("prefix").to_pylist():
        histograms[bucket["class"]].append((bucket["prefix"], bucket["count"]))
    return histograms


def _find_bucket_by_rank(
    buckets: list[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the prefix and count of the bucket containing ``rank``, and the rank within it."""
    for prefix, count in buckets:
        if rank <= count:
            return prefix, count, rank
        rank -= count
    raise RuntimeError("The rows changed while they were being sampled")


def _lookup_by_class(class_col: Column, values: Sizes) -> Column:
    cases = (
        F.when(class_col.isNull() if label is None else class_col.isin(label), value)
        for label, value in values.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("bigint"))


def build_sample_filter(
    df: DataFrame,
    hash_col: Column,
    class_col: Column,
    get_quotas: Callable[[Sizes], Sizes],
) -> Column:
    """Build a predicate that selects an exact number of lowest-hash rows from each class.

    ``get_quotas`` maps class sizes to the number of rows to sample from each; a class smaller than
    its quota is selected in full. Each pass resolves 12 more bits of the cutoff hash, so
    200 million rows take two passes and 800 billion take three.
    """
    hashed = df.select(class_col.alias("class"), hash_col.alias("ticket"))
    shift = _TICKET_BITS - _BITS_PER_PASS
    histograms = _collect_class_histograms(hashed, shift)
    sizes = {
        label: sum(count for _, count in buckets)
        for label, buckets in histograms.items()
    }
    remaining = {
        label: min(quota, sizes[label])
        for label, quota in get_quotas(sizes).items()
        if quota > 0
    }

    cutoffs = {}
    while remaining:
        prefixes, n_candidates = {}, 0
        for label in list(remaining):
            prefix, count, rank = _find_bucket_by_rank(
                histograms[label], remaining.pop(label)
            )
            if rank == count:
                cutoffs[label] = ((prefix + 1) << shift) - 1
            elif shift == 0:
                raise ValueError("Exact sampling needs a key without repeated values")
            else:
                prefixes[label], remaining[label], n_candidates = (
                    prefix,
                    rank,
                    n_candidates + count,
                )
        if prefixes:
            is_candidate = F.shiftright("ticket", shift) == _lookup_by_class(
                F.col("class"), prefixes
            )
            shift = (
                0 if n_candidates <= _FEW_TICKETS else max(shift - _BITS_PER_PASS, 0)
            )
            histograms = _collect_class_histograms(hashed.filter(is_candidate), shift)
    return F.coalesce(hash_col <= _lookup_by_class(class_col, cutoffs), F.lit(False))


def sample_exact(
    df: DataFrame,
    n: int,
    key: str = REVIEW_ID,
    *,
    purpose: str = "sample",
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer."""
    hash_col = ticket(key, purpose, seed)
    return df.filter(
        build_sample_filter(
            df, hash_col, F.lit(True), lambda sizes: dict.fromkeys(sizes, n)
        )
    )


def sample_per_class(
    df: DataFrame,
    n: int = 3,
    by: str = "label",
    key: str = REVIEW_ID,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Take a small random sample of up to ``n`` rows per class, numbered in ``position``."""
    return top_per_group(df, n, [by], [ticket(key, "examples", seed)])


def balance_classes(
    df: DataFrame,
    ratio: int = NORMAL_PER_BOMBING,
    key: str = REVIEW_ID,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Keep all rows with label 1 and downsample label 0 to at most ``ratio`` times as many."""
    return df.filter(is_in_balanced_set(df, ratio, key, seed=seed))


def is_in_balanced_set(
    df: DataFrame,
    ratio: int = NORMAL_PER_BOMBING,
    key: str = REVIEW_ID,
    *,
    seed: int = SEED,
) -> Column:
    """Return the ``balance_classes`` predicate, for callers that also keep the unsampled rows."""

    def get_quotas(sizes: Sizes) -> Sizes:
        return {
            label: sizes.get(1, 0) * (1 if label == 1 else ratio) for label in sizes
        }

    return build_sample_filter(
        df, ticket(key, "balance", seed), F.col("label"), get_quotas
    )


def allocate_proportionally(total: int, sizes: Sizes) -> dict[Hashable, int]:
    """Allocate ``total`` in proportion to class sizes, using the largest remainder method."""
    population = sum(sizes.values())
    shares = {label: divmod(size * total, population) for label, size in sizes.items()}
    unallocated = total - sum(quotient for quotient, _ in shares.values())
    rounded_up = sorted(shares, key=lambda label: (-shares[label][1], str(label)))[
        :unallocated
    ]
    return {
        label: quotient + (label in rounded_up)
        for label, (quotient, _) in shares.items()
    }


def is_held_out(
    df: DataFrame,
    test_fraction: float = TEST_SHARE,
    key: str = REVIEW_ID,
    *,
    seed: int = SEED,
) -> Column:
    """Return the predicate that selects the test rows in ``stratified_split``."""

    def get_quotas(sizes: Sizes) -> Sizes:
        return allocate_proportionally(
            math.ceil(Fraction(str(test_fraction)) * sum(sizes.values())), sizes
        )

    return build_sample_filter(
        df, ticket(key, "split", seed), F.col("label"), get_quotas
    )


def stratified_split(
    df: DataFrame,
    test_fraction: float = TEST_SHARE,
    key: str = REVIEW_ID,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly the given fraction, rounded up, and 'train' for the rest.

    Each label's test count is within one row of its proportional allocation.
    """
    is_test = is_held_out(df, test_fraction, key, seed=seed)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))
