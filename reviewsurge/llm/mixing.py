"""Mixing sources by temperature, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent, normalised. The exponent 1 keeps
the corpus as it is, and 0 gives all sources the same weight. It is found by bisection, as the
largest that makes the mix even enough, unless that would repeat a source too often.

Each source's documents are hashed into blocks. The source is read block by block, in a new
permutation for every epoch, until its part of the token budget is spent. Where that happens is one
row per source, and every document can tell from it how often it is read, so no text is shuffled.

Tokens are the words between ASCII white space. A null source is a source of its own. A document
with a null or blank text has no tokens and is left out. Repeated rows count one by one, but lie
side by side and are read together. A document is never cut, however long, and may have a null id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.llm.documents import ID, TEXT, named, exclude_columns
from reviewsurge.operators.joins import join_skewed
from reviewsurge.sources.scratch import stage

BISECTION_STEPS = 40

# A permutation is searched in this many bits' worth of shelves, so no task ranks all its blocks.
BUCKET_BITS = 12

SCHEDULE_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixConfig:
    """What a mix should be like.

    ``budget`` is its size as a multiple of the corpus's tokens. ``evenness`` is the entropy wanted
    of the weights, as a share of the entropy of equal weights. ``max_epochs`` limits how often any
    source is repeated, and goes before the evenness.
    """

    budget: float = 0.8
    evenness: float = 0.98
    max_epochs: float = 4.0
    block_tokens: int = 32_768
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and cannot exceed max_epochs"
            )


def choose_exponent(sizes: Mapping[int, int], recipe: MixConfig) -> float:
    """The exponent for sources of these sizes, given as token count and number of such sources."""
    total = sum(size * count for size, count in sizes.items())
    sources = sum(sizes.values())

    def too_uneven(exponent: float) -> bool:
        mass = _normalizing_constant(sizes, exponent)
        logs = sum(
            count * size**exponent * math.log(size) for size, count in sizes.items()
        )
        return math.log(mass) - exponent * logs / mass < recipe.evenness * math.log(
            sources
        )

    def repeats_allowed(exponent: float) -> bool:
        epochs = (
            recipe.budget
            * total
            * min(sizes) ** (exponent - 1)
            / _normalizing_constant(sizes, exponent)
        )
        return epochs <= recipe.max_epochs

    return (
        max(_bisect_threshold(too_uneven), _bisect_threshold(repeats_allowed))
        if len(sizes) > 1
        else 1.0
    )


def compute_source_quotas(
    docs: DataFrame, recipe: MixConfig = MixConfig(), source: str = "source"
) -> DataFrame:
    """Each source's ``tokens``, ``exponent``, ``weight``, ``quota`` of tokens and ``epochs``."""
    quotas = _compute_quotas(_with_sampling_columns(docs, source, recipe), recipe)
    return quotas.select(
        F.col("key")[0].alias(source), "tokens", "exponent", "weight", "quota", "epochs"
    )


def mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), source: str = "source"
) -> DataFrame:
    """One row per reading of a document, with ``SCHEDULE_COLUMNS`` added or replaced.

    A source never exceeds its quota, and falls short by less than its next document. Sorting by
    ``position`` gives the order of training: blocks stay whole, a source's epochs follow each
    other, and all sources advance at an even pace. No rows give no rows.
    """
    names = exclude_columns(docs.columns, SCHEDULE_COLUMNS)
    kept = [F.col("row")[name].alias(name) for name in names]
    return _expand_epochs(docs, recipe, source).select(*kept, *SCHEDULE_COLUMNS)


def resample(
    docs: DataFrame, recipe: MixConfig = MixConfig(), source: str = "source"
) -> DataFrame:
    """The rows, unchanged, each as often as ``mix`` reads it."""
    return _expand_epochs(docs, recipe, source).select("row.*")


def _normalizing_constant(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def _bisect_threshold(holds: Callable[[float], bool]) -> float:
    """The point from which on a condition holds between 0 and 1, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _with_sampling_columns(
    docs: DataFrame, source: str, recipe: MixConfig
) -> DataFrame:
    """Each row with its source as a never-null ``key``, its tokens and a random ``draw``."""
    return docs.select(
        F.struct("*").alias("row"),
        F.array(named(source)).alias("key"),
        F.regexp_count(TEXT, F.lit(r"\S+")).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(recipe.seed), ID, TEXT).alias("draw"),
        F.col(TEXT).rlike(r"\S").alias("has_tokens"),
    ).filter("has_tokens")


def _compute_quotas(measured: DataFrame, recipe: MixConfig) -> DataFrame:
    sources = measured.groupBy("key").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("size")
    )
    sources = stage(sources, "sources")
    # However many sources share n tokens, they have fewer than sqrt(2 n) distinct sizes.
    sizes = dict(sorted(sources.groupBy("tokens").count().collect()))
    exponent = choose_exponent(sizes, recipe)
    budget = recipe.budget * sum(size * count for size, count in sizes.items())
    return (
        sources.withColumn("exponent", F.lit(exponent))
        .withColumn(
            "weight", F.pow("tokens", exponent) / _normalizing_constant(sizes, exponent)
        )
        .withColumn("quota", F.round(F.col("weight") * budget).cast("long"))
        .withColumn("epochs", F.col("quota") / F.col("tokens"))
        .withColumn("last_epoch", F.expr("quota div tokens"))
        .withColumn("blocks", F.ceil(F.col("tokens") / recipe.block_tokens))
    )


def _join_source_stats(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    joined = join_skewed(
        rows, per_source, ["key"], key_sizes=per_source, salt_by="draw"
    )
    return joined.withColumn("block", F.pmod("draw", "blocks"))


def _block_shuffle_key(epoch: str, recipe: MixConfig) -> Column:
    """A block's place in its source's permutation for an epoch, as a random 63-bit number."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), "key", epoch, "block"), 1
    )


def _with_cutoffs(
    measured: DataFrame, quotas: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add each source's ``stop``: the first document of its last epoch that no longer fits.

    The search narrows from shelves to the blocks of one shelf, and on to the documents of a block.
    """
    rows = (
        _join_source_stats(measured, quotas)
        .select(
            "key",
            "n_tokens",
            "draw",
            _block_shuffle_key("last_epoch", recipe).alias("turn"),
        )
        .withColumn("shelf", F.shiftright("turn", 63 - BUCKET_BITS))
    )
    stops = quotas.select("key", (F.col("quota") % F.col("tokens")).alias("room"))
    found = ["key"]
    for level in ("shelf", "turn", "draw"):
        parts = rows.groupBy(*found, level).agg(F.sum("n_tokens").alias("own"))
        before = F.sum("own").over(Window.partitionBy(*found).orderBy(level)) - F.col(
            "own"
        )
        stops = (
            parts.join(stops, found)
            .withColumn("room", F.col("room") - before)
            .filter(F.col("room").between(0, F.col("own") - 1))
            .drop("own")
        )
        found = [*found, level]
    stops = stops.select("key", F.struct("turn", "draw").alias("stop"))
    return stage(quotas.join(stops, "key"), "stops")


def _expand_epochs(docs: DataFrame, recipe: MixConfig, source: str) -> DataFrame:
    rows = _with_sampling_columns(docs, source, recipe)
    measured = stage(rows.select("key", "n_tokens", "draw"), "token-counts")
    plan = _with_cutoffs(measured, _compute_quotas(measured, recipe), recipe)
    whole_epoch = F.col("epoch") < F.col("last_epoch")
    return (
        _join_source_stats(rows, plan)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("turn", _block_shuffle_key("epoch", recipe))
        .filter(whole_epoch | (F.struct("turn", "draw") < F.col("stop")))
        .withColumn(
            "position", (F.col("epoch") + F.col("turn") / 2.0**63) / F.col("epochs")
        )
    )
