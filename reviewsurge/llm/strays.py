"""Generate candidate pairs for buckets left unresolved after comparison with their leaders.

Documents generated from one template share buckets even though few of them are near duplicates, and
comparing all pairs would take quadratic time. Prefix filtering (Xiao et al., 2008) prunes most
pairs without false negatives: with shingles ordered from rare to common, the first shingle that two
similar sets share is in a short prefix of both. Documents are therefore regrouped by each of their
prefix shingles.

A *tile assignment* is a row ``doc_id, tile, side, label, leader`` that places a document in a tile.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.llm.documents import ID, TEXT, add_columns
from reviewsurge.llm.groups import (
    assign_tiles,
    filter_shared_keys,
    with_group_aggregates,
)
from reviewsurge.llm.shingles import SimilarityConfig, shingle_hashes, split_words
from reviewsurge.sources.scratch import stage

# Lower the threshold by this fraction so that rounding errors can only add candidates.
TOLERANCE = 1e-9


def centrality() -> Column:
    """Return a sort key that ranks documents by how many others share their MinHash buckets."""
    return F.struct("reach", ID)


def explode_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document and prefix ``shingle``.

    A prefix shingle is one that could be the first the document shares with a near duplicate.
    ``size`` is the document's shingle count, and ``limit`` is the maximum for such a duplicate.
    """

    def hash_batch(batch: pa.Array) -> list[list]:
        shingle_size = similarity.shingle_words
        return [
            [
                shingle_hashes(split_words(text), shingle_size).view("i8")
                for text in batch.to_pylist()
            ]
        ]

    versioned_texts = texts.select(ID, F.xxhash64(TEXT).alias("version"), TEXT)
    shingle_sets = add_columns(
        versioned_texts,
        F.col(TEXT),
        "set array<long>",
        lambda: hash_batch,
        keep=[ID, "version"],
    )
    shingles = stage(shingle_sets, "shingle-sets").select(
        ID, "version", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    threshold = similarity.threshold * (1 - TOLERANCE)
    frequency_window = Window.partitionBy(ID, "version").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        filter_shared_keys(shingles, ["shingle"], salt_by=ID, holders=F.count("*"))
        .withColumn("most_common", F.row_number().over(frequency_window))
        .filter(F.col("most_common") >= threshold * F.col("size"))
        .withColumn("limit", F.col("most_common") * (1 + 1 / threshold) - F.col("size"))
        .select(ID, "shingle", "size", "limit")
    )


def open_groups(members: DataFrame) -> DataFrame:
    """Filter labeled ``explode_prefix_shingles`` rows to groups that span multiple clusters.

    Adds role flags: ``stray`` marks documents outside the cluster of the group's ``leader``, and
    ``roomy`` marks those with ``limit >= size``. The smaller of two near duplicates is always
    ``roomy``.
    """
    size_within_limit = F.col("limit") >= F.col("size")
    members = members.select(ID, "shingle", "size", "limit", "label", "weight", "reach")
    groups = with_group_aggregates(
        stage(members, "members"),
        ["shingle"],
        salt_by=ID,
        having=(F.min("label") != F.max("label")) & F.bool_or(size_within_limit),
        chief=F.max(F.struct(size_within_limit, centrality(), ID, "label")),
        smallest=F.min("size"),
        tight_limit=F.max(F.when(~size_within_limit, F.col("limit"))),
    )
    role_flags = {
        "roomy": size_within_limit,
        "stray": F.col("label") != F.col("chief.label"),
        "leader": F.col(ID) == F.col("chief")[ID],
    }
    return stage(
        groups.filter("limit >= smallest").withColumns(role_flags).drop("chief"),
        "open-groups",
    )


def filter_oversized_groups(groups: DataFrame, chunk_bytes: int) -> DataFrame:
    """Keep the ``open_groups`` whose unmatched rows needing all-pairs comparison exceed a chunk."""
    unmatched_bytes = F.sum(F.when(F.col("stray") & F.col("roomy"), F.col("weight")))
    return with_group_aggregates(
        groups, ["shingle"], salt_by=ID, having=unmatched_bytes > chunk_bytes
    )


def assign_leader_tiles(groups: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign tiles that compare each unmatched document with its group's leader."""
    return _assign_comparison_tiles(
        groups, [(F.col("leader"), F.col("stray"))], chunk_bytes
    )


def assign_all_pairs_tiles(groups: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign tiles that compare each unmatched document with all its candidates in the group."""
    is_unmatched = F.col("stray")
    size_within_limit = F.col("roomy")
    is_small = F.col("size") <= F.col("tight_limit")
    comparisons = [
        (is_unmatched & size_within_limit, F.lit(True)),
        (
            ~is_unmatched & size_within_limit & is_small,
            is_unmatched & ~size_within_limit,
        ),
    ]
    return _assign_comparison_tiles(groups, comparisons, chunk_bytes)


def _assign_comparison_tiles(
    groups: DataFrame, comparisons: list[tuple[Column, Column]], chunk_bytes: int
) -> DataFrame:
    """Split each comparison's cross product within a group into tiles of one chunk per side.

    A comparison is a pair of predicates that select its left (host) and right (guest) rows.
    """
    roles = (
        F.when(
            condition,
            F.struct(
                F.lit(comparison_id).alias("meeting"), F.lit(is_left).alias("is_host")
            ),
        )
        for comparison_id, conditions in enumerate(comparisons)
        for is_left, condition in zip((True, False), conditions)
    )
    is_left = F.col("is_host")
    sized_groups = with_group_aggregates(
        groups.select("*", F.inline(F.array_compact(F.array(*roles)))),
        ["shingle", "meeting"],
        salt_by=ID,
        having=F.bool_or(is_left) & F.bool_or(~is_left),
        host_parts=F.ceil(F.sum(F.when(is_left, F.col("weight"))) / chunk_bytes),
        guest_parts=F.ceil(F.sum(F.when(~is_left, F.col("weight"))) / chunk_bytes),
        # Adjacent shingles usually group the same documents; hash the membership to share tiles.
        company=F.bit_xor(F.xxhash64(ID, is_left)),
    )
    return assign_tiles(sized_groups, ID).select(
        ID,
        F.xxhash64("company", "host_part", "guest_part").alias("tile"),
        F.when(is_left, 1).otherwise(-1).alias("side"),
        "label",
        F.lit(False).alias("leader"),
    )
