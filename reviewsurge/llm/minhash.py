"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents whose signatures match on a band share a bucket. Every pair in a bucket is compared,
pruned or connected transitively, without materialising candidate pairs as rows:

1. Documents with identical words are deduplicated, and only one representative is bucketed.
2. Each document is assigned to a chunk of its leader, the most central document in any of its
   buckets. Chunks are verified independently, which resolves a large cluster in linear time.
3. Buckets that still span multiple chunks and clusters are compared in tiles of two chunks,
   skipping documents that an exact bound proves dissimilar; see ``strays``.

Chunk size is bounded regardless of bucket size, and only candidate texts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.llm import strays
from reviewsurge.llm.components import connected_components, with_component_ids
from reviewsurge.llm.documents import ID, TEXT, add_columns, text_bytes
from reviewsurge.llm.groups import filter_shared_keys, with_group_aggregates
from reviewsurge.llm.shingles import (
    CirculantSketcher,
    SimilarityConfig,
    find_tile_edges,
)
from reviewsurge.operators.joins import drop_matching, join_skewed, keep_matching
from reviewsurge.sources.scratch import stage

CHUNK_BYTES = 4 << 20

# Keep chunks small, since members are compared with each other as well as with their leader.
MEMBERS_PER_CHUNK = 100

# Per-row overhead added to each text's size, to bound the row count of chunks of short texts.
ROW_BYTES = 2048

EDGE_SCHEMA = "label long, joined long"


def find_near_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with a null id, null text or no words match nothing and are kept. Rows that share an id are
    treated as one node and get the same result. Texts are never truncated, and the similarity
    threshold is inclusive. Other columns are ignored regardless of name. Empty input gives empty
    output.
    """
    sketches = _compute_sketches(docs, config)
    edges = _find_duplicate_edges(docs, sketches, config, chunk_bytes)
    clusters = with_component_ids(sketches.select(ID, "n_shingles"), ID, edges)
    return clusters.withColumn("kept", F.col(ID).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_clusters``, with all input columns."""
    edges = _find_duplicate_edges(
        docs, _compute_sketches(docs, config), config, chunk_bytes
    )
    duplicate_ids = connected_components(edges).select(F.col("node").alias(ID))
    return drop_matching(
        docs.select(ID, F.struct("*").alias("row")), duplicate_ids
    ).select("row.*")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    size_bytes = F.length(text_bytes()).cast("long") + ROW_BYTES
    sketches = add_columns(
        docs.select(F.col(ID).cast("long"), TEXT, size_bytes.alias("weight")),
        text_bytes(),
        "n_shingles long, fingerprint binary, buckets array<long>",
        lambda: CirculantSketcher(config),
        keep=[ID, "weight"],
    )
    return stage(sketches, "sketches")


def _find_duplicate_edges(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    """Return id pairs whose connected components are exactly the verified near-duplicate clusters."""
    valid_sketches = sketches.dropna(subset=[ID, "fingerprint"])
    exact_duplicates = filter_shared_keys(
        valid_sketches, ["fingerprint"], salt_by=ID, original=F.min(ID)
    )
    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min(ID).alias(ID),
        F.max("weight").alias("weight"),
        F.first("buckets").alias("buckets"),
    )
    candidates = _assign_chunks(_assign_leaders(representatives), chunk_bytes)
    texts = keep_matching(docs.select(ID, TEXT), candidates.select(ID))
    texts = texts.select(ID, text_bytes().alias(TEXT)).distinct()
    texts = stage(
        candidates.select(ID, "buckets").join(texts.hint("merge"), ID),
        "candidate-texts",
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.distinct().join(texts.hint("merge"), ID).groupBy("tile")
        return stage(
            tiles.applyInArrow(lambda tile: find_tile_edges(tile, config), EDGE_SCHEMA),
            "verified",
        )

    chunk_edges = verify_tiles(_replicate_leaders_to_chunks(candidates))
    edges = exact_duplicates.select(ID, "original").union(chunk_edges)
    unresolved = _find_unresolved_docs(
        _propagate_labels(candidates.withColumn("label", F.col(ID)), chunk_edges)
    )
    if unresolved.isEmpty():
        return edges

    prefix_shingles = strays.explode_prefix_shingles(
        keep_matching(texts, unresolved.select(ID)), config
    )
    groups = strays.open_groups(prefix_shingles.join(unresolved, ID))
    if not (
        oversized_groups := strays.filter_oversized_groups(groups, chunk_bytes)
    ).isEmpty():
        leader_edges = verify_tiles(
            strays.assign_leader_tiles(oversized_groups, chunk_bytes)
        )
        edges = edges.union(leader_edges)
        groups = strays.open_groups(
            _propagate_labels(groups, connected_components(leader_edges))
        )
    return edges.union(verify_tiles(strays.assign_all_pairs_tiles(groups, chunk_bytes)))


def _assign_leaders(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with the shared ``buckets`` and leader id (``home``)."""
    entries = representatives.select(ID, "weight", F.explode("buckets").alias("bucket"))
    members = filter_shared_keys(entries, ["bucket"], salt_by=ID, size=F.count("*"))
    members = members.withColumn("reach", F.sum("size").over(Window.partitionBy(ID)))
    members = stage(members, "bucket-members")
    with_leaders = with_group_aggregates(
        members, ["bucket"], salt_by=ID, leader=F.max(strays.centrality())
    )
    candidates = with_leaders.groupBy(ID, "reach").agg(
        F.max("weight").alias("weight"),
        F.max("leader")[ID].alias("home"),
        F.collect_set("bucket").alias("buckets"),
    )
    return stage(candidates, "candidates")


def _assign_chunks(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Hash-partition each leader's group into enough chunks for its size, adding a ``chunk`` id."""
    n_chunks = F.ceil(
        F.greatest(F.sum("weight") / chunk_bytes, F.count("*") / MEMBERS_PER_CHUNK)
    )
    with_chunk_counts = with_group_aggregates(
        candidates, ["home"], salt_by=ID, parts=n_chunks
    )
    chunk_id = F.xxhash64("home", F.pmod(F.xxhash64(ID), "parts"))
    return stage(with_chunk_counts.withColumn("chunk", chunk_id), "chunks")


def _replicate_leaders_to_chunks(candidates: DataFrame) -> DataFrame:
    """Assign each document to its chunk's tile, and replicate its leader to the same tile."""
    return candidates.withColumn(ID, F.explode(F.array(ID, "home"))).select(
        ID,
        F.col("chunk").alias("tile"),
        F.lit(0).alias("side"),
        F.col(ID).alias("label"),
        (F.col(ID) == F.col("home")).alias("leader"),
    )


def _propagate_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``label`` with the target of its single outgoing edge, if it has one."""
    label_mapping = edges.toDF("label", "joined")
    label_counts = df.groupBy("label").agg(F.count("*").alias("size"))
    joined = join_skewed(
        df, label_mapping, ["label"], key_sizes=label_counts, salt_by=ID, how="left"
    )
    return joined.withColumn("label", F.coalesce("joined", "label")).drop("joined")


def _find_unresolved_docs(labeled: DataFrame) -> DataFrame:
    """Return documents in buckets that still span multiple chunks and multiple clusters."""
    members = with_group_aggregates(
        labeled.withColumn("bucket", F.explode("buckets")),
        ["bucket"],
        salt_by=ID,
        having=(F.min("label") != F.max("label")) & (F.min("chunk") != F.max("chunk")),
    )
    return stage(members.select(ID, "label", "weight", "reach").distinct(), "unsettled")
