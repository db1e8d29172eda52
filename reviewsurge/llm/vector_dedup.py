"""Near-duplicate embedding detection using an exact metric range join.

Pivots partition the vectors into cells. Each vector is also replicated to every cell whose boundary
is within half the distance threshold. By the triangle inequality, this holds for one endpoint of
every cross-cell link, so cells can be joined independently without missing a link. Identical
vectors are deduplicated first, and the dense core around a pivot is linked by aggregation, without
pairwise comparisons. Other large cells are split into tiles of bounded size, and each tile emits
link counts and one link per vector instead of all matching pairs.

Replication is low for clustered data. Uniformly distributed high-dimensional vectors are replicated
to a fraction of all cells, which decreases as larger tables get more pivots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewsurge.llm.components import with_component_ids
from reviewsurge.llm.documents import add_columns, named
from reviewsurge.llm.groups import assign_tiles, with_group_aggregates
from reviewsurge.llm.pivots import PivotPartitioner, join_tile, select_pivots
from reviewsurge.sources.scratch import stage

THRESHOLD = 0.95

# Larger cells reduce replication. Size is capped by rows, and by total elements for long vectors.
CELL_ROWS = 16_384
CELL_NUMBERS = 1 << 22
GUESTS_PER_HOST = 2
VISITS_PER_BATCH = 1 << 21

# Bound the cost of collecting and broadcasting pivots. Past these limits, cells get more tiles.
MIN_PIVOTS, MAX_PIVOTS = 8, 16_384
PIVOT_NUMBERS = 1 << 22


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors of the same dimension are linked if their cosine similarity, in double precision, is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    vector is marked as kept. Vectors that are null, all zero, contain a null or non-finite element,
    or have a null id are never linked. Rows that share an id are treated as one vector, the one
    with the smallest hash. Other columns are ignored regardless of name. Empty input gives empty
    output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    input_df = embeddings.select(named(id_column).cast("long"), named(vector_column))
    valid_df = input_df.toDF("id", "vector").filter(
        F.isnotnull("id") & _is_finite_nonzero("vector")
    )
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias(
        "digest"
    )
    deduped_by_id = valid_df.groupBy("id").agg(
        F.min(F.struct(digest, "vector")).alias("one")
    )
    vectors = stage(deduped_by_id.select("id", "one.*"), "vectors")
    distinct_df = vectors.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )

    matches = _range_join(stage(distinct_df, "distinct"), threshold, cell_rows)
    match_counts = matches.groupBy("id").agg(F.sum("n_links").alias("outside"))
    link_counts = with_group_aggregates(
        vectors.select("id", "digest").join(match_counts, "id", "left"),
        ["digest"],
        salt_by="id",
        root=F.min("id"),
        n_links=F.count("*") - 1 + F.coalesce(F.max("outside"), F.lit(0)),
    )
    link_counts = stage(
        link_counts.filter("n_links > 0").select("id", "root", "n_links"), "link-counts"
    )
    links = matches.select("id", "root").union(link_counts.select("id", "root"))
    ids = (
        input_df.toDF("id", "vector")
        .select("id")
        .join(link_counts.drop("root"), "id", "left")
    )
    return with_component_ids(ids, "id", links).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: str) -> Column:
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return all_finite & F.exists(vector, lambda value: value != 0)


def _range_join(distinct_df: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Return ``id, n_links, root`` rows that count each link once per endpoint and connect both."""
    n_vectors, max_dim = distinct_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    cell_rows = max(1, min(cell_rows, CELL_NUMBERS // (max_dim or 1)))
    n_pivots = max(
        min(math.ceil(n_vectors / cell_rows), PIVOT_NUMBERS // (max_dim or 1)),
        MIN_PIVOTS,
    )
    sampled_ids = (
        distinct_df.select("id")
        .orderBy(F.xxhash64("id"))
        .limit(min(n_pivots, MAX_PIVOTS))
    )
    pivot_candidates = (
        distinct_df.join(F.broadcast(sampled_ids), "id").toArrow().sort_by("id")
    )
    sc = distinct_df.sparkSession.sparkContext
    pivots = sc.broadcast(select_pivots(pivot_candidates["vector"], threshold))

    # Materialize cell assignments so that a retried task cannot round a tie differently.
    assigned_df = add_columns(
        distinct_df.drop("digest"),
        F.col("vector"),
        "cell int, distance double",
        lambda: PivotPartitioner(pivots.value, threshold).home,
    )
    assigned_df = stage(assigned_df, "cells")
    in_core = F.col("cell") % 2 == 0
    core_df = with_group_aggregates(
        assigned_df.filter(in_core).select(
            "id", "copies", "cell", F.size("vector").alias("length")
        ),
        ["cell", "length"],
        salt_by="id",
        total=F.sum("copies"),
        root=F.min("id"),
    )
    base_df = assigned_df.withColumn("home", F.col("cell"))
    probe_df = _replicate_to_neighbor_cells(base_df, pivots, threshold).unionByName(
        base_df.filter(~in_core)
    )
    tile_links = _group_into_tiles(base_df, probe_df, cell_rows).applyInArrow(
        lambda tile: join_tile(tile, pivots.value, threshold),
        "id long, n_links long, root long",
    )
    core_links = core_df.select(
        "id", (F.col("total") - F.col("copies")).alias("n_links"), "root"
    )
    return stage(tile_links, "tile-links").union(stage(core_links, "core-links"))


def _replicate_to_neighbor_cells(
    base_df: DataFrame, pivots: Broadcast, threshold: float
) -> DataFrame:
    """Emit each vector once per neighboring ``cell`` in range, with its ``distance`` in that cell."""
    radii = np.full(2 * len(pivots.value), -np.inf)
    for cell, radius in base_df.groupBy("cell").max("distance").collect():
        radii[cell] = radius

    def add_neighbor_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partitioner = PivotPartitioner(pivots.value, threshold)
        step = VISITS_PER_BATCH // max(1, len(radii))
        for batch in batches:
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                neighbor_cells = partitioner.visits(
                    chunk["vector"], chunk["home"].to_numpy(), radii
                )
                yield chunk.append_column("visits", neighbor_cells)

    df = base_df.select("id", "copies", "home", "vector")
    placeholder = F.lit(None).cast("array<struct<cell: int, distance: double>>")
    routed_df = df.mapInArrow(
        add_neighbor_cells, df.withColumn("visits", placeholder).schema
    )
    return routed_df.select("id", "copies", "home", "vector", F.inline("visits"))


def _group_into_tiles(
    base_df: DataFrame, probe_df: DataFrame, cell_rows: int
) -> GroupedData:
    """Group each cell's base (host) and probe (guest) rows into tiles that bound both join sides."""
    base_df = base_df.withColumn("is_host", F.lit(True))
    combined_df = base_df.unionByName(probe_df.withColumn("is_host", F.lit(False)))
    split_counts = combined_df.groupBy("cell").agg(
        F.ceil(F.count_if("is_host") / cell_rows).alias("host_parts"),
        F.ceil(F.count_if(~F.col("is_host")) / (cell_rows * GUESTS_PER_HOST)).alias(
            "guest_parts"
        ),
    )
    # Safe to broadcast: there are at most two rows per pivot.
    split_counts = F.broadcast(
        stage(split_counts.filter("guest_parts > 0"), "cell-sizes")
    )
    return assign_tiles(combined_df.join(split_counts, "cell"), "id").groupBy(
        "cell", "host_part", "guest_part"
    )
