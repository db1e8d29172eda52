"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.llm.groups import with_group_aggregates
from reviewsurge.sources.scratch import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest id.

    ``input_edges`` has two id columns, in either order, and may contain duplicates. The edge count
    never grows, edges are never collected to the driver, and a long chain converges in a
    logarithmic number of iterations. Each iteration is materialized to shared storage.
    """
    pairs = input_edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = stage(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_component_ids(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from each row's id, including itself."""
    roots = connected_components(edges).toDF(id_column, "component_id")
    return df.join(roots, id_column, "left").withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has no other neighbors."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], salt_by="other", lowest=F.min("other")
    )
    larger_neighbors = neighbors.filter(F.col("other") > F.col("node"))
    return larger_neighbors.select("other", F.least("lowest", "node")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    neighbors = with_group_aggregates(
        edges, ["node"], salt_by="root", lowest=F.min("root")
    )
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbors.select(src_node, "lowest").toDF("node", "root")
