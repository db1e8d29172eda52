"""An inverted index from trigrams to documents, using only built-in Spark functions.

A posting is ``(trigram, page, documents)``: a page covers 64 consecutive ids, and ``documents`` is
a bitmask of those that contain the trigram. A trigram that occurs in every document is therefore
distributed across all pages, and posting intersections and unions are bitwise operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.llm.documents import ID, TEXT
from reviewsurge.llm.groups import MASK_BITS, bit_mask, set_bit_positions
from reviewsurge.llm.trigram_queries import AllOf, Query, trigrams_in

PAGE_BITS = 6


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings for the UTF-8 byte trigrams of each lowercased text with a non-null id.

    Materialize the index to reuse it across scans. If it is not materialized, Spark pushes the
    trigram filter down into the scan, so only the queried trigrams are shuffled.
    """
    lowercased_df = docs.dropna(subset=[ID, TEXT]).select(
        F.shiftright(F.col(ID).cast("long"), PAGE_BITS).alias("page"),
        bit_mask(F.pmod(ID, F.lit(MASK_BITS))).alias("bit"),
        F.lower(TEXT).cast("binary").alias("folded"),
    )
    start_positions = F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))
    return (
        lowercased_df.withColumn("start", F.explode(start_positions))
        .groupBy(F.substring("folded", F.col("start"), 3).alias("trigram"), "page")
        .agg(F.bit_or("bit").alias("documents"))
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``doc_id`` and the matched query ``names`` for each document that matches any query.

    ``queries`` must not be empty, and each query must require at least one trigram.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    posting = F.struct(F.col("trigram").cast("string"), "documents")
    pages_df = (
        index.filter(
            F.col("trigram").isin([trigram.encode() for trigram in query_trigrams])
        )
        .groupBy("page")
        .agg(F.map_from_entries(F.collect_list(posting)).alias("postings"))
    )
    query_masks = F.map_from_arrays(
        F.lit(list(queries)), F.array(*map(_evaluate_query, queries.values()))
    )
    any_match_mask = F.aggregate(
        F.map_values("answers"),
        F.lit(0).cast("long"),
        lambda acc, mask: acc.bitwiseOR(mask),
    )
    matched_queries = F.map_filter(
        "answers", lambda _, mask: F.getbit(mask, "place") == 1
    )
    return (
        pages_df.select("page", query_masks.alias("answers"))
        .withColumn("place", F.explode(set_bit_positions(any_match_mask)))
        .select(
            F.shiftleft("page", PAGE_BITS) + F.col("place"), F.map_keys(matched_queries)
        )
        .toDF(ID, "names")
    )


def _evaluate_query(query: Query) -> Column:
    """Return the bitmask of a page's documents that match the query."""
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    masks = map(_evaluate_query, query.terms)
    if isinstance(query, AllOf):
        return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
