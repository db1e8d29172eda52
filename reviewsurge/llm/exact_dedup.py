"""Exact deduplication by progressive refinement, using only built-in functions.

Documents are grouped by the length of their normalized text, then by a hash of its prefix.
Only the remaining duplicate candidates are read again and hashed in full.

Null text is treated as empty, and texts are never truncated. Every row is counted, including
repeated rows and rows with a null id. Other columns may have any names and are never modified.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.llm.documents import ID, TEXT, WHITESPACE
from reviewsurge.llm.groups import filter_shared_keys, with_group_aggregates
from reviewsurge.operators.joins import drop_matching, keep_matching
from reviewsurge.sources.scratch import stage

PREFIX_BYTES = 256


def normalized_bytes(ignored_chars: str = WHITESPACE) -> Column:
    """Return the UTF-8 bytes of the text with ``ignored_chars`` removed."""
    text = F.coalesce(TEXT, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ignored_chars, text
    ).cast("binary")


def text_digest(ignored_chars: str = WHITESPACE) -> Column:
    """Return the SHA-256 digest of the normalized text as lowercase hex."""
    return F.sha2(normalized_bytes(ignored_chars), 256)


def find_duplicate_groups(
    docs: DataFrame,
    ignored_chars: str = WHITESPACE,
    prefix_bytes: int = PREFIX_BYTES,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for every row; empty input gives empty output.

    Texts are duplicates if they match after removing ``ignored_chars``. Each group keeps the text
    with the most code points, breaking ties by smallest id (nulls last). Rows that tie on both are
    all marked as kept. ``carry`` maps additional output column names to per-row expressions.
    """
    carry = carry or {}
    passthrough = F.struct(ID, *(value.alias(name) for name, value in carry.items()))
    input_df = docs.select(ID, TEXT, passthrough.alias("carried"))
    fingerprints = _compute_fingerprints(input_df, ignored_chars, prefix_bytes)
    candidate_ids = _find_candidate_ids(fingerprints)
    unique_df = drop_matching(fingerprints, candidate_ids).select(
        ID,
        F.col(ID).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "carried",
    )
    grouped_df = _group_by_full_text(
        keep_matching(input_df, candidate_ids), ignored_chars
    ).select(*unique_df.columns)
    unpacked_cols = {name: F.col("carried")[name] for name in carry}
    return unique_df.union(grouped_df).withColumns(unpacked_cols).drop("carried")


def drop_duplicates(
    docs: DataFrame, ignored_chars: str = WHITESPACE, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``find_duplicate_groups``.

    Ties, such as those between repeated rows, are broken by a hash of all columns. Partial
    aggregation means each task shuffles only its top-ranked row per group.
    """
    candidate_ids = _find_candidate_ids(
        _compute_fingerprints(docs.select(ID, TEXT), ignored_chars, prefix_bytes)
    )
    input_df = docs.select(ID, TEXT, F.struct("*").alias("row"))
    sort_key = F.struct(_dedup_sort_key(), F.xxhash64(F.col("row").cast("string")))
    deduped_df = (
        keep_matching(input_df, candidate_ids)
        .groupBy(text_digest(ignored_chars))
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    return (
        drop_matching(input_df, candidate_ids)
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _compute_fingerprints(
    docs: DataFrame, ignored_chars: str, prefix_bytes: int
) -> DataFrame:
    """Replace the text column with the ``length`` and ``prefix`` hash of its normalized bytes."""
    fingerprint_cols = {
        "length": F.length(TEXT),
        "prefix": F.xxhash64(F.substring(TEXT, 1, prefix_bytes)),
    }
    fingerprints = docs.withColumn(TEXT, normalized_bytes(ignored_chars)).withColumns(
        fingerprint_cols
    )
    return stage(fingerprints.drop(TEXT), "outlines")


def _find_candidate_ids(fingerprints: DataFrame) -> DataFrame:
    """Return the ids of rows that share both length and prefix hash with another row."""
    same_length = filter_shared_keys(fingerprints, ["length"], salt_by=ID)
    return stage(
        filter_shared_keys(same_length, ["length", "prefix"], salt_by=ID).select(ID),
        "suspects",
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that ranks duplicates by longest text, then smallest id (nulls last)."""
    neg_length = -F.coalesce(F.length(TEXT), F.lit(0))
    return F.struct(neg_length.alias("shortness"), F.isnull(ID).alias("unnamed"), ID)


def _group_by_full_text(docs: DataFrame, ignored_chars: str) -> DataFrame:
    digests = docs.withColumns(
        {"digest": F.unhex(text_digest(ignored_chars)), "rank": _dedup_sort_key()}
    )
    groups = with_group_aggregates(
        stage(digests.drop(TEXT), "digests"),
        ["digest"],
        salt_by=ID,
        best=F.min("rank"),
        group_size=F.count("*"),
    )
    return groups.withColumns(
        {"keep_id": F.col("best")[ID], "kept": F.col("rank") == F.col("best")}
    )
