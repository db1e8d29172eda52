"""Remove passages that also appear in an earlier document, using a distributed suffix array.

The corpus's suffixes are bucketed by the anchor of their first window (see ``text_blocks``), so
suffixes with a long common prefix always land in the same bucket. Each bucket is sorted into a
suffix array, whose longest common prefix (LCP) array identifies the duplicates. Processing
alternates between blocks of documents and buckets, both of bounded size:

1. Count anchors per block, then find the anchors shared by multiple documents per bucket. A suffix
   with any other anchor cannot match another document and does not need to be shuffled.
2. Deduplicate the segments of the shared anchors per block and route them to their buckets.
   Segments of a hot anchor are split into single windows and spread across all buckets.
3. Sort the suffixes per bucket and report the windows that also occur under a smaller id.
4. Remove those windows from the texts of each block.

The result is exact: hashes are only used for partitioning, and matches are compared byte by byte.
The texts are shuffled once, and the records for each (block, bucket) pair are packed into one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewsurge.llm.arrays import (
    from_byte_buffer,
    ranges_to_mask,
    to_byte_buffer,
    lengths_to_offsets,
    ranges_to_indices,
    find_true_runs,
)
from reviewsurge.llm.documents import ID, TEXT, text_bytes
from reviewsurge.llm.suffix_array import build_lcp_array, build_suffix_array
from reviewsurge.llm.text_blocks import TextBlock

MIN_LENGTH = 50
BLOCK_BYTES = 6 << 20
HOT_DOCUMENTS = 4096

# Segments can be four times the size of their block; anchor counts are a third of its size.
SEGMENT_BUCKETS_PER_BLOCK = 4
COUNT_BUCKETS_PER_BLOCK = 0.5

PACKED_RECORDS_SCHEMA = "block long, bucket long, records binary, content binary"
RESULT_SCHEMA = f"{ID} long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Packed record layouts. A match is either a confirmed duplicate or inherits its source's result.
ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "u1")])
HOT_FLAG_DTYPE = np.dtype([("tag", "<u4"), ("hot", "?")])
SEGMENT_HEADER_DTYPE = np.dtype([("start", "<u4"), ("windows", "u1"), (ID, "<i8")])
MATCH_DTYPE = np.dtype([("start", "<u4"), ("windows", "u1"), ("source", "<u4")])
CONFIRMED_MATCH = 0xFFFFFFFF


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    hot_documents: int = HOT_DOCUMENTS,
) -> DataFrame:
    """Remove every window of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges
    and the ``kept`` bytes; empty input gives empty output. A range may split a multi-byte
    character. Matches are computed on the original input and never span documents. A null text is
    treated as empty and a null id as the largest id. Rows with the same id are not deduplicated
    against each other. Texts are never truncated. Other columns are ignored, whatever their names.
    """
    if min_length < 16:
        raise ValueError("Passages must be at least 16 bytes long")
    texts = docs.select(F.col(ID).cast("long"), text_bytes().alias(TEXT))
    total_bytes = texts.agg(F.sum(F.length(TEXT) + 8)).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_blocks = math.ceil(total_bytes / block_bytes)
    num_count_buckets = max(
        shuffle_partitions, math.ceil(min_blocks * COUNT_BUCKETS_PER_BLOCK)
    )
    num_segment_buckets = max(
        shuffle_partitions, min_blocks * SEGMENT_BUCKETS_PER_BLOCK
    )
    steps = _PassageDedupSteps(
        min_length, num_count_buckets, num_segment_buckets, hot_documents
    )

    def group_by_block() -> GroupedData:
        """Group texts by block with fresh attribute ids. Spark reuses the shuffle across calls."""
        block_id = F.pmod(
            F.xxhash64(ID, TEXT), F.lit(max(shuffle_partitions, min_blocks))
        )
        return (
            texts.withColumn("block", block_id).toDF(ID, TEXT, "block").groupBy("block")
        )

    def apply_per_bucket(step: Callable, packed_df: DataFrame) -> DataFrame:
        return packed_df.groupBy("bucket").applyInArrow(
            lambda packed: step(packed), PACKED_RECORDS_SCHEMA
        )

    def apply_per_block(step: Callable, packed_df: DataFrame, schema: str) -> DataFrame:
        cogrouped = group_by_block().cogroup(packed_df.groupBy("block"))
        return cogrouped.applyInArrow(lambda block, packed: step(block, packed), schema)

    anchor_counts = group_by_block().applyInArrow(
        lambda block: steps.count_anchors(block), PACKED_RECORDS_SCHEMA
    )
    shared_anchors = apply_per_bucket(steps.find_shared_anchors, anchor_counts)
    segments = apply_per_block(
        steps.send_segments, shared_anchors, PACKED_RECORDS_SCHEMA
    )
    matches = apply_per_bucket(steps.find_repeats, segments)
    return apply_per_block(steps.cut, matches, RESULT_SCHEMA)


@dataclass(frozen=True)
class _PassageDedupSteps:
    """Arrow functions applied to one block or bucket. None depends on input row order."""

    window: int
    tally_buckets: int
    segment_buckets: int
    hot_documents: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the block's documents per anchor, capped at 255, and pack the counts by bucket."""
        block = TextBlock(docs, self.window)
        segments = block.segments()
        keys = _anchor_keys(segments, self.tally_buckets)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rows = block.rows_at(segments["start"])[order]
        is_new = (np.diff(keys, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0)
        keys, counts = np.unique(keys[is_new], return_counts=True)
        anchor_counts = _build_records(
            ANCHOR_COUNT_DTYPE, keys, np.minimum(counts, 255)
        )
        return _pack_records(docs["block"][0].as_py(), keys >> 32, anchor_counts)

    def find_shared_anchors(self, packed: pa.Table) -> pa.Table:
        """Return each block's anchors that occur in multiple documents, flagging the hot ones."""
        block_ids, bucket_ids, anchor_counts = _unpack_records(
            packed, ANCHOR_COUNT_DTYPE
        )
        anchor_ids = (
            pa.array(anchor_counts["tag"]).dictionary_encode().indices.to_numpy()
        )
        totals = np.bincount(anchor_ids, anchor_counts["count"])[anchor_ids]
        is_shared = totals > 1
        hot_flags = _build_records(
            HOT_FLAG_DTYPE,
            anchor_counts["tag"][is_shared],
            totals[is_shared] > self.hot_documents,
        )
        return _pack_records(block_ids[is_shared], bucket_ids[is_shared], hot_flags)

    def send_segments(self, docs: pa.Table, packed: pa.Table) -> pa.Table:
        """Route distinct segments to their buckets.

        Match records for their duplicates return to this block through a negative bucket id.
        """
        block_id = docs["block"][0].as_py()
        block = TextBlock(docs, self.window)
        _, bucket_ids, hot_flags = _unpack_records(packed, HOT_FLAG_DTYPE)
        segments = block.segments()
        shared_keys = pa.array(bucket_ids << 32 | hot_flags["tag"])
        key_indices = pc.index_in(
            _anchor_keys(segments, self.tally_buckets), shared_keys
        )
        segments = segments[np.asarray(key_indices.is_valid())]

        is_hot = hot_flags["hot"][key_indices.drop_null().to_numpy()]
        regular_segments, regular_matches = _deduplicate_segments(
            block, segments[~is_hot]
        )
        hot_segments, hot_matches = _deduplicate_segments(block, segments[is_hot])
        hot_windows, window_matches = _deduplicate_segments(
            block, block.single_windows(hot_segments)
        )
        local_matches = np.concatenate([window_matches, hot_matches, regular_matches])

        outgoing = np.concatenate([regular_segments, hot_windows])
        target_buckets = _anchor_keys(outgoing, self.segment_buckets) >> 32
        outgoing = outgoing[np.argsort(target_buckets, kind="stable")]
        target_buckets = np.sort(target_buckets)
        headers = _build_records(
            SEGMENT_HEADER_DTYPE,
            outgoing["start"],
            outgoing["windows"],
            block.ids_at(outgoing["start"]),
        )
        packed_segments = _pack_records(
            block_id, target_buckets, headers, block.contents(outgoing)
        )
        return pa.concat_tables(
            [packed_segments, _pack_records(block_id, -1 - block_id, local_matches)]
        )

    def find_repeats(self, packed: pa.Table) -> pa.Table:
        """Build a bucket's suffix array and return the repeated windows of each block."""
        if packed["bucket"][0].as_py() < 0:
            return packed
        block_ids, bucket_ids, headers = _unpack_records(packed, SEGMENT_HEADER_DTYPE)
        text, _ = to_byte_buffer(packed["content"])
        window_counts = headers["windows"].astype(np.int64)
        offsets = lengths_to_offsets(window_counts + self.window - 1)
        byte_to_segment = np.repeat(
            np.arange(len(headers), dtype=np.int32), np.diff(offsets)
        )

        suffix_array = build_suffix_array(
            text, self.window, ranges_to_mask(len(text), offsets[:-1], window_counts)
        )
        group_starts = np.flatnonzero(
            build_lcp_array(text, suffix_array, self.window) < self.window
        )
        doc_ids = headers[ID][byte_to_segment[suffix_array]]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(doc_ids)),
        )
        is_repeated = np.zeros(len(text), bool)
        is_repeated[suffix_array[doc_ids > min_doc_ids]] = True

        starts, lengths = find_true_runs(is_repeated)
        segment_ids = byte_to_segment[starts]
        block_positions = headers["start"][segment_ids] + starts - offsets[segment_ids]
        return _pack_records(
            block_ids[segment_ids],
            bucket_ids[segment_ids],
            _build_records(MATCH_DTYPE, block_positions, lengths, CONFIRMED_MATCH),
        )

    def cut(self, docs: pa.Table, packed: pa.Table) -> pa.Table:
        """Remove the bytes of all repeated windows from a block's texts."""
        block = TextBlock(docs, self.window)
        starts, window_counts = find_true_runs(
            _find_repeated_windows(block, _unpack_records(packed, MATCH_DTYPE)[2])
        )
        ends = starts + window_counts + self.window - 1
        rows = block.rows_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        span_offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        kept_bytes = block.data[~ranges_to_mask(len(block.data), starts, ends - starts)]
        bounds = [starts - block.offsets[rows], ends - block.offsets[rows]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.table(
            {
                ID: block.ids,
                "n_bytes": np.diff(block.offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": from_byte_buffer(kept_bytes, kept_offsets).cast(pa.binary()),
            }
        )


def _anchor_keys(segments: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each anchor as a bucket id (high 32 bits) and a tag within that bucket (low 32)."""
    anchors = segments["anchor"].view(np.int64)
    return (anchors >> 32) % num_buckets << 32 | anchors & 0xFFFFFFFF


def _deduplicate_segments(
    block: TextBlock, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct segment and match records for the duplicates."""
    content_ids = block.contents(segments).dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(content_ids, return_index=True)
    sources = segments["start"][first_indices][content_ids]
    is_duplicate = sources != segments["start"]
    duplicates = segments[is_duplicate]
    sources = sources[is_duplicate]
    sources[block.ids_at(duplicates["start"]) > block.ids_at(sources)] = CONFIRMED_MATCH
    return segments[first_indices], _build_records(
        MATCH_DTYPE, duplicates["start"], duplicates["windows"], sources
    )


def _find_repeated_windows(block: TextBlock, matches: np.ndarray) -> np.ndarray:
    is_repeated = np.zeros(len(block.data), bool)
    is_confirmed = matches["source"] == CONFIRMED_MATCH
    confirmed = matches[is_confirmed]
    unresolved = matches[~is_confirmed]
    is_repeated[ranges_to_indices(confirmed["start"], confirmed["windows"])] = True
    targets, sources = (
        ranges_to_indices(unresolved[field], unresolved["windows"])
        for field in ("start", "source")
    )
    # Propagate twice: a duplicate segment's source can itself consist of duplicate single windows.
    for _ in range(2):
        is_repeated[targets] = is_repeated[sources]
    return is_repeated


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _pack_records(
    block_ids: np.ndarray | int,
    bucket_ids: np.ndarray | int,
    records: np.ndarray,
    contents: pa.Array | None = None,
) -> pa.Table:
    """Pack each run of records with the same block and bucket into one row."""
    block_ids, bucket_ids = (
        np.broadcast_to(key, len(records)) for key in (block_ids, bucket_ids)
    )
    is_run_start = np.ones(len(records), bool)
    is_run_start[1:] = (block_ids[1:] != block_ids[:-1]) | (
        bucket_ids[1:] != bucket_ids[:-1]
    )
    bounds = np.flatnonzero(np.append(is_run_start, True))
    packed = from_byte_buffer(records.view(np.uint8), bounds * records.itemsize)
    content = pa.nulls(len(packed))
    if contents is not None:
        data, offsets = to_byte_buffer(contents)
        content = from_byte_buffer(data, offsets[bounds])
    return pa.table(
        {
            "block": block_ids[is_run_start],
            "bucket": bucket_ids[is_run_start],
            "records": packed.cast(pa.binary()),
            "content": content.cast(pa.binary()),
        }
    )


def _unpack_records(
    packed: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into parallel arrays of block ids, bucket ids and records."""
    data, offsets = to_byte_buffer(packed["records"])
    counts = np.diff(offsets) // dtype.itemsize
    block_ids, bucket_ids = (
        np.repeat(packed[key].to_numpy(), counts) for key in ("block", "bucket")
    )
    return block_ids, bucket_ids, data.view(dtype)
