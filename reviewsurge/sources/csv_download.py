"""Split CSV files into records in parallel, even within a single large file.

A quote opens a quoted field only at the start of the field, and a record ends at the first line
break outside quotes, so valid CSV is split correctly regardless of its content. If a quote closes
mid-field or is never closed, the record is malformed: it keeps only its first line, and parsing
resumes on the next line.

Spark reads the files as splittable plain text. A task cannot know whether its split starts inside
a quoted field, so it evaluates both cases and emits records immediately from the point where they
agree. The few lines at each boundary are deferred until each file's runs of lines have been chained
using their summaries. Only those boundary lines can be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.operators.joins import broadcast_if_small
from reviewsurge.sources import files
from reviewsurge.sources.scratch import stage

_QUOTED = r'(?:[^"]|"")*'
_FIELD = rf'(?:"{_QUOTED}"|[^",][^,]*|)'

# Patterns for the first, middle and last lines of a multiline record.
_OPENS_QUOTE = rf'^(?:{_FIELD},)*"{_QUOTED}$'
_STAYS_IN_QUOTE = rf'^{_QUOTED}(?:",(?:{_FIELD},)*"{_QUOTED})?$'
_CLOSES_QUOTE = rf'^{_QUOTED}"(?:,{_FIELD})*\r?$'

_RUNS_DDL = (
    "file_name string, block bigint, first_line bigint, closes boolean, leaves_open array<boolean>,"
    " is_cut boolean, numbers array<bigint>, texts array<binary>"
)
_CHAIN_DDL = "first_line bigint, continued bigint, unfinished bigint"
_FRAGMENTS_DDL = (
    "file_name string, block bigint, record_no bigint, text binary, whole bigint"
)


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files into rows of ``record_no``, ``file_name`` and ``csv_text``.

    Headers and malformed records are included; validation is left to ``csv_records``.
    """
    input_paths = [files.escape_wildcards(files.require(spark, path)) for path in paths]
    lines = spark.read.text(input_paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").cast("binary").alias("text"),
    )
    runs = stage(lines.mapInArrow(_split_interior_runs, _RUNS_DDL), "csv-runs")
    summaries = runs.drop("numbers", "texts")
    chain = stage(
        summaries.groupBy("file_name").applyInArrow(_chain_boundary_runs, _CHAIN_DDL),
        "csv-chain",
    )
    boundary_runs = runs.filter("NOT is_cut").join(
        broadcast_if_small(chain), "first_line"
    )

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "record_no", "text"))
    )
    boundary_records = (
        boundary_runs.mapInArrow(_split_boundary_runs, _FRAGMENTS_DDL)
        .groupBy("file_name", "whole", F.when(F.isnull("whole"), F.col("record_no")))
        .agg(sorted_fragments.alias("parts"))
        .select(
            "file_name",
            F.col("parts")[0]["record_no"].alias("record_no"),
            F.array_join(F.col("parts.text").cast("array<string>"), "\n").alias("text"),
        )
    )
    interior_records = F.arrays_zip("numbers", F.col("texts").cast("array<string>"))
    return (
        boundary_records.union(
            runs.filter("is_cut").select("file_name", F.inline(interior_records))
        )
        .select(
            "record_no",
            "file_name",
            F.regexp_replace("text", r"\r\z", "").alias("csv_text"),
        )
        .filter(F.col("csv_text") != "")
    )


@dataclass(frozen=True)
class _LineRun:
    """Consecutive lines of a file, with a match mask for each of the three quote patterns."""

    numbers: np.ndarray
    texts: pa.Array
    opens: np.ndarray
    stays: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, numbers: pa.Array, texts: pa.Array) -> _LineRun:
        matches = (
            pc.match_substring_regex(texts, regex)
            for regex in (_OPENS_QUOTE, _STAYS_IN_QUOTE, _CLOSES_QUOTE)
        )
        return cls(numbers.to_numpy(), texts, *map(np.asarray, matches))

    def __getitem__(self, key: slice) -> _LineRun:
        return _LineRun(*(values[key] for values in vars(self).values()))

    def closes_open_quote(self) -> bool | None:
        """Return whether a record opened before this run ends validly, or None if it stays open."""
        return next(map(bool, self.closes[~self.stays]), None)

    def record_starts(self, in_quotes: bool, closed_later: bool = True) -> np.ndarray:
        """Return a mask of record starts, with one entry per line and one past the last line.

        ``in_quotes`` indicates whether the run begins inside a quoted field.
        """
        n_lines = len(self.numbers)
        candidate_ends = np.append(np.flatnonzero(~self.stays), n_lines)
        open_indices = np.append(
            np.full(int(in_quotes), -1), np.flatnonzero(self.opens)
        )
        end_indices = candidate_ends[
            np.searchsorted(candidate_ends, open_indices, side="right")
        ]
        valid = np.append(self.closes, closed_later)[end_indices]
        starts = np.ones(n_lines + 1, bool)
        for open_idx, end_idx in zip(
            open_indices[valid].tolist(), end_indices[valid].tolist()
        ):
            if starts[open_idx]:
                starts[open_idx + 1 : end_idx + 1] = False
        return starts

    def joined(self, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the first line number and concatenated text of each record or fragment."""
        offsets = np.flatnonzero(np.concatenate([[True], starts[1:-1], [True]]))
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, self.texts), b"\n")
        return self.numbers[offsets[:-1]], texts


def _split_interior_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divide each input split's lines in a batch into up to three runs.

    Only the interior run is split into records; the two boundary runs are deferred.
    """
    for batch in filter(len, batches):
        change_masks = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file_name", "block")
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(pc.or_(*change_masks)) + 1), len(batch)]
        ):
            lines = _LineRun.of(batch["number"][start:end], batch["text"][start:end])
            sync_points = np.flatnonzero(
                lines.record_starts(False) & lines.record_starts(True)
            )
            low, high = sync_points[[0, -1]] if len(sync_points) else (0, 0)
            split_metadata = batch.select(["file_name", "block"]).slice(start, 1)
            for run, is_interior in (
                (lines[:low], False),
                (lines[low:high], True),
                (lines[high:], False),
            ):
                if len(run.numbers):
                    yield _summarize_run(split_metadata, run, is_interior)


def _summarize_run(
    split_metadata: pa.RecordBatch, run: _LineRun, is_interior: bool
) -> pa.RecordBatch:
    numbers, texts = run.numbers, run.texts
    if is_interior:
        numbers, texts = run.joined(run.record_starts(False, closed_later=False))
    return pa.record_batch(
        {
            **split_metadata.to_pydict(),
            "first_line": run.numbers[:1],
            "closes": pa.array([run.closes_open_quote()], pa.bool_()),
            "leaves_open": [
                [not run.record_starts(in_quotes)[-1] for in_quotes in (False, True)]
            ],
            "is_cut": [is_interior],
            "numbers": [numbers],
            "texts": pa.ListArray.from_arrays([0, len(texts)], texts),
        }
    )


def _chain_boundary_runs(summaries: pa.Table) -> pa.Table:
    """For each boundary run in a file, find the record it continues and the one it leaves open.

    Each such record is identified by the first line number of the run in which it starts.
    """
    summaries = summaries.sort_by([("block", "ascending"), ("first_line", "ascending")])
    closed_later = [*pc.fill_null_backward(summaries["closes"]).to_pylist()[1:], False]
    chained_runs, unfinished_id = [], None
    for run, will_close in zip(summaries.to_pylist(), closed_later):
        continued_id = unfinished_id
        if not (will_close and run["leaves_open"][continued_id is not None]):
            unfinished_id = None
        elif continued_id is None or run["closes"] is not None:
            unfinished_id = run["first_line"]
        if not run["is_cut"]:
            chained_runs.append(
                {**run, "continued": continued_id, "unfinished": unfinished_id}
            )
    column_names = "first_line", "continued", "unfinished"
    return pa.Table.from_pylist(
        chained_runs, pa.schema(dict.fromkeys(column_names, pa.int64()))
    )


def _split_boundary_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split chained runs into records and fragments; ``whole`` is a fragment's parent record ID."""
    for run in (run for batch in batches for run in batch.to_struct_array()):
        continued_id = run["continued"].as_py()
        unfinished_id = run["unfinished"].as_py()
        lines = _LineRun.of(run["numbers"].values, run["texts"].values)
        starts = lines.record_starts(
            continued_id is not None, unfinished_id is not None
        )
        numbers, texts = lines.joined(starts)
        parent_ids = [continued_id] + [None] * (len(numbers) - 1)
        if unfinished_id is not None:
            parent_ids[-1] = unfinished_id
        split_metadata = {
            name: pa.repeat(run[name], len(numbers)) for name in ("file_name", "block")
        }
        fragments = {
            "record_no": numbers,
            "text": texts,
            "whole": pa.array(parent_ids, pa.int64()),
        }
        yield pa.record_batch(split_metadata | fragments)
