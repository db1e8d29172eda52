"""Document table columns and helpers for per-document processing with Arrow."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reviewsurge.llm.arrays import lengths_to_offsets

ID = "doc_id"
TEXT = "text"

# ASCII whitespace characters, used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

# Approximate input size a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Worker = Callable[[pa.Array], Sequence]


def text_or_empty() -> Column:
    """Return the text as valid UTF-8, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(TEXT, F.lit("")))


def text_bytes() -> Column:
    """Return the text's UTF-8 bytes, treating null as empty."""
    return F.coalesce(TEXT, F.lit("")).cast("binary")


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_columns(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    """Return the names not in ``excluded``, ignoring case. ``excluded`` must be lowercase."""
    return [name for name in names if name.lower() not in excluded]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the size of their last column (text or list)."""
    for batch in filter(len, batches):
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``SLICE_BYTES`` unless it is already configured.

    With Spark's default of 64 MB, off-heap buffers use hundreds of megabytes per task.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def add_columns(
    df: DataFrame,
    input_col: Column,
    fields_ddl: str,
    worker_factory: Callable[[], Worker],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the columns declared in ``fields_ddl`` from ``input_col``, without a shuffle.

    ``worker_factory`` is called once per task. The worker takes a slice of the input column and
    returns one sequence per field. The columns in ``keep`` (all by default) are passed through,
    unless a new column replaces them.
    """
    configure_arrow_batch_size(df.sparkSession)
    new_fields = StructType.fromDDL(fields_ddl)
    passthrough_cols = exclude_columns(
        df.columns if keep is None else keep, new_fields.names
    )
    input_df = df.select(*map(named, passthrough_cols), input_col).toDF(
        *map("_{}".format, range(len(passthrough_cols) + 1))
    )
    schema = StructType([*input_df.schema[:-1], *new_fields])
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = None
        for batch in slice_batches(batches):
            worker = worker or worker_factory()
            results = map(pa.array, worker(batch.columns[-1]), arrow_types)
            yield pa.record_batch([*batch.columns[:-1], *results], names=schema.names)

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *new_fields.names
    )
