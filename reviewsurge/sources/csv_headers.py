"""Load CSV with schema inference: names come from each file's header, types from the values.

Files may order their columns differently or omit some. A file is ignored if its header is not valid
CSV or has empty or duplicate names. A record is skipped if it is not valid CSV, its field count
differs from its header's, or one of its values does not match the column's type.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from reviewsurge.operators.joins import join_skewed
from reviewsurge.sources.csv_download import read_records
from reviewsurge.sources.csv_records import fields_if_valid, fits_type
from reviewsurge.sources.parquet import write_parquet
from reviewsurge.sources.scratch import stage

# Minimum percentage of a column's values that must be numeric to infer a numeric type.
MIN_TYPE_MATCH_PERCENT = 99
MAX_COLUMNS = 10_000

_FILE_COLUMN = "file_name"


@dataclass(frozen=True)
class InferredTable:
    """The result of CSV schema inference.

    ``rows`` has ``file_name`` followed by one column per header name in ``types``. Underscores are
    appended to any name that collides case-insensitively with an earlier one.
    ``headers`` has each usable file's header ``names`` and its data record count as ``size``.
    """

    rows: DataFrame
    types: dict[str, DataType]
    headers: DataFrame


def infer_table(
    records: DataFrame, pinned_to_text: Collection[str] = ()
) -> InferredTable:
    """Infer a schema from the headers and all values of stored CSV records, and apply it."""
    headers = _extract_headers(records)
    candidates = (
        _join_file_metadata(records, headers)
        .filter(F.col("record_no") > F.col("header_no"))
        .select(_FILE_COLUMN, "names", F.explode(fields_if_valid()).alias("fields"))
        .filter(F.size("fields") == F.size("names"))
        .select(_FILE_COLUMN, F.map_from_arrays("names", "fields").alias("values"))
    )
    types = _infer_types(headers, candidates)
    types.update({name: StringType() for name in pinned_to_text if name in types})

    type_checks = [F.lit(True)]
    columns = {_FILE_COLUMN: F.col(_FILE_COLUMN)}
    for name, data_type in types.items():
        value = F.col("values")[name]
        if data_type != StringType():
            type_checks.append(value.isNull() | fits_type(value, data_type))
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = value.cast(data_type).alias(name)
    typed_row = F.when(
        F.array_min(F.array(*type_checks)), F.array(F.struct(*columns.values()))
    )
    return InferredTable(candidates.select(F.inline(typed_row)), types, headers)


def read_csv_inferred(
    spark: SparkSession, path: str, pinned_to_text: Collection[str] = ()
) -> DataFrame:
    """Read CSV files with an inferred schema, in parallel even within a single file."""
    return infer_table(read_records(spark, path), pinned_to_text).rows.drop(
        _FILE_COLUMN
    )


def load_by_header(
    records: DataFrame, output_path: str, pinned_to_text: Collection[str] = ()
) -> DataFrame:
    """Write the typed rows to Parquet and return per-file column statistics for the output."""
    table = infer_table(records, pinned_to_text)
    positional_names = [f"column_{index}" for index in range(len(table.types))]
    written_df = write_parquet(table.rows, output_path).toDF(
        _FILE_COLUMN, *positional_names
    )
    # The last entry is never looked up. It gives the array a type when there are no columns.
    stat_exprs = [
        *map(_column_stats, positional_names, table.types.values()),
        _column_stats(_FILE_COLUMN, StringType()),
    ]
    file_stats = written_df.groupBy(_FILE_COLUMN).agg(
        F.count("*").alias("rows"), F.array(*stat_exprs).alias("all")
    )

    names = F.lit(list(table.types)).cast("array<string>")
    types = F.lit([dtype.simpleString() for dtype in table.types.values()]).cast(
        "array<string>"
    )
    column_index = (F.array_position(names, F.col("column_name")) - 1).cast("int")
    column_stats = F.get("all", column_index)
    return (
        table.headers.join(file_stats, _FILE_COLUMN, "left")
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .select(
            _FILE_COLUMN,
            "column_name",
            (F.col("index") + 1).alias("position"),
            F.get(types, column_index).alias("inferred_type"),
            F.zeroifnull("rows").alias("n_loaded"),
            (F.col("size") - F.zeroifnull("rows")).alias("n_skipped"),
            F.zeroifnull(column_stats["n_values"]).alias("n_values"),
            *(
                column_stats[name].alias(name)
                for name in ("max_integer", "max_number", "text_chars")
            ),
        )
    )


def _join_file_metadata(records: DataFrame, metadata: DataFrame) -> DataFrame:
    return join_skewed(
        records, metadata, [_FILE_COLUMN], key_sizes=metadata, salt_by="record_no"
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    file_metadata = records.groupBy(_FILE_COLUMN).agg(
        F.min("record_no").alias("header_no"), (F.count("*") - 1).alias("size")
    )
    headers = (
        _join_file_metadata(records, stage(file_metadata, "files"))
        .filter(F.col("record_no") == F.col("header_no"))
        .select(
            _FILE_COLUMN,
            "header_no",
            "size",
            F.explode(fields_if_valid()).alias("names"),
        )
        .filter(F.size(F.array_distinct(F.array_compact("names"))) == F.size("names"))
    )
    return stage(headers, "headers")


def _infer_types(headers: DataFrame, candidates: DataFrame) -> dict[str, DataType]:
    """Return the inferred type of each column, ordered by its earliest header position."""
    is_integer, is_number = (
        fits_type(F.col("value"), dtype) for dtype in (LongType(), DoubleType())
    )
    header_columns = headers.select(F.posexplode("names").alias("position", "name"))
    type_counts = (
        candidates.select(F.explode("values").alias("name", "value"))
        .unionByName(header_columns, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.min("position").alias("position"),
            F.count("value").alias("n_values"),
            F.count_if(is_integer).alias("n_integers"),
            F.count_if(is_number).alias("n_numbers"),
        )
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(type_counts) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} columns")

    def choose_type(n_values: int, n_integers: int, n_numbers: int) -> DataType:
        if not n_values or 100 * n_numbers < MIN_TYPE_MATCH_PERCENT * n_values:
            return StringType()
        return (
            LongType()
            if 100 * n_integers >= MIN_TYPE_MATCH_PERCENT * n_values
            else DoubleType()
        )

    return {name: choose_type(*counts) for name, _, *counts in type_counts}


def _column_stats(column: str, data_type: DataType) -> Column:
    def stat_if_type(required_type: DataType, stat: Column, result_type: str) -> Column:
        return (stat if data_type == required_type else F.lit(None)).cast(result_type)

    return F.struct(
        F.count(column).alias("n_values"),
        stat_if_type(LongType(), F.max(column), "bigint").alias("max_integer"),
        stat_if_type(DoubleType(), F.max(column), "double").alias("max_number"),
        stat_if_type(StringType(), F.sum(F.length(column)), "bigint").alias(
            "text_chars"
        ),
    )
