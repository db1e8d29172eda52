"""Strict parsing of CSV records stored one per row in the ``csv_text`` column.

Spark's CSV parser tolerates stray quotes, and which rows it drops depends on the columns a query
selects. This module validates each record against a regex derived only from the schema, and passes
only well-formed records to the parser. Everything runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reviewsurge.functions.columns import inline_rows
from reviewsurge.schema import RAW_REVIEWS

# Embedded quotes are doubled, backslashes are literal, and line breaks in a field are preserved.
# charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop next to a quote.
DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

# A free-text column and a sparse column, whose values can look numeric by accident.
PINNED_TO_TEXT = ("review", "steam_china_location")

_PREVIEW_MARGIN = 1_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def _digits_up_to(limit: int) -> str:
    """Build a regex matching integers from 0 to ``limit``, with any number of leading zeros."""
    digits = str(limit)
    shorter_pattern = f"[0-9]{{0,{len(digits) - 1}}}+"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        f"(?=[0-9])0*+(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"
    )


def _signed_integer_pattern(bits: int) -> str:
    return f"(?:{_digits_up_to(2 ** (bits - 1) - 1)}|-{_digits_up_to(2 ** (bits - 1))})"


_NUMBER_PATTERNS = {
    IntegerType(): _signed_integer_pattern(32),
    LongType(): _signed_integer_pattern(64),
    DoubleType(): r"(?:-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)",
}

# Fast path for numbers too short to overflow, so nearly every field skips the full pattern.
_SHORT_NUMERALS = {
    IntegerType(): "[0-9]{0,9}+",
    LongType(): "[0-9]{0,18}+",
    DoubleType(): "0?+",
}


def _field_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _FIELD
    number_pattern = _NUMBER_PATTERNS[data_type]
    return f'(?:{_SHORT_NUMERALS[data_type]}|{number_pattern}|"{number_pattern}?")'


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def fits_type(value: Column, data_type: DataType) -> Column:
    """Check whether an unquoted value is a plain numeric literal within the type's range."""
    return _matches(value, _NUMBER_PATTERNS[data_type])


def is_well_formed(schema: StructType = RAW_REVIEWS) -> Column:
    """Check whether ``csv_text`` is valid CSV that matches the schema's field count and types."""
    prefix_pattern = "".join(
        f"(?>{_field_pattern(field.dataType)},)" for field in schema.fields[:-1]
    )
    return _matches(
        F.col("csv_text"), prefix_pattern + _field_pattern(schema[-1].dataType)
    )


def _is_header(schema: StructType) -> Column:
    return F.col("csv_text").startswith(f"{schema[0].name},")


def _singleton_array_if(condition: Column, value: Column) -> Column:
    """Wrap the value in an array if the condition holds, so a generator emits one row or none.

    A generator is evaluated once and keeps its position in the plan. Spark would inline a
    projection into later filters, and push a filter below the repartition meant to spread its cost.
    """
    return F.when(condition, F.array(value))


def _is_valid_csv() -> Column:
    return _matches(F.col("csv_text"), f"{_FIELD}(?:,{_FIELD})*+")


def _raw_fields() -> Column:
    return F.regexp_extract_all(
        F.concat("csv_text", F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )


def fields_if_valid() -> Column:
    """Return the unquoted fields of ``csv_text``, wrapped in an array for ``explode``.

    Empty fields become null. Invalid CSV produces no row when exploded.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unescaped).otherwise(field),
        )

    return _singleton_array_if(_is_valid_csv(), F.transform(_raw_fields(), unquote))


def _values_if_well_formed(schema: StructType) -> Column:
    # The parser mishandles U+FFFF in an unquoted field, so such records are fully quoted first.
    quoted = F.regexp_replace("csv_text", r'"((?:[^"]++|"")*+)"|([^",]++)', '"$1$2"')
    text = F.when(F.col("csv_text").contains("\uffff"), quoted).otherwise(
        F.col("csv_text")
    )
    return _singleton_array_if(
        is_well_formed(schema), F.from_csv(text, schema.toDDL(), DIALECT)
    )


def parse_records(
    records: DataFrame,
    schema: StructType = RAW_REVIEWS,
    *,
    keep: Collection[str] = (),
) -> DataFrame:
    """Parse well-formed records into typed columns, preceded by the input columns in ``keep``."""
    return records.select(*keep, F.inline(_values_if_well_formed(schema)))


def try_parse_records(
    records: DataFrame, schema: StructType = RAW_REVIEWS
) -> DataFrame:
    """Parse each record into a ``well_formed`` flag and typed columns, all null if malformed."""
    parsed = F.explode_outer(_values_if_well_formed(schema))
    return records.select(parsed.alias("parsed")).select(
        F.col("parsed").isNotNull().alias("well_formed"), "parsed.*"
    )


def preview(
    records: DataFrame, n: int = 5, schema: StructType = RAW_REVIEWS
) -> DataFrame:
    """Parse the first ``n`` well-formed records by ``record_no``.

    They are nearly always near the start, so the text of later records is read only as a fallback.
    """
    head_df = (
        records.select("record_no").orderBy("record_no").limit(n + _PREVIEW_MARGIN)
    )
    max_record_no = head_df.agg(F.max("record_no")).first()[0]
    valid_df = records.filter(F.col("record_no") <= max_record_no).filter(
        is_well_formed(schema)
    )
    if valid_df.count() < n:
        valid_df = records.filter(is_well_formed(schema))
    return parse_records(
        valid_df.orderBy("record_no").limit(n), schema, keep=["record_no"]
    )


def diagnose_rejects(records: DataFrame, schema: StructType = RAW_REVIEWS) -> DataFrame:
    """Return rejected records with a ``reason`` and, for invalid numbers, the ``bad_column``."""
    reason = (
        F.when(_is_header(schema), "header")
        .when(~_is_valid_csv(), "quoting")
        .when(F.size("fields") < len(schema), "too_few_fields")
        .when(F.size("fields") > len(schema), "too_many_fields")
        .otherwise("bad_number")
    )
    invalid_columns = (
        F.when(
            ~_matches(F.get("fields", index), _field_pattern(field.dataType)),
            field.name,
        )
        for index, field in enumerate(schema)
    )
    return (
        records.withColumn(
            "fields",
            F.explode(_singleton_array_if(~is_well_formed(schema), _raw_fields())),
        )
        .withColumn("reason", reason)
        .withColumn(
            "bad_column",
            F.when(F.col("reason") == "bad_number", F.coalesce(*invalid_columns)),
        )
        .drop("fields")
    )


def infer_column_types(
    records: DataFrame,
    schema: StructType = RAW_REVIEWS,
    string_columns: Collection[str] = PINNED_TO_TEXT,
) -> DataFrame:
    """Infer each column's type from all of its values, and return it with the supporting counts.

    Only the schema's column names are used. Headers and structurally invalid records are excluded.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    value = F.col("value")
    value_type = (
        F.when(fits_type(value, LongType()), "bigint")
        .when(fits_type(value, DoubleType()), "double")
        .otherwise("string")
    )
    type_counts = (
        parse_records(records.filter(~_is_header(schema)), string_schema)
        .select(F.posexplode(F.array(*schema.names)).alias("index", "value"))
        .filter(value.isNotNull())
        .groupBy((F.col("index") + 1).alias("position"), value_type.alias("kind"))
        .count()
    )
    columns = records.sparkSession.range(1, numPartitions=1).select(
        inline_rows(
            {"position": i, "column_name": name}
            for i, name in enumerate(schema.names, 1)
        )
    )

    def count_values(*type_names: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*type_names), F.col("count")).otherwise(0)
        )

    force_string = F.col("column_name").isin(list(string_columns)) | (
        F.col("n_values") == 0
    )
    return (
        type_counts.unionByName(columns, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.max("column_name").alias("column_name"),
            count_values("bigint", "double", "string").alias("n_values"),
            count_values("bigint").alias("n_integers"),
            count_values("bigint", "double").alias("n_numbers"),
        )
        .withColumn(
            "inferred_type",
            F.when(force_string, "string")
            .when(F.col("n_integers") == F.col("n_values"), "bigint")
            .when(F.col("n_numbers") == F.col("n_values"), "double")
            .otherwise("string"),
        )
    )
