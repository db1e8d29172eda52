"""Read and write CSV files with a header, preserving free-text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewsurge.sources.csv_records import DIALECT

_READ_OPTIONS = {**DIALECT, "header": True, "multiLine": True}

# Quote every field to preserve lone carriage returns, which the writer would leave unquoted.
_WRITE_OPTIONS = {
    **DIALECT,
    "header": True,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files, overwriting existing output. Empty strings are read back as null."""
    df.write.options(**_WRITE_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, one task per file, failing on malformed rows."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema, mode="FAILFAST")
