"""Fingerprints for detecting input changes between runs."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.numeric import WIDE_INTEGER
from reviewsurge.sources.files import escape_wildcards


def rows_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash that changes when a row is added, removed or updated."""
    return str(df.agg(F.sum(F.xxhash64(*df.columns).cast(WIDE_INTEGER))).first()[0])


def files_fingerprint(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a DataFrame's input files.

    File contents are not read. A DataFrame without input files could contain anything, so it gets
    a random fingerprint that never matches an earlier one.
    """
    paths = [escape_wildcards(unquote(path)) for path in df.inputFiles()]
    if not paths:
        return uuid4().hex
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return rows_fingerprint(files_df.select("path", "length", "modificationTime"))
