"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an ble co dé er fi gu ha ing jo ka lü me ña or pi qua re st tion".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "12345 !!! ...",
    "a\x00b nul\x00",
    "  leading and   inner  spaces \n",
    "no\xa0break　spaces  \x85 here\x1c too",
    "é combining ́ İstanbul ΟΔΟΣ ﬁ",
    "😀😀 𝔘𝔫𝔦 日本語のテキスト",
    "it's <|endoftext|> we'll<|startoftext|>. <|ENDOFTEXT|> <s> ▁mark",
]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = """
    kept score ids key row block epoch weight length prefix digest count rank n_tokens spans kind
    names fingerprint bucket label draw _salt lang_pred odd.name
""".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(rng, num_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and extra string columns."""
    string_fields = [(name, pa.string()) for name in ("text", *extra_columns)]
    schema = pa.schema([("doc_id", pa.int64()), *string_fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with its name as the value."""
    return docs.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def sample_rows(folder: str, *extra_columns: str) -> list[tuple]:
    """Read ``doc_id``, ``text`` and any extra columns from the documents table as tuples."""
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return list(zip(*table.to_pydict().values()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
