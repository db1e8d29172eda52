"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of name. Any value may be null, texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.llm import exact_dedup, language, minhash, mixing, pieces
from reviewsurge.llm.documents import TEXT, exclude_columns, resolve_tokenizer_path
from reviewsurge.llm.queries import PIECE_MODEL
from reviewsurge.sources.scratch import stage
from reviewsurge.sources.tables import read_parquet, repartition_if_small


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches none of the languages labeled in the corpus.

    Also drops texts that are null or have no letters. Unlabeled documents can still be retained.
    """
    return language.filter_by_language(docs, language.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest text, breaking ties by smallest id. Null text is treated as empty.
    """
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by a similarity of 0.8 or more.

    Rows with no words or a null id are retained. Rows sharing an id are kept or dropped together.
    """
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, treating null as a separate source.

    Samples 80% of the token count. Rows without tokens are dropped; duplicates count individually.
    """
    return mixing.resample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best segmentations and flag whether its token ids round-trip.

    Keeps every row; null text has no token ids. New columns overwrite those with the same names.
    """
    passthrough_cols = exclude_columns(docs.columns, [TEXT])
    return pieces.encode_and_check(
        docs, resolve_tokenizer_path(PIECE_MODEL), keep=passthrough_cols
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    path = f"{sf_dir}/documents.parquet"
    docs = repartition_if_small(read_parquet(spark, path), path)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
