"""Predefined queries that run each operator on a full table and report per-document results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.llm import (
    exact_dedup,
    language,
    minhash,
    mixing,
    pieces,
    pii,
    repeated_passages,
    secret_scan,
    token_counts,
    vector_dedup,
)
from reviewsurge.llm.documents import ID, TEXT, resolve_tokenizer_path
from reviewsurge.llm.pii_candidates import DECISIVE_KINDS, KINDS
from reviewsurge.llm.shingles import SimilarityConfig
from reviewsurge.sources.tables import read_parquet, repartition_if_small

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
NEAR_COPY = SimilarityConfig(threshold=0.85)
CONTEXT_TOKENS = 2048
FOLDS, HELD_OUT_FOLD = 4, 2


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.85."""
    return minhash.find_near_duplicate_clusters(_read_table(spark, sf_dir), NEAR_COPY)


def document_language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language, holding 25% out of training to measure accuracy."""
    fold = F.crc32(F.col(ID).cast("string")) % FOLDS
    docs = _read_table(spark, sf_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    profiles = language.fit_profiles(docs.filter("NOT held_out"))
    return language.identify_languages(docs, profiles, keep=[ID, "held_out"])


def pii_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's ``certain`` PII spans (counts by kind and a digest) and all spans."""
    spans_df = pii.detect_pii(_read_table(spark, sf_dir))
    return _build_span_report(spans_df, KINDS, DECISIVE_KINDS)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = token_counts.count_tokens(
        _read_table(spark, sf_dir), resolve_tokenizer_path(WORD_TOKENIZER), [ID]
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier ones, and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_passages.remove_repeated_passages(
        _read_table(spark, sf_dir)
    ).select(
        ID,
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base-rule matches (counts by kind and a digest) and all spans."""
    docs = _read_table(spark, sf_dir)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    span = F.struct(
        "kind", "start", "end", F.col("kind").isin(base_kinds).alias("certain")
    )
    spans_df = (
        secret_scan.find_secrets(docs)
        .groupBy(ID)
        .agg(F.collect_list(span).alias("spans"))
    )
    spans_df = spans_df.withColumnRenamed(ID, "owner")
    joined_df = docs.select(ID).join(
        spans_df, F.col(ID).eqNullSafe(F.col("owner")), "left"
    )
    joined_df = joined_df.withColumn("spans", F.coalesce("spans", F.array()))
    return _build_span_report(
        joined_df, [rule.kind for rule in secret_scan.RULES], base_kinds
    )


def mixing_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document occurrence and its position in the temperature-sampled source mix."""
    return mixing.mix(_read_table(spark, sf_dir).select(ID, "source", TEXT)).drop(TEXT)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster at cosine similarity 0.95."""
    return vector_dedup.find_near_duplicate_vectors(
        _read_table(spark, sf_dir, "embeddings")
    )


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    return pieces.encode_and_check(
        _read_table(spark, sf_dir), resolve_tokenizer_path(PIECE_MODEL), keep=[ID]
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and its text digest."""
    docs = _read_table(spark, sf_dir)
    return exact_dedup.find_duplicate_groups(
        docs, carry={"text_sha256": exact_dedup.text_digest()}
    )


def _read_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    path = f"{folder}/{table}.parquet"
    return repartition_if_small(read_parquet(spark, path), path)


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], kinds_to_count: Sequence[str]
) -> DataFrame:
    """Count and hash the ``certain`` spans, and list all spans by start, then ``kinds`` order."""

    def serialize_spans(spans: Column) -> Column:
        def to_sort_entry(span: Column) -> Column:
            kind_order = F.array_position(F.lit(list(kinds)), span["kind"])
            text = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(span["start"], kind_order, text.alias("text"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_entry))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return spans_df.select(
        ID,
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds_to_count),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
