"""TF-IDF vocabulary fitting and conversion of text to L2-normalized vectors.

Spark normalizes text and counts terms. Vocabulary lookup and weight normalization run on Arrow
batches in the same task, because a join would shuffle one row per token in the corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewsurge.functions.text import MIN_TERM_LENGTH, normalize_text, terms
from reviewsurge.models.batches import SparseRows, to_struct
from reviewsurge.operators.cleaning import drop_null_text
from reviewsurge.operators.ranking import top_rows
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import cached

VOCABULARY_SIZE = 20_000

# Sentinel term appended to every document to get the document count without a second scan.
_DOC_COUNT_SENTINEL = ""


def _count_terms(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute ``n_occurrences`` and document frequency (``df``) for each term.

    The ``df`` of ``_DOC_COUNT_SENTINEL`` is the total document count.
    """
    # Append each review's distinct terms to its tokens so one aggregation computes both counts.
    all_terms = F.concat(
        "terms", F.array_distinct("terms"), F.array(F.lit(_DOC_COUNT_SENTINEL))
    )
    is_occurrence = F.col("index") < F.col("n_terms")
    return (
        reviews.select(terms("review").alias("terms"))
        .select(F.size("terms").alias("n_terms"), "terms")
        .select("n_terms", F.posexplode(all_terms).alias("index", "term"))
        .filter(~F.col("term").isin(sorted(set(stop_words) - {_DOC_COUNT_SENTINEL})))
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("df"),
        )
    )


def rank_terms(
    reviews: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the top ``size`` terms with ``position``, ``n_occurrences``, ``df`` and ``idf``.

    Terms are ranked by occurrence count, with ties broken lexicographically. Every review with
    non-null text counts as a document.
    """
    is_term = F.col("term") != _DOC_COUNT_SENTINEL
    order = [is_term, F.desc("n_occurrences"), "term"]
    n_documents = F.first("df").over(Window.orderBy("position"))
    return (
        top_rows(_count_terms(reviews, stop_words), size + 1, order)
        .withColumn("idf", 1 + F.log((1 + n_documents) / (1 + F.col("df"))))
        .filter(is_term)
        .select(
            "term",
            (F.col("position") - 1).alias("position"),
            "n_occurrences",
            "df",
            "idf",
        )
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize a batch of ``normalize_text`` output and return the tokens and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_term = pc.greater_equal(pc.utf8_length(words), MIN_TERM_LENGTH)
    return (
        words.filter(is_term),
        pc.list_parent_indices(word_lists).filter(is_term).to_numpy(),
    )


def _compute_tfidf(
    texts: pa.Array, vocab: pa.Array, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return L2-normalized TF-IDF rows and per-entry term counts for ``normalize_text`` output."""
    tokens, rows = _split(texts)
    indices = pc.index_in(tokens, value_set=vocab).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (rows << 32 | indices)[indices >= 0], return_counts=True
    )
    rows = packed_keys >> 32
    indices = packed_keys & 0xFFFFFFFF
    weights = counts * idf[indices]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(offsets, indices, weights), counts


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary terms and their IDF weights. A term's position is its feature index."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        stop_words: Collection[str],
        size: int = VOCABULARY_SIZE,
    ) -> Vocabulary:
        """Build a vocabulary from the ``size`` most frequent terms in the reviews."""
        return cls.from_table(
            rank_terms(reviews, stop_words, size).toArrow().sort_by("position")
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> Vocabulary:
        """Load a vocabulary from the ``term`` and ``idf`` columns, preserving row order."""
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy())

    def __len__(self) -> int:
        return len(self.terms)

    def to_frame(
        self,
        spark: SparkSession,
        extra_rows: Sequence[dict] = (),
        **extra_columns: np.ndarray,
    ) -> DataFrame:
        """Return ``term``, ``idf`` and ``extra_columns`` per term, followed by ``extra_rows``."""
        table = pa.table({"term": self.terms, "idf": self.idf, **extra_columns})
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        return spark.createDataFrame(combined.combine_chunks())

    def vector(self, text: Column | str = "review") -> Column:
        """Encode text as an L2-normalized sparse ML vector; all zeros if no term matches."""
        vocab, idf = self.terms, self.idf

        @F.arrow_udf(VectorUDT())
        def tfidf_vector(texts: pa.Array) -> pa.Array:
            return _compute_tfidf(texts, vocab, idf)[0].to_vectors(len(vocab))

        return tfidf_vector(normalize_text(text))

    def entries(
        self, text: Column | str = "review", factors: np.ndarray | None = None
    ) -> Column:
        """Return in-vocabulary terms as an array of (``term``, ``term_count``, ``weight``).

        If ``factors`` is given, each weight is multiplied by its term's factor.
        """
        vocab, idf = self.terms, self.idf

        @F.arrow_udf("array<struct<term: string, term_count: int, weight: double>>")
        def tfidf_entries(texts: pa.Array) -> pa.Array:
            rows, counts = _compute_tfidf(texts, vocab, idf)
            weights = (
                rows.values if factors is None else rows.values * factors[rows.indices]
            )
            term = vocab.take(rows.indices)
            term_count = counts.astype(np.int32)
            return rows.per_row(
                to_struct(term=term, term_count=term_count, weight=weights)
            )

        return tfidf_entries(normalize_text(text))

    def term_at(self, index: Column | str) -> Column:
        """Look up a term by its feature index."""
        vocab = self.terms

        @F.arrow_udf("string")
        def vocabulary_term(indices: pa.Array) -> pa.Array:
            return vocab.take(indices)

        return vocabulary_term(index)

    def count_terms(
        self, stop_words: Collection[str], text: Column | str = "review"
    ) -> Column:
        """Return a struct of total (``occurrences``) and in-vocabulary (``known``) token counts.

        Both counts exclude stop words.
        """
        vocab = self.terms
        stop_word_array = pa.array(stop_words, pa.string())

        @F.arrow_udf("occurrences bigint, known bigint")
        def term_counts(texts: pa.Array) -> pa.Array:
            tokens, rows = _split(texts)
            not_stop_word = ~np.asarray(pc.is_in(tokens, value_set=stop_word_array))
            in_vocab = np.asarray(pc.is_in(tokens, value_set=vocab))
            return to_struct(
                occurrences=np.bincount(rows[not_stop_word], minlength=len(texts)),
                known=np.bincount(rows[not_stop_word & in_vocab], minlength=len(texts)),
            )

        return term_counts(normalize_text(text))


@contextmanager
def featurized(
    labeled: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
) -> Iterator[tuple[Vocabulary, DataFrame]]:
    """Yield a fitted vocabulary and a cached DataFrame of review id, ``label`` and ``features``.

    Reviews with null text are dropped. All other columns are excluded to prevent data leakage.
    """
    reviews = drop_null_text(labeled)
    vocabulary = Vocabulary.fit(reviews, stop_words, size)
    with cached(
        reviews.select(REVIEW_ID, "label", vocabulary.vector().alias("features"))
    ) as df:
        yield vocabulary, df
