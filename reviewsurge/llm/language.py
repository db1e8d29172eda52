"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams in descending order of frequency. Each
document is assigned the language with the smallest out-of-place distance: the sum of the rank
differences between the document and language profiles. N-grams are one to three characters of a
lower-cased, space-padded word, and are counted over the whole text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.llm.documents import (
    TEXT,
    add_columns,
    named,
    configure_arrow_batch_size,
    slice_batches,
    text_or_empty,
)

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
TRAINING_DOCUMENTS = 5000
MAX_LANGUAGES = 1000
MIN_SCORE = 0.1

# Each n-gram is packed into a single integer, using this many bits per code point.
CODE_POINT_BITS = 21
CHUNK_CHARACTERS = 1 << 18

Profiles = Mapping[str, Sequence[str]]
_Counts = tuple[np.ndarray, np.ndarray]


def fit_profiles(
    docs: DataFrame,
    label_col: str = "lang",
    profile_size: int = PROFILE_SIZE,
    training_documents: int = TRAINING_DOCUMENTS,
) -> dict[str, list[str]]:
    """Return each language's ``profile_size`` most frequent n-grams in rank order.

    Shorter n-grams rank first on ties. Each language is downsampled by text hash to roughly
    ``training_documents`` texts at most, and duplicate texts count once. Rows with a null label or
    no letters do not contribute.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labeled = docs.select(named(label_col).cast("string").alias("lang"), TEXT).dropna(
        subset="lang"
    )
    doc_counts = labeled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} names more than {MAX_LANGUAGES} languages"
        )
    sample = (
        labeled.join(F.broadcast(docs.sparkSession.createDataFrame(doc_counts)), "lang")
        .filter(F.pmod(F.xxhash64(TEXT), "count") < training_documents)
        .select("lang", text_or_empty().alias(TEXT))
        .distinct()
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked = (
        sample.mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
    )
    return {
        language: list(map(_unpack_ngram, grams))
        for language, grams in sorted(ranked.collect())
    }


def identify_languages(
    docs: DataFrame,
    profiles: Profiles,
    document_profile_size: int = DOCUMENT_PROFILE_SIZE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each row's language from its text, adding ``lang_pred`` and ``score`` columns.

    The score is ``1 - distance / max_distance``. Ties go to the first language by name. Texts that
    are null or have no letters get ``und`` and 0, as do all texts if there are no profiles.
    Duplicate rows get the same prediction, and empty input gives empty output. The columns in
    ``keep`` (default: all) are retained unless replaced by an output column of the same name.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(dict(profiles))
    return add_columns(
        docs,
        text_or_empty(),
        "lang_pred string, score double",
        lambda: _LanguageClassifier(broadcast_profiles.value, document_profile_size),
        keep,
    )


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: any) with at least ``min_score``."""
    rows = docs.select(TEXT, F.struct("*").alias("row"))
    is_target_language = F.col("lang_pred").isin(
        sorted(set(languages or profiles) - {UNDETERMINED})
    )
    predictions = identify_languages(rows, profiles, keep=["row"])
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("row.*")


class _NgramCounter:
    """Counts a text's n-grams chunk by chunk, packing each n-gram into an integer."""

    def __init__(self) -> None:
        self._letters = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def __call__(self, text: str) -> _Counts:
        padded = f" {text.lower()}  "
        starts = range(0, len(padded) - 2, CHUNK_CHARACTERS)
        return reduce(
            _merge_counts,
            (self._count(padded[i : i + CHUNK_CHARACTERS + 2]) for i in starts),
        )

    def _count(self, chunk: str) -> _Counts:
        """Count the n-grams at each position, using the first and last characters only as context."""
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
        is_letter = self._letters[code_points]
        code_points = np.where(is_letter, code_points, ord(" "))
        center_is_letter = is_letter[1:-1]
        bigrams = code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
        trigrams = bigrams << CODE_POINT_BITS | code_points[2:]
        grams = [
            code_points[1:-1][center_is_letter],
            bigrams[is_letter[:-2] | center_is_letter],
            trigrams[center_is_letter],
        ]
        return np.unique(np.concatenate(grams), return_counts=True)


def _merge_counts(some: _Counts, more: _Counts) -> _Counts:
    grams, counts = map(np.concatenate, zip(some, more))
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse, counts).astype(np.int64)


class _LanguageClassifier:
    """Scores texts against all language profiles at once."""

    def __init__(self, profiles: Profiles, document_profile_size: int) -> None:
        self._count = _NgramCounter()
        self._size = document_profile_size
        self._languages = sorted(profiles)
        packed = [
            list(map(_pack_ngram, profiles[language])) for language in self._languages
        ]
        self._penalty = max([document_profile_size, *map(len, packed)])
        self._grams = np.array(sorted({0}.union(*packed)))
        # Missing n-grams get a sentinel rank large enough to always incur the maximum penalty.
        self._ranks = np.full(
            (len(self._grams), len(packed)), 2 * self._penalty, np.int32
        )
        for language_idx, grams in enumerate(packed):
            self._ranks[np.searchsorted(self._grams, grams), language_idx] = np.arange(
                len(grams)
            )

    def __call__(self, texts: pa.Array) -> list[tuple]:
        return list(zip(*map(self._nearest, texts.to_pylist())))

    def _nearest(self, text: str) -> tuple[str, float]:
        grams, counts = self._count(text)
        if not (len(grams) and self._languages):
            return UNDETERMINED, 0.0
        by_frequency = np.sort(np.arange(len(grams)) - (counts << 32))
        profile = grams[by_frequency[: self._size] & 0xFFFFFFFF]
        rows = np.searchsorted(self._grams, profile, side="right") - 1
        rows[self._grams[rows] != profile] = 0
        out_of_place = np.abs(self._ranks[rows].T - np.arange(len(profile)))
        distances = np.minimum(out_of_place, self._penalty).sum(axis=1)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (
            len(profile) * self._penalty
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count_ngrams = _NgramCounter()
    for batch in slice_batches(batches):
        grouped = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([(TEXT, "list")])
        )
        for language, texts in zip(*grouped.to_pydict().values()):
            grams, counts = count_ngrams(" ".join(texts))
            languages = pa.repeat(language, len(grams))
            yield pa.record_batch({"lang": languages, "gram": grams, "count": counts})


def _pack_ngram(gram: str) -> int:
    return sum(
        ord(char) << CODE_POINT_BITS * i for i, char in enumerate(reversed(gram))
    )


def _unpack_ngram(gram: int) -> str:
    code_points = (
        gram >> CODE_POINT_BITS * i & (1 << CODE_POINT_BITS) - 1 for i in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)
