"""PII detection and masking using weak supervision.

A single pass extracts candidate spans, and regex, gazetteer and context labelers vote on each.
Votes are aggregated across the corpus by vote pattern, which has bounded cardinality. From those
counts, expectation-maximisation estimates each labeler's accuracy and assigns every pattern a soft
label. A logistic classifier is trained on these labels, using the votes and span shape as features,
and scores all candidates.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are marked
``certain``: they contribute to the accuracy estimates but are accepted regardless of the votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.llm import label_model
from reviewsurge.llm.documents import ID, TEXT, add_columns, text_or_empty
from reviewsurge.llm.masking import mask_spans
from reviewsurge.llm.pii_candidates import PII_PATTERNS, candidates
from reviewsurge.llm.pii_labelers import LABELERS, N_FEATURES, Evidence, traits
from reviewsurge.sources.scratch import stage

THRESHOLD = 0.5

CANDIDATE_SCHEMA = (
    "struct<kind: string, start: long, end: long, certain: boolean,"
    " votes: array<tinyint>, traits: array<tinyint>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and fitted classifier weights."""

    accuracies: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]
    unsupported_weight: float

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        votes = candidate["votes"]
        terms = F.concat(
            F.zip_with(
                votes, F.lit(self.vote_weights), lambda vote, weight: vote * weight
            ),
            F.transform(
                candidate["traits"], lambda index: F.lit(self.trait_weights)[index]
            ),
        )
        has_votes = F.exists(votes, lambda vote: vote != 0)
        bias = F.when(has_votes, 0.0).otherwise(self.unsupported_weight)
        return 1 / (1 + F.exp(-F.aggregate(terms, bias, lambda acc, term: acc + term)))


def detect_pii(
    docs: DataFrame, threshold: float = THRESHOLD, keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Fit a model on ``docs`` and return the ``keep`` columns with each row's PII ``spans``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``certain``
    flag and a ``probability``. Spans are sorted by start, with certain spans first on ties. Null or
    empty text has no spans, and texts are never truncated. Every row is scored and counted,
    including duplicates; empty input gives empty output. An existing ``spans`` column is replaced.
    """
    votes_df = stage(apply_labelers(docs, keep), "votes")
    return classify_spans(votes_df, fit_span_model(votes_df), threshold)


def mask_pii(
    docs: DataFrame, threshold: float = THRESHOLD, model: SpanModel | None = None
) -> DataFrame:
    """Replace the spans that ``detect_pii`` would find with placeholders such as ``<EMAIL>``.

    If ``model`` is omitted, one is fitted in a first pass over ``docs``. No text is shuffled or
    persisted. Null texts, texts without spans and all other columns are unchanged.
    """
    model = model or fit_span_model(apply_labelers(docs, keep=[]))
    votes_df = apply_labelers(
        docs.select(TEXT, F.struct("*").alias("row")), keep=["row"]
    )
    masked_row = F.col("row").withField(
        TEXT, mask_spans(F.col("row")[TEXT], F.col("spans"))
    )
    return (
        classify_spans(votes_df, model, threshold)
        .select(masked_row.alias("row"))
        .select("row.*")
    )


def apply_labelers(docs: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
    """Return the ``keep`` columns and a ``spans`` column of candidates with their labeler votes."""
    return add_columns(
        docs, text_or_empty(), f"spans array<{CANDIDATE_SCHEMA}>", lambda: _vote, keep
    )


def fit_span_model(votes_df: DataFrame) -> SpanModel:
    """Estimate labeler accuracies and train the classifier on the output of ``apply_labelers``."""
    pattern_counts = (
        votes_df.select(F.inline("spans")).groupBy("votes", "traits").count().collect()
    )
    votes = np.zeros((len(pattern_counts), len(LABELERS)))
    span_features = np.zeros((len(pattern_counts), N_FEATURES))
    counts = np.zeros(len(pattern_counts))
    for row, pattern in enumerate(sorted(pattern_counts)):
        votes[row], counts[row] = pattern["votes"], pattern["count"]
        span_features[row, pattern["traits"]] = 1

    accuracies = label_model.estimate_accuracies(votes, counts)
    labels = label_model.compute_soft_labels(votes, accuracies)
    features = np.column_stack([votes, span_features, ~votes.any(axis=1)])
    weights = label_model.fit_classifier(features, labels, counts).tolist()
    return SpanModel(
        {
            labeler.__name__: float(accuracy)
            for labeler, accuracy in zip(LABELERS, accuracies)
        },
        weights[: len(LABELERS)],
        weights[len(LABELERS) : -1],
        weights[-1],
    )


def classify_spans(
    votes_df: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep candidates that are ``certain`` or whose predicted probability exceeds ``threshold``."""

    def score_candidate(candidate: Column) -> Column:
        scored = candidate.withField("probability", model.probability(candidate))
        return scored.dropFields("votes", "traits")

    def is_pii(span: Column) -> Column:
        return span["certain"] | (span["probability"] > threshold)

    return votes_df.withColumn(
        "spans", F.filter(F.transform("spans", score_candidate), is_pii)
    )


def _vote(texts: pa.Array) -> list[list]:
    prefilter_matches = {
        prefilter: pc.match_substring_regex(texts, prefilter).to_numpy(
            zero_copy_only=False
        )
        for prefilter in {pii_pattern.needs for pii_pattern in PII_PATTERNS}
    }
    search_mask = np.column_stack(
        [prefilter_matches[pii_pattern.needs] for pii_pattern in PII_PATTERNS]
    )
    spans_by_row: list[list] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(search_mask.any(axis=1)):
        text = texts[row].as_py()
        for span in candidates(text, list(compress(PII_PATTERNS, search_mask[row]))):
            context = Evidence.around(span, text)
            votes = [labeler(context) for labeler in LABELERS]
            spans_by_row[row].append(
                (span.kind, span.start, span.end, span.certain, votes, traits(context))
            )
    return [spans_by_row]
