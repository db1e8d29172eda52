"""Term-level reports: score explanations, top terms per group and vocabulary coverage."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.functions.columns import inline_rows
from reviewsurge.functions.numeric import rounded_sort_key
from reviewsurge.functions.text import has_visible_text
from reviewsurge.models.text_model import TextModel
from reviewsurge.models.vocabulary import Vocabulary
from reviewsurge.operators.ranking import top_per_group

# Number of terms reported per side of an explanation, and per group of reviews.
TOP_TERMS_PER_REVIEW = 10
TOP_TERMS_PER_GROUP = 12

_SIDES = {"bombing": -1, "normal": 1}


def _contributions(model: TextModel) -> Column:
    return model.vocabulary.entries(factors=model.logistic.coefficients)


def _top_entries(sign: int, n: int) -> Column:
    """Return a row's first ``n`` ``entries``, sorted ascending by ``sign * contribution``."""
    ranked = F.transform(
        "entries",
        lambda entry: F.struct(
            (sign * rounded_sort_key(entry["weight"])).alias("rank"),
            entry["term"].alias("term"),
            entry["weight"].alias("contribution"),
        ),
    )
    return F.slice(F.sort_array(ranked), 1, n)


def score_with_explanations(
    reviews: DataFrame, model: TextModel, n: int = TOP_TERMS_PER_REVIEW
) -> DataFrame:
    """Add ``probability``, ``prediction`` and both sides of ``explain_scores`` as array columns.

    All rows are preserved. Reviews without visible text get null scores, and reviews without
    in-vocabulary terms get empty arrays.
    """
    score_cols = ("probability", "prediction")
    scores = (
        F.when(has_visible_text("review"), F.col(name)).alias(name)
        for name in score_cols
    )
    explanations = (
        _top_entries(sign, n)[field].alias(f"{side}_{field}s")
        for side, sign in _SIDES.items()
        for field in ("term", "contribution")
    )
    scored = model.predict(reviews).withColumn("entries", _contributions(model))
    return scored.select(*reviews.columns, *scores, *explanations)


def explain_scores(
    reviews: DataFrame, model: TextModel, key: str, n: int = TOP_TERMS_PER_REVIEW
) -> DataFrame:
    """Return each review's top ``n`` terms by score contribution towards each ``side``.

    The sides are opposite ends of one ranking, so they overlap for reviews with few in-vocabulary
    terms. Terms are ranked within each row, without a shuffle.
    """
    sides = [
        {"side": side, "listed": _top_entries(sign, n)} for side, sign in _SIDES.items()
    ]
    return (
        reviews.select(key, _contributions(model).alias("entries"))
        .select(key, inline_rows(sides))
        .select(key, "side", F.posexplode("listed").alias("index", "entry"))
        .select(
            key,
            "side",
            (F.col("index") + 1).alias("position"),
            "entry.term",
            "entry.contribution",
        )
    )


def top_terms_by_contribution(
    reviews: DataFrame,
    model: TextModel,
    by: Sequence[str],
    n: int = TOP_TERMS_PER_REVIEW,
) -> DataFrame:
    """Return each group's top ``n`` terms by total score contribution, with their review counts."""
    totals = (
        reviews.select(*by, F.inline(_contributions(model)))
        .groupBy(*by, "term")
        .agg(F.sum("weight").alias("contribution"), F.count("*").alias("n_reviews"))
    )
    ranked = top_per_group(
        totals, n, by, [rounded_sort_key("contribution").desc(), "term"]
    )
    return ranked.select(*by, "position", "term", "contribution", "n_reviews")


def top_terms_by_mean_weight(
    examples: DataFrame, vocabulary: Vocabulary, by: str, n: int = TOP_TERMS_PER_GROUP
) -> DataFrame:
    """Return each group's ``size``, top ``n`` terms by mean ``features`` weight, and highest mean.

    Means include the reviews that lack the term. Weights are summed per term before any window,
    so each window partition is bounded by the vocabulary size.
    """
    vector = F.unwrap_udt("features")
    entries = F.arrays_zip(
        vector["indices"].alias("index"), vector["values"].alias("weight")
    )
    is_first_entry = F.zeroifnull("place") == 0
    term_stats = (
        examples.select(by, F.posexplode_outer(entries).alias("place", "entry"))
        .groupBy(by, "entry.index")
        .agg(
            F.sum("entry.weight").alias("weight"),
            F.count_if(is_first_entry).alias("reviews"),
        )
        .withColumn("term", vocabulary.term_at("index"))
        .withColumn("size", F.sum("reviews").over(Window.partitionBy(by)))
        .withColumn("mean", F.col("weight") / F.col("size"))
    )
    ranked = top_per_group(
        term_stats, n, [by], [rounded_sort_key("mean").desc(), "term"]
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("position", "term", "mean")))
    return ranked.groupBy(by, "size").agg(
        F.array_join(sorted_terms["term"], ", ").alias("top_terms"),
        sorted_terms[0]["mean"].alias("top_weight"),
    )


def compute_vocabulary_coverage(
    reviews: DataFrame,
    vocabulary: Vocabulary,
    stop_words: Collection[str],
    by: str = "language",
) -> DataFrame:
    """Return each group's share of in-vocabulary tokens and its count of reviews with none."""
    counts = reviews.withColumn("terms", vocabulary.count_terms(stop_words)).select(
        by, "terms.*"
    )
    return counts.groupBy(by).agg(
        F.count("*").alias("n_reviews"),
        F.sum("occurrences").alias("n_occurrences"),
        F.sum("known").alias("n_known"),
        F.try_divide(F.sum("known"), F.sum("occurrences")).alias("known_share"),
        F.count_if(F.col("known") == 0).alias("n_blind_reviews"),
    )
