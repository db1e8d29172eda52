"""Class distributions and classification metrics against ``label``. Undefined ratios are 0."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsurge.functions.columns import as_column, inline_rows
from reviewsurge.functions.numeric import ratio_or_zero, rounded_ratio
from reviewsurge.operators.ranking import top_rows

OUTCOMES = ("true_positives", "false_positives", "false_negatives", "true_negatives")
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
SHARE_DECIMALS = 4


def class_balance(labeled: DataFrame) -> DataFrame:
    """Compute each label's row count, count and share of rows with text, and balancing weight."""
    n_used = F.nullif(F.col("n_used"), F.lit(0))
    counts = labeled.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("review").isNull()).alias("n_null_text"),
        F.count("review").alias("n_used"),
    )
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("labels"),
            F.sum(n_used).alias("total"),
            F.count(n_used).alias("n_classes"),
        )
        .select(F.inline("labels"), "total", "n_classes")
        .select(
            *counts.columns,
            rounded_ratio(n_used, "total", SHARE_DECIMALS).alias("share"),
            (F.col("total") / (F.col("n_classes") * n_used)).alias("class_weight"),
        )
    )


def group_composition(labeled: DataFrame, by: str) -> DataFrame:
    """Compute each group's ``size`` and share of label 1, along with the overall share."""
    groups = labeled.groupBy(by).agg(
        F.count("*").alias("size"), F.count_if(F.col("label") == 1).alias("n_label_1")
    )
    overall = groups.agg(
        rounded_ratio(F.sum("n_label_1"), F.sum("size"), SHARE_DECIMALS)
    )
    return groups.select(
        by,
        "size",
        rounded_ratio("n_label_1", "size", SHARE_DECIMALS).alias("label_rate"),
        overall.scalar().alias("overall_label_rate"),
    )


def count_outcomes(
    df: DataFrame, predictions: Mapping[str | int, Column | str], key_col: str = "model"
) -> DataFrame:
    """Return one row of confusion matrix counts per boolean or 0/1 prediction, in a single scan."""
    is_bombing = F.col("label") == 1
    aggregates = [
        F.count_if(is_bombing).alias("positives"),
        F.count_if(~is_bombing).alias("negatives"),
    ]
    outcomes = []
    for index, (key, prediction) in enumerate(predictions.items()):
        is_flagged = as_column(prediction).cast("boolean")
        aggregates.append(F.count_if(is_flagged & is_bombing).alias(f"hits_{index}"))
        aggregates.append(F.count_if(is_flagged & ~is_bombing).alias(f"alarms_{index}"))
        tp = F.col(f"hits_{index}")
        fp = F.col(f"alarms_{index}")
        counts = (tp, fp, F.col("positives") - tp, F.col("negatives") - fp)
        outcomes.append({key_col: key, **dict(zip(OUTCOMES, counts))})
    return df.agg(*aggregates).select(inline_rows(outcomes))


def _class_scores(label: int) -> dict[str, Column]:
    tp, fp, fn, _ = map(F.col, OUTCOMES if label == 1 else reversed(OUTCOMES))
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Unpivot each ``count_outcomes`` row into ``n_reviews`` by ``label`` and ``prediction``."""
    cells = inline_rows(
        {"label": label, "prediction": prediction, "n_reviews": F.col(outcome)}
        for outcome, (label, prediction) in zip(
            OUTCOMES, [(1, 1), (0, 1), (1, 0), (0, 0)]
        )
    )
    return outcomes.select("*", cells).drop(*OUTCOMES)


def classification_report(outcomes: DataFrame) -> DataFrame:
    """Expand each ``count_outcomes`` row into per-class, macro and weighted average metric rows."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    normal_scores = _class_scores(0)
    bombing_scores = _class_scores(1)
    n_normal, n_bombing = tn + fp, tp + fn
    n_total = n_normal + n_bombing
    macro = {
        name: (normal_scores[name] + bombing_scores[name]) / 2 for name in normal_scores
    }
    weighted = {
        name: ratio_or_zero(
            normal_scores[name] * n_normal + bombing_scores[name] * n_bombing, n_total
        )
        for name in normal_scores
    }
    entries = inline_rows(
        [
            {"entry": "label_0", **normal_scores, "support": n_normal},
            {"entry": "label_1", **bombing_scores, "support": n_bombing},
            {"entry": "macro", **macro, "support": n_total},
            {"entry": "weighted", **weighted, "support": n_total},
        ]
    )
    accuracy = ratio_or_zero(tp + tn, n_total).alias("accuracy")
    return outcomes.select("*", entries, accuracy).drop(*OUTCOMES)


def compare_models(outcomes: DataFrame, preference: Sequence[str]) -> DataFrame:
    """Score models on label 1 and mark the best F1 ``chosen``, breaking ties by ``preference``."""
    scores = outcomes.withColumns(_class_scores(1)).drop(*OUTCOMES)
    order_by = [F.desc("f1"), F.array_position(F.lit(list(preference)), F.col("model"))]
    ranked = top_rows(scores, len(preference), order_by)
    return ranked.withColumn("chosen", F.col("position") == 1).drop("position")


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute confusion matrix counts and label-1 metrics at each ``probability`` threshold."""
    predictions = {
        percent: F.col("probability") > percent / 100 for percent in percents
    }
    return count_outcomes(scored, predictions, "threshold_percent").withColumns(
        _class_scores(1)
    )


def errors_by_game(scored: DataFrame) -> DataFrame:
    """Report misclassifications, recall and bombing days with no true positives, per game."""
    is_bombing = F.col("label") == 1
    is_flagged = F.col("prediction") == 1
    days = scored.groupBy("game", "day").agg(
        F.count("*").alias("reviews"),
        F.count_if(is_bombing).alias("bombed"),
        F.count_if(is_bombing & is_flagged).alias("hits"),
        F.count_if(~is_bombing & is_flagged).alias("alarms"),
    )
    is_bombing_day = F.col("bombed") > 0
    return days.groupBy("game").agg(
        F.sum("reviews").alias("n_reviews"),
        F.sum("bombed").alias("n_label_1"),
        (F.sum("bombed") - F.sum("hits")).alias("false_negatives"),
        F.sum("alarms").alias("false_positives"),
        F.try_divide(F.sum("hits"), F.sum("bombed")).alias("recall"),
        F.count_if(is_bombing_day).alias("n_bombing_days"),
        F.count_if(is_bombing_day & (F.col("hits") == 0)).alias("n_missed_days"),
    )
