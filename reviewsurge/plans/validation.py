"""Cross-validation to check whether the text model generalizes to unseen games.

Every review gets two out-of-fold scores: one from group k-fold by game, and a baseline from
stratified k-fold by row. The F1 gap between them measures leakage from game-specific vocabulary.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.models import classifiers
from reviewsurge.models.vocabulary import featurized
from reviewsurge.operators import evaluation
from reviewsurge.operators.cleaning import drop_null_text
from reviewsurge.operators.joins import join_skewed
from reviewsurge.operators.ranking import Order, with_position
from reviewsurge.operators.sampling import SEED, ticket
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import stage
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)

FOLDS = 5

# Maps each cross-validation strategy to its fold column.
_FOLD_COLUMNS = {"unseen": "game_fold", "baseline": "row_fold"}


def with_folds(
    labeled: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``game_fold`` (grouped by game) and ``row_fold`` (stratified by label)."""

    def assign_folds(df: DataFrame, order: Order, fold_column: str) -> DataFrame:
        fold = (F.col("position") % num_folds).cast("int")
        return with_position(df, order).withColumn(fold_column, fold).drop("position")

    sizes = labeled.groupBy("game").agg(F.count("*").alias("size"))
    games = assign_folds(
        sizes, [ticket("game", "game folds", seed), "game"], "game_fold"
    )
    joined = join_skewed(
        labeled, games.drop("size"), ["game"], key_sizes=games, salt_by=REVIEW_ID
    )
    return assign_folds(
        joined, ["label", ticket(REVIEW_ID, "row folds", seed)], "row_fold"
    )


def validate_on_unseen_games(
    labeled: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return each review's folds and out-of-fold probabilities, with the label-1 F1 per strategy.

    A probability is null if its training folds lack a class. Precision and recall are also stored.
    """
    texts = drop_null_text(labeled).select(REVIEW_ID, "game", "label", "review")
    reviews = stage(with_folds(texts, num_folds), "folds")
    scored = reviews.select(REVIEW_ID, "game", "label", *_FOLD_COLUMNS.values())
    for strategy, fold_column in _FOLD_COLUMNS.items():
        held_out = _held_out_probabilities(reviews, fold_column, num_folds, stop_words)
        scored = scored.join(
            held_out.toDF(REVIEW_ID, f"{strategy}_probability"), REVIEW_ID, "left"
        )
    scored = workspace.store("validation/scores", scored)

    def count_strategy_outcomes(strategy: str) -> DataFrame:
        probability = F.col(f"{strategy}_probability")
        predictions = {strategy: probability > classifiers.DECISION_THRESHOLD}
        return evaluation.count_outcomes(
            scored.filter(probability.isNotNull()), predictions
        )

    outcomes = count_strategy_outcomes("unseen").union(
        count_strategy_outcomes("baseline")
    )
    report = evaluation.compare_models(outcomes, list(_FOLD_COLUMNS)).drop("chosen")
    f1 = {}
    for row in workspace.store("validation/report", report).collect():
        log.info("%s: precision %.3f, recall %.3f, F1 %.3f", *row)
        f1[row.model] = row.f1
    log.info("The F1 on unseen games differs by %+.3f", f1["unseen"] - f1["baseline"])
    return scored.withColumns(
        {f"{strategy}_f1": F.lit(f1[strategy]) for strategy in _FOLD_COLUMNS}
    )


def _held_out_probabilities(
    reviews: DataFrame, fold_column: str, num_folds: int, stop_words: Collection[str]
) -> DataFrame:
    """Return each review's ID and out-of-fold probability, fitting the fold models in parallel."""

    def score_fold(fold: int) -> DataFrame:
        with featurized(reviews.filter(F.col(fold_column) != fold), stop_words) as (
            vocabulary,
            examples,
        ):
            model = classifiers.fit_logistic(examples, len(vocabulary))
        scores = classifiers.linear_scores(vocabulary.vector(), {"score": model})
        held_out = reviews.filter(
            (F.col(fold_column) == fold) & F.lit(model.knows_both_labels)
        )
        return held_out.select(REVIEW_ID, classifiers.probability(scores["score"]))

    with ThreadPoolExecutor(num_folds) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(reviews.sparkSession)(score_fold), fold
            )
            for fold in range(num_folds)
        ]
        return reduce(DataFrame.union, (future.result() for future in futures))
