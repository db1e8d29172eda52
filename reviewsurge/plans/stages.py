"""Pipeline stages that turn a CSV download into a balanced training set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewsurge.operators import cleaning, detection, profiling, sampling, selection
from reviewsurge.operators.detection import DAY_SCORES, DEFAULT_RULE, BombingRule
from reviewsurge.schema import ENGLISH, RAW_REVIEWS, REVIEW_ID
from reviewsurge.sources import parquet
from reviewsurge.sources.csv_download import read_records
from reviewsurge.sources.csv_files import read_csv, write_csv
from reviewsurge.sources.csv_records import (
    diagnose_rejects,
    parse_records,
    try_parse_records,
)
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Names of the outputs within a workspace.
RECORDS = "records"
QUARANTINE = "quarantine"
GAME_COUNTS = "game_counts"
TARGET_GAMES = "target_games"
EXTRACT = "extract"
REVIEWS = "reviews"
REVIEWS_BY_GAME = "reviews_by_game"
REVIEWS_CLEAN = "reviews_clean"
DAY_LABELS = "day_labels"
TRAINING_SET = "training_set"
MISSING_GAMES = "reports/missing_games"

GAME_COUNTS_SCHEMA = (
    StructType()
    .add("game", "string")
    .add("review_count", "long")
    .add("position", "long")
)
LABELED_COLUMNS = (REVIEW_ID, "review", "label", "game", "day", *DAY_SCORES)


@dataclass(frozen=True)
class StageOutput:
    """A stage's main output, read back from storage, and the metrics it reports."""

    rows: DataFrame
    figures: dict[str, int]


@dataclass(frozen=True)
class TrainingSet(StageOutput):
    """``candidates`` holds all labeled reviews, with sampled rows flagged ``in_training_set``."""

    candidates: DataFrame


def store_records(source_path: str, workspace: Workspace) -> StageOutput:
    """Ingest the CSVs at ``source_path`` as one row per record and quarantine malformed records."""
    records = workspace.store(RECORDS, read_records(workspace.spark, source_path))
    rejects = store_rejected_records(records, workspace)
    headers = rejects.filter(F.col("reason") == "header")
    if bad_header := headers.filter(
        F.col("csv_text") != ",".join(RAW_REVIEWS.names)
    ).first():
        log.warning(
            "Fields are read by position, but %s has another header",
            bad_header.file_name,
        )
    metrics = {"records": records.count(), "rejected": rejects.count()}
    log.info(
        "Imported %(records)d records; %(rejected)d are headers or malformed", metrics
    )
    return StageOutput(records, metrics)


def store_rejected_records(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Quarantine the records skipped by the parser, each with its rejection reason."""
    return workspace.store(QUARANTINE, diagnose_rejects(records))


def check_download(audit: DataFrame) -> Row:
    """Log and return the single audit row, warning if the download looks truncated."""
    metrics = audit.first()
    log.info("%d of %d records are well formed", metrics.n_good, metrics.n_records)
    if metrics.too_few_rows:
        log.warning(
            "Only %d well-formed records; the download may be truncated", metrics.n_good
        )
    return metrics


def stored_game_counts(workspace: Workspace) -> DataFrame:
    """Read the game ranking written by ``store_game_counts``."""
    return read_csv(workspace.spark, workspace.require(GAME_COUNTS), GAME_COUNTS_SCHEMA)


def store_game_counts(
    records: DataFrame,
    workspace: Workspace,
    keywords: Sequence[str] = (),
    language: str = ENGLISH,
) -> StageOutput:
    """Rank games by review count in the given language, and write the ranking as CSV.

    If ``keywords`` are given, also write the matching game names, to help build a watchlist.
    """
    stats = checkpoint(
        profiling.count_download_records(try_parse_records(records), language)
    )
    audit = check_download(profiling.audit_download(stats))
    counts = stats.filter("in_language").select("game", "review_count")
    write_csv(selection.rank_games(counts), workspace.path(GAME_COUNTS))
    if keywords:
        workspace.store(
            "reports/keyword_matches", selection.keyword_search(counts, keywords)
        )
        log.info(
            "Game names by keyword are in %s", workspace.path("reports/keyword_matches")
        )
    metrics = {"parsed": audit.n_good, "games": audit.n_game_groups}
    return StageOutput(stored_game_counts(workspace), metrics)


def store_targets(
    counts: DataFrame, watchlist: DataFrame, workspace: Workspace, top_n: int
) -> DataFrame:
    """Write and return the target games, and report watchlist games missing from ``counts``."""
    missing = workspace.store(MISSING_GAMES, selection.missing_games(watchlist, counts))
    n_missing, example = missing.agg(F.count("*"), F.min("game")).first()
    if n_missing:
        path = workspace.path(MISSING_GAMES)
        log.warning(
            "%d watched games lack reviews, such as %r; see %s",
            n_missing,
            example,
            path,
        )
    return workspace.store(
        TARGET_GAMES, selection.target_names(counts, watchlist, top_n)
    )


def store_extract(
    records: DataFrame,
    watchlist: DataFrame,
    workspace: Workspace,
    top_n: int = selection.POPULAR_GAMES,
    language: str = ENGLISH,
) -> StageOutput:
    """Write the reviews of watchlist games and of the ``top_n`` games by stored review count."""
    targets = store_targets(stored_game_counts(workspace), watchlist, workspace, top_n)
    # Pre-filter on the raw text to avoid parsing records that do not contain the language name.
    reviews = parse_records(records.filter(F.col("csv_text").contains(language)))
    extract = workspace.store(
        EXTRACT, selection.extract_targets(reviews, targets, language)
    )

    workspace.store(
        "reports/watchlist_counts", selection.watchlist_counts(extract, watchlist)
    )
    metrics = {"targets": targets.count(), "extracted": extract.count()}
    log.info("Extracted %(extracted)d reviews of %(targets)d target games", metrics)
    log.info(
        "Rows per watched game are in %s", workspace.path("reports/watchlist_counts")
    )
    return StageOutput(extract, metrics)


def store_reviews(extract: DataFrame, workspace: Workspace) -> StageOutput:
    """Load the extract into a table sorted for lookups and a game-partitioned copy with a view."""
    table_name = workspace.table_name(REVIEWS)
    path = workspace.path(REVIEWS)
    table = parquet.save_for_lookups(extract, table_name, path).select(*extract.columns)
    partitioned_path = workspace.path(REVIEWS_BY_GAME)
    parquet.write_by_game(table, partitioned_path)
    view = parquet.read_by_game(workspace.spark, partitioned_path, table.schema)
    view.createOrReplaceTempView(workspace.table_name(REVIEWS_BY_GAME))
    metrics = {"loaded": table.count()}
    log.info("Loaded %(loaded)d reviews", metrics)
    return StageOutput(table, metrics)


def stored_reviews(workspace: Workspace) -> DataFrame:
    """Read the raw reviews written by ``store_reviews``."""
    reviews = workspace.spark.read.schema(RAW_REVIEWS).parquet(
        workspace.require(REVIEWS)
    )
    return reviews.select(*RAW_REVIEWS.names)


def store_clean_reviews(reviews: DataFrame, workspace: Workspace) -> StageOutput:
    """Clean raw reviews into a catalog table whose Snappy Parquet files double as the export."""
    quality = cleaning.DataQualityMetrics()
    clean_reviews = workspace.store_table(
        REVIEWS_CLEAN, cleaning.clean_reviews(reviews, quality)
    )
    n_clean = clean_reviews.count()
    metrics = (
        quality.figures()
        if n_clean or not reviews.isEmpty()
        else dict(quality.OF_NO_ROWS)
    )
    log.info(
        "%(rows_before)d rows, %(n_duplicates)d repeated ids, %(n_blank)d blank",
        metrics,
    )
    metrics |= {"clean": n_clean, "removed": metrics["rows_before"] - n_clean}
    log.info("Kept %(clean)d rows and removed %(removed)d", metrics)
    return StageOutput(clean_reviews, metrics)


def store_training_set(
    df: DataFrame,
    workspace: Workspace,
    rule: BombingRule = DEFAULT_RULE,
    ratio: int = sampling.NORMAL_PER_BOMBING,
) -> TrainingSet:
    """Label stored clean reviews, and write all label 1 rows plus ``ratio`` times as many label 0.

    Daily scores are kept for diagnostics only: they define the label, so using them as features
    would cause target leakage.
    """
    days = workspace.store(
        DAY_LABELS, detection.label_days(detection.daily_activity(df), rule)
    )
    summary = detection.label_summary(days, rule).first()
    log.info(
        "%(n_days)d active days, %(n_spike_days)d spikes, %(n_bombing_days)d bombing days; "
        "%(n_label_1)d reviews have label 1 and %(n_label_0)d label 0",
        summary.asDict(),
    )

    labeled = detection.attach_labels(detection.with_day(df), days)
    candidates = labeled.withColumn(
        "in_training_set", sampling.is_in_balanced_set(labeled, ratio)
    )
    sampled = detection.attach_day_columns(
        candidates.filter("in_training_set"), days, DAY_SCORES
    )
    training_set = workspace.store(TRAINING_SET, sampled.select(*LABELED_COLUMNS))
    metrics = {
        "game_days": summary.n_days,
        "bombing_days": summary.n_bombing_days,
        "labeled": summary.n_label_1 + summary.n_label_0,
        "label_1": summary.n_label_1,
        "training": training_set.count(),
    }
    log.info("Stored %(training)d training rows", metrics)
    return TrainingSet(training_set, metrics, candidates)
