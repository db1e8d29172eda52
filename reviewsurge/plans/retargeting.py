"""Refresh the stored extract when the source download is replaced by a more complete one."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.operators import detection, selection
from reviewsurge.plans import stages
from reviewsurge.sources import files
from reviewsurge.sources.fingerprints import files_fingerprint, rows_fingerprint
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)


def update_extract(
    reviews: DataFrame,
    watchlist: DataFrame,
    workspace: Workspace,
    top_n: int = selection.POPULAR_GAMES,
) -> bool:
    """Refresh the stored extract from typed reviews, and return whether a write was needed.

    Target games are reselected, so newly popular games are backfilled and games that no longer
    qualify are removed. The source files are not scanned if nothing has changed.
    """
    spark = workspace.spark
    manifest_path = workspace.path("receipts/retarget.json")
    inputs = [
        files_fingerprint(reviews),
        rows_fingerprint(watchlist.select("game")),
        top_n,
    ]

    def build_manifest() -> str:
        return json.dumps([*inputs, files_fingerprint(workspace.load(stages.EXTRACT))])

    has_extract = files.is_complete(spark, workspace.path(stages.EXTRACT))
    if has_extract and files.exists(spark, manifest_path):
        if files.read_text(spark, manifest_path) == build_manifest():
            log.info("The download has not changed, so the extract stays")
            return False

    counts = checkpoint(selection.count_by_game(selection.in_language(reviews)))
    targets = stages.store_targets(counts, watchlist, workspace, top_n)
    workspace.store(stages.EXTRACT, selection.extract_targets(reviews, targets))
    files.write_text(spark, manifest_path, build_manifest())
    return True


def target_activity(workspace: Workspace) -> DataFrame:
    """Return each target game's review counts in the stored extract, or nulls if it has no rows."""
    counts = detection.activity(workspace.load(stages.EXTRACT), ["game"])
    return checkpoint(workspace.load(stages.TARGET_GAMES).join(counts, "game", "left"))


def compare_targets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``target_activity`` snapshots, returning each game's ``status`` and row counts."""
    old_counts = before.select("game", F.zeroifnull("n_reviews").alias("rows_before"))
    new_counts = after.select(
        "game",
        F.zeroifnull("n_reviews").alias("rows_after"),
        F.col("n_negative").alias("negative_after"),
    )
    status = F.when(F.isnull("rows_before"), "added").when(
        F.isnull("rows_after"), "dropped"
    )
    return (
        old_counts.join(new_counts, "game", "full")
        .withColumn("status", status.otherwise("kept"))
        .select("game", "status", "rows_before", "rows_after", "negative_after")
        .fillna(0)
    )
