"""Review and day label tables that are updated incrementally as new data arrives.

Batch refreshes and streaming jobs share these tables. Merges are idempotent, and the result does
not depend on row order or batch boundaries.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewsurge.functions.text import is_blank
from reviewsurge.operators import cleaning, detection
from reviewsurge.operators.detection import DEFAULT_RULE, GAME_DAY, BombingRule
from reviewsurge.operators.joins import drop_matching, keep_matching
from reviewsurge.plans import stages
from reviewsurge.schema import RAW_REVIEWS, REVIEW_ID
from reviewsurge.sources import files
from reviewsurge.sources.keyed_table import KeyedTable
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Reviews are sharded into ranges of about four million ids, modulo MAX_SHARDS.
ID_RANGE_BITS = 22
MAX_SHARDS = 4096

DAILY_COUNTS_DDL = "game string, day date, n_reviews bigint, n_negative bigint"
_DAY_LABELS_DDL = f"{DAILY_COUNTS_DDL}, volume_z double, neg_rate_gap double, label int"


class CleanReviewTable:
    """Deduplicated reviews maintained by upserts, keeping the first row per id by ``order``.

    If that row is blank, it is stored as a ``deleted`` tombstone that is never returned and blocks
    lower-ranked duplicates. ``schema`` defines the columns to store and may omit the text.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str = "merged_reviews",
        schema: StructType = RAW_REVIEWS,
        order: Sequence[str] = cleaning.COPY_ORDER,
        range_bits: int = ID_RANGE_BITS,
    ) -> None:
        table_schema = (
            StructType(list(schema)).add("deleted", "boolean").add("digest", "long")
        )
        shard = F.pmod(
            F.shiftright(F.zeroifnull(REVIEW_ID), range_bits), F.lit(MAX_SHARDS)
        )
        path = workspace.path(name)
        self.copies = KeyedTable(
            workspace.spark, path, table_schema, [REVIEW_ID], shard=shard
        )
        self._columns = schema.names
        self._order = order

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows that have a new id or outrank the existing row; ties keep the existing row.

        Only shards covering the incoming ids are read, and none is shuffled or rewritten.
        """
        candidates = updates.select(
            *self._columns,
            is_blank("review").alias("deleted"),
            F.xxhash64(*self._order, *map(F.isnull, self._order)).alias("digest"),
            F.lit(True).alias("delivered"),
        )
        if self.copies.next_version():
            candidates = self._with_stored_copies(candidates)
        deduplicated = cleaning.first_copies(
            candidates, order=[*self._order, "delivered"]
        )
        self.copies.upsert(deduplicated.filter("delivered"))

    def _with_stored_copies(self, updates: DataFrame) -> DataFrame:
        """Union new or changed rows with the columns needed to rank their existing counterparts.

        Timestamps and a digest resolve most conflicts. The text and other columns are read only
        when a changed row ties with the existing row on both timestamps.
        """
        tie_keys = [REVIEW_ID, *cleaning.COPY_TIMES]
        stored = self.copies.lookup(updates.select(REVIEW_ID))
        metadata = checkpoint(stored.select(*tie_keys, "digest"))
        changed = drop_matching(updates, metadata.select(REVIEW_ID, "digest"))
        tied_ids = checkpoint(
            keep_matching(changed, metadata.select(*tie_keys)).select(REVIEW_ID)
        )
        tied_rows = self.copies.lookup(tied_ids).select(REVIEW_ID, *self._order)
        existing = metadata.unionByName(tied_rows, allowMissingColumns=True)
        return changed.unionByName(existing.withColumn("delivered", F.lit(False)), True)

    def read(self) -> DataFrame:
        """Return the deduplicated, non-blank reviews with converted timestamps.

        Z-scores are left to ``cleaning.standardize``, as every merge would invalidate stored ones.
        """
        return _get_active_reviews(self.copies.read())

    def count_changes(self, version: int) -> DataFrame:
        """Return the review count deltas for each game and day affected by the given merge."""
        upserted = self.copies.changes([version])
        replaced = self.copies.lookup(upserted.select(REVIEW_ID), before=version)
        deltas = upserted.withColumn("sign", F.lit(1)).union(
            replaced.withColumn("sign", F.lit(-1))
        )
        negative_delta = F.when(F.col("voted_up") == 0, F.col("sign")).otherwise(0)
        return (
            detection.with_day(_get_active_reviews(deltas))
            .groupBy(*GAME_DAY)
            .agg(
                F.sum("sign").alias("n_reviews"),
                F.sum(negative_delta).alias("n_negative"),
            )
        )


def _get_active_reviews(reviews: DataFrame) -> DataFrame:
    return cleaning.convert_timestamps(
        reviews.filter(~F.col("deleted")).drop("deleted", "digest")
    )


class DayLabelTable:
    """Day labels derived from a ``CleanReviewTable``, updated one version at a time.

    A day with no remaining reviews is stored with a count of 0 and a null label, and is excluded
    from reads.
    """

    def __init__(
        self,
        workspace: Workspace,
        reviews: CleanReviewTable,
        name: str = "merged_day_labels",
        rule: BombingRule = DEFAULT_RULE,
    ) -> None:
        schema = StructType.fromDDL(_DAY_LABELS_DDL)
        self._days = KeyedTable(workspace.spark, workspace.path(name), schema, GAME_DAY)
        self._reviews = reviews
        self._rule = rule

    def catch_up(self) -> range:
        """Apply pending review merges to the labels, and return the applied versions.

        New rows shift a game's baseline, so all days of an affected game are relabeled. This needs
        only the stored daily counts and their deltas, not the game's reviews. If the stored labels
        were computed with a different rule, all games are relabeled.
        """
        pending = range(self._days.next_version(), self._reviews.copies.next_version())
        for version in pending:
            deltas = checkpoint(self._reviews.count_changes(version))
            is_same_rule = self._days.note() == (rule := asdict(self._rule))
            stored = (
                self._days.lookup(deltas.select("game"))
                if is_same_rule
                else self._days.read()
            )
            daily_counts = detection.merge_daily_counts(
                stored.filter("n_reviews > 0"), deltas
            )
            labeled = detection.label_days(
                daily_counts.filter("n_reviews > 0"), self._rule
            )
            deletes = daily_counts.filter("n_reviews = 0")
            self._days.upsert(
                labeled.unionByName(deletes, allowMissingColumns=True), version, rule
            )
        return pending

    def vacuum(self) -> None:
        """Delete obsolete directories this run wrote to either table. Call after ``catch_up``."""
        self._reviews.copies.vacuum()
        self._days.vacuum()

    def obsolete_folders(self) -> list[str]:
        """List both tables' obsolete directories, safe to delete once the labels are up to date."""
        return self._reviews.copies.obsolete_folders() + self._days.obsolete_folders()

    def read(self) -> DataFrame:
        """Return each active day with its counts, scores and label."""
        return self._days.read().filter("n_reviews > 0")

    def changed_verdicts(self, versions: range) -> DataFrame:
        """Return the days whose bombing label was set or cleared by the given merges.

        ``old_label`` or ``new_label`` is null where the day had no reviews.
        """
        old = self._days.read(versions.start).select(
            *GAME_DAY, F.col("label").alias("old_label")
        )
        new = self._days.changes(versions).select(
            *GAME_DAY, F.col("label").alias("new_label")
        )
        return (
            new.join(old, list(GAME_DAY), "left")
            .filter(F.zeroifnull("old_label") != F.zeroifnull("new_label"))
            .select(*GAME_DAY, "old_label", "new_label")
        )


def _merge_folder(workspace: Workspace) -> str:
    """Return the prepared clean table's merge directory, which changes if the table is rebuilt."""
    file_names = files.list_child_names(
        workspace.spark, workspace.path(stages.REVIEWS_CLEAN)
    )
    first_part = min(
        (name for name in file_names if name.startswith("part-")), default=""
    )
    return f"merged/{hashlib.sha256(first_part.encode()).hexdigest()[:12]}"


def _merged_reviews(workspace: Workspace) -> CleanReviewTable:
    return CleanReviewTable(workspace, f"{_merge_folder(workspace)}/reviews")


def get_merge_version(workspace: Workspace) -> int:
    """Return the clean table's merge version, which starts at 0 and increases with each merge."""
    return _merged_reviews(workspace).copies.next_version()


def read_clean_reviews(workspace: Workspace) -> DataFrame:
    """Read the workspace's clean reviews for downstream jobs, including all merged updates."""
    if not get_merge_version(workspace):
        return workspace.load(stages.REVIEWS_CLEAN)
    return cleaning.standardize(
        _merged_reviews(workspace).read().drop(cleaning.UNUSED_COLUMN)
    )


def merge_and_relabel(
    updates: DataFrame, workspace: Workspace, rule: BombingRule = DEFAULT_RULE
) -> DataFrame:
    """Merge raw reviews into the table behind ``read_clean_reviews``, and write the label changes.

    The first merge shards the prepared reviews by id range. Each merge writes its label changes to
    a separate directory.
    """
    merge_dir = _merge_folder(workspace)
    reviews = _merged_reviews(workspace)
    labels = DayLabelTable(workspace, reviews, f"{merge_dir}/day_labels", rule)
    is_prepared = files.is_complete(
        workspace.spark, workspace.path(stages.REVIEWS_CLEAN)
    )
    if is_prepared and not reviews.copies.next_version():
        reviews.merge(stages.stored_reviews(workspace))
        labels.catch_up()

    reviews.merge(updates)
    versions = labels.catch_up()
    output_name = f"{merge_dir}/changed_verdicts/{versions[-1]}"
    label_changes = workspace.store(output_name, labels.changed_verdicts(versions))
    if obsolete := labels.obsolete_folders():
        list_path = workspace.path(f"{merge_dir}/obsolete_folders.txt")
        files.write_text(workspace.spark, list_path, "\n".join(obsolete))
        log.info(
            "%d folders are no longer needed; they are listed in %s",
            len(obsolete),
            list_path,
        )
    return label_changes
