"""Run the preparation stages in order, resuming from completed stages after an interruption.

Each completed stage writes a manifest under ``receipts/`` with its inputs, settings and output
sizes. Its output is reused only while the manifest still matches, so partial or stale outputs are
never read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from reviewsurge.operators.detection import DEFAULT_RULE, BombingRule
from reviewsurge.operators.sampling import NORMAL_PER_BOMBING
from reviewsurge.operators.selection import POPULAR_GAMES
from reviewsurge.plans import stages, upkeep
from reviewsurge.schema import ENGLISH
from reviewsurge.sources import files
from reviewsurge.sources.fingerprints import files_fingerprint, rows_fingerprint
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)

STAGE_NAMES = ("count", "extract", "load", "clean", "label")


@dataclass(frozen=True)
class StageRun:
    """A stage's outcome ('built', 'rebuilt' or 'reused') and the metrics it reported."""

    action: str
    figures: dict[str, int]


@dataclass(frozen=True)
class _Stage:
    outputs: Sequence[str]
    settings: Callable[[], dict[str, object]]
    build: Callable[[], stages.StageOutput]


@dataclass(frozen=True)
class PreparationPipeline:
    """Pipeline that turns downloaded CSV records into a training set within one workspace."""

    workspace: Workspace
    records: DataFrame
    watchlist: DataFrame
    keywords: Sequence[str] = ()
    language: str = ENGLISH
    top_n: int = POPULAR_GAMES
    rule: BombingRule = DEFAULT_RULE
    ratio: int = NORMAL_PER_BOMBING

    def run(
        self, start_at: str | None = None, stop_after: str = "label"
    ) -> dict[str, StageRun]:
        """Build each incomplete or stale stage and its downstream stages, through ``stop_after``.

        ``start_at`` forces a rebuild from that stage, and fails if an earlier one is not reusable.
        """
        forced = STAGE_NAMES[STAGE_NAMES.index(start_at) :] if start_at else ()
        definitions = self._stages()
        runs = {}
        upstream_id = None
        for name in STAGE_NAMES[: STAGE_NAMES.index(stop_after) + 1]:
            stage = definitions[name]
            inputs = {"upstream": upstream_id, **stage.settings()}
            manifest = (
                None if name in forced else self._valid_receipt(name, stage, inputs)
            )
            if manifest:
                action = "reused"
            elif forced and name not in forced:
                raise files.MissingInputError(
                    f"Cannot start at {start_at}: the {name} stage has no complete output "
                    f"for these settings in {self.workspace.root}"
                )
            else:
                is_new = all(size is None for size in self._sizes(stage))
                action = "built" if is_new else "rebuilt"
                manifest = self._build(name, stage, inputs)
            log.info("Stage %s: %s", name, action)
            runs[name], upstream_id = (
                StageRun(action, manifest["figures"]),
                manifest["stamp"],
            )
        return runs

    def _stages(self) -> dict[str, _Stage]:
        ws = self.workspace
        return {
            "count": _Stage(
                [stages.GAME_COUNTS],
                lambda: {
                    "records": files_fingerprint(self.records),
                    "keywords": sorted(self.keywords),
                    "language": self.language,
                },
                lambda: stages.store_game_counts(
                    self.records, ws, self.keywords, self.language
                ),
            ),
            "extract": _Stage(
                [stages.TARGET_GAMES, stages.EXTRACT],
                lambda: {
                    "watchlist": rows_fingerprint(self.watchlist.select("game")),
                    "top_n": self.top_n,
                },
                lambda: stages.store_extract(
                    self.records, self.watchlist, ws, self.top_n, self.language
                ),
            ),
            "load": _Stage(
                [stages.REVIEWS, stages.REVIEWS_BY_GAME],
                dict,
                lambda: stages.store_reviews(ws.load(stages.EXTRACT), ws),
            ),
            "clean": _Stage(
                [stages.REVIEWS_CLEAN],
                dict,
                lambda: stages.store_clean_reviews(stages.stored_reviews(ws), ws),
            ),
            "label": _Stage(
                [stages.DAY_LABELS, stages.TRAINING_SET],
                lambda: {
                    "merges": upkeep.get_merge_version(ws),
                    "ratio": self.ratio,
                    **asdict(self.rule),
                },
                lambda: stages.store_training_set(
                    upkeep.read_clean_reviews(ws), ws, self.rule, self.ratio
                ),
            ),
        }

    def _receipt_path(self, name: str) -> str:
        return self.workspace.path(f"receipts/{name}.json")

    def _sizes(self, stage: _Stage) -> list[int | None]:
        ws = self.workspace
        return [
            files.total_bytes(ws.spark, ws.path(output)) for output in stage.outputs
        ]

    def _valid_receipt(self, name: str, stage: _Stage, inputs: dict) -> dict | None:
        spark = self.workspace.spark
        path = self._receipt_path(name)
        out_dirs = map(self.workspace.path, stage.outputs)
        if not (
            files.exists(spark, path)
            and all(files.is_complete(spark, d) for d in out_dirs)
        ):
            return None
        try:
            manifest = json.loads(files.read_text(spark, path))
        except json.JSONDecodeError:
            return None
        is_valid = manifest.get("basis") == inputs and manifest.get(
            "sizes"
        ) == self._sizes(stage)
        return manifest if is_valid else None

    def _build(self, name: str, stage: _Stage, inputs: dict) -> dict:
        spark = self.workspace.spark
        path = self._receipt_path(name)
        files.write_text(spark, path, "{}")
        metrics = stage.build().figures
        sizes = self._sizes(stage)
        manifest = {
            "stamp": uuid4().hex,
            "basis": inputs,
            "sizes": sizes,
            "figures": metrics,
        }
        files.write_text(spark, path, json.dumps(manifest, indent=2))
        return manifest
