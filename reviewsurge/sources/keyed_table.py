"""Upserts on plain Parquet, at a cost that scales with the changed data rather than table size."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewsurge.operators.joins import drop_matching, keep_matching
from reviewsurge.operators.ranking import top_per_group
from reviewsurge.sources import files
from reviewsurge.sources.parquet import COMPRESSION

FOLDERS_PER_SHARD = 32

_VERSION, _SHARD = "table_version", "shard"


@dataclass(frozen=True)
class _Snapshot:
    """Table state after an upsert: each shard's folders (oldest first) and its change folders."""

    version: int = -1
    shards: dict[str, list[str]] = field(default_factory=dict)
    changes: Sequence[str] = ()
    note: object = None


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table where upserts append folders and reads return the latest row per key.

    ``shard`` maps the keys to a bounded set of integers. Upserts and lookups open only the affected
    shards, and a shard is compacted into one folder once it has too many. An upsert is committed
    when its snapshot file is fully written, so an interrupted write leaves the table unchanged.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    folders_per_shard: int = FOLDERS_PER_SHARD
    shard: Column | None = None
    _own_folders: set[str] = field(default_factory=set, init=False)

    def next_version(self) -> int:
        """Return the version of the next upsert, which is 0 for a new table."""
        return self._state().version + 1

    def note(self) -> object:
        """Return the commit metadata stored with the latest upsert."""
        return self._state().note

    def upsert(
        self, df: DataFrame, version: int | None = None, note: object = None
    ) -> None:
        """Insert or replace rows, at most one per key. No-op if ``version`` already exists."""
        snapshot = self._state()
        next_version, shards = snapshot.version + 1, snapshot.shards
        if version is not None and version < next_version:
            return
        if version is not None and version > next_version:
            raise ValueError(
                f"{self.path} lacks version {next_version}, so {version} cannot follow"
            )

        version_column = F.lit(next_version).cast("long").alias(_VERSION)
        changes = self._write(df.select(*self.schema.names, version_column))
        shards |= {
            shard: [*shards.get(shard, []), folder] for shard, folder in changes.items()
        }
        to_compact = [
            shards[shard]
            for shard in changes
            if len(shards[shard]) >= self.folders_per_shard
        ]
        if to_compact:
            compacted = self._write(self._latest(self._scan(chain(*to_compact))))
            shards |= {shard: [folder] for shard, folder in compacted.items()}
        new_snapshot = _Snapshot(next_version, shards, list(changes.values()), note)
        files.write_text(
            self.spark, self._state_file(next_version), json.dumps(vars(new_snapshot))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``.

        Only delta rows are ranked; each shard's large base folder is just filtered.
        """
        shards = self._state(before).shards.values()
        df = self._scan(folders[0] for folders in shards)
        if delta_folders := [folder for folders in shards for folder in folders[1:]]:
            delta_df = self._scan(delta_folders)
            df = drop_matching(df, delta_df.select(*self.keys)).union(
                self._latest(delta_df)
            )
        return df.drop(_VERSION)

    def changes(self, versions: Sequence[int]) -> DataFrame:
        """Return the latest row per key among the rows upserted in the given versions."""
        changes_df = self._scan(
            chain(*(self._stored_state(version).changes for version in versions))
        )
        return (self._latest(changes_df) if len(versions) > 1 else changes_df).drop(
            _VERSION
        )

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows matching ``keys``, which must determine the shard."""
        shards = self._state(before).shards
        if shards and self.shard is not None:
            shard_ids = {
                str(shard) for (shard,) in keys.select(self.shard).distinct().collect()
            }
            shards = {
                shard: folders
                for shard, folders in shards.items()
                if shard in shard_ids
            }
        df = self._scan(chain(*shards.values()))
        if shards:
            df = keep_matching(df, keys)
        has_deltas = any(len(folders) > 1 for folders in shards.values())
        return (self._latest(df) if has_deltas else df).drop(_VERSION)

    def vacuum(self) -> None:
        """Delete folders written by this instance that the last two versions do not reference."""
        for folder in self._own_folders - self._needed_folders():
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/rows/{folder}"
            )
            file_system.delete(hadoop_path, True)
            self._own_folders.remove(folder)

    def obsolete_folders(self) -> list[str]:
        """List folders from earlier runs that the last two versions do not reference."""
        root = f"{self.path}/rows"
        referenced = self._needed_folders()
        written = (
            self._shards_in(write_id).values()
            for write_id in files.list_child_names(self.spark, root)
        )
        return sorted(
            f"{root}/{folder}" for folder in chain(*written) if folder not in referenced
        )

    def _needed_folders(self) -> set[str]:
        latest = self._state()
        snapshots = latest, self._state(latest.version)
        return {
            name
            for snapshot in snapshots
            for name in chain(snapshot.changes, *snapshot.shards.values())
        }

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write rows to one new folder per shard and return the shard-to-folder mapping."""
        write_id = uuid4().hex
        if self.shard is None:
            df.write.parquet(
                f"{self.path}/rows/{write_id}/{_SHARD}=0", compression=COMPRESSION
            )
        else:
            sharded_df = df.withColumn(_SHARD, self.shard).hint("rebalance", _SHARD)
            sharded_df.sortWithinPartitions(_SHARD, *self.keys).write.parquet(
                f"{self.path}/rows/{write_id}",
                partitionBy=_SHARD,
                compression=COMPRESSION,
            )
        folders = self._shards_in(write_id)
        self._own_folders.update(folders.values())
        return folders

    def _shards_in(self, write_id: str) -> dict[str, str]:
        names = files.list_child_names(self.spark, f"{self.path}/rows/{write_id}")
        return {
            name.partition("=")[2]: f"{write_id}/{name}"
            for name in names
            if "=" in name
        }

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, 1, self.keys, [F.desc(_VERSION)]).select(*df.columns)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_VERSION, LongType())])
        if paths := [f"{self.path}/rows/{folder}" for folder in folders]:
            return self.spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty.
        return self.spark.createDataFrame([], schema).limit(0)

    def _state_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _stored_state(self, version: int) -> _Snapshot:
        if version < 0:
            return _Snapshot()
        return _Snapshot(
            **json.loads(files.read_text(self.spark, self._state_file(version)))
        )

    def _state(self, before: int | None = None) -> _Snapshot:
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._state_file(version))

        upper_bound = next(filter(is_missing, (2**power - 1 for power in count())))
        latest_version = bisect_left(range(upper_bound), True, key=is_missing) - 1
        if before is not None and before <= latest_version:
            return self._stored_state(before - 1)
        try:
            return self._stored_state(latest_version)
        except json.JSONDecodeError:
            return self._stored_state(latest_version - 1)
