"""Test partition pruning, data skipping, keyed table upserts, and staging locations."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewsurge.operators.cleaning import convert_timestamps
from reviewsurge.operators.selection import negative_count
from reviewsurge.plans import exploration
from reviewsurge.queries import games
from reviewsurge.schema import RAW_REVIEWS
from reviewsurge.sources import parquet, scratch
from reviewsurge.sources.files import MissingInputError, write_text
from reviewsurge.sources.keyed_table import KeyedTable
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace
from tests.comparison import physical_plan, values
from tests.made_up import DAY, FIRST_DAY, EDGE_CASE_NAMES, create_df, history, review

COUNTS_SCHEMA = StructType().add("game", "string").add("n", "integer")


def counts(spark, by_game):
    return create_df(
        spark, [{"game": game, "n": n} for game, n in by_game.items()], COUNTS_SCHEMA
    )


def test_lookup_uses_column_pruning_and_predicate_pushdown(spark, sample_tables):
    plan = physical_plan(games.negative_count(spark, sample_tables))
    assert "ReadSchema: struct<game:string,voted_up:int>" in plan
    assert f"EqualTo(game,{games.LOOKUP_GAME}), EqualTo(voted_up,0)" in plan


def test_lookup_prunes_other_game_partitions(spark, tmp_path):
    output_dir = tmp_path / "by_game"
    parquet.write_by_game(
        create_df(spark, [review(game="0712", voted_up=0), review()]), str(output_dir)
    )
    for other_file in output_dir.glob("game=Alpha/*.parquet"):
        other_file.write_text("made unreadable for the test")

    stored_df = parquet.read_by_game(spark, str(output_dir), RAW_REVIEWS)
    assert values(negative_count(stored_df, "0712")) == [("0712", 1)]


def test_write_by_game_supports_partition_and_full_overwrite(spark, workspace):
    output_dir = workspace.path("by_game")
    names = [None, *sorted(EDGE_CASE_NAMES)]

    def write_and_read(reviews, **options):
        parquet.write_by_game(create_df(spark, reviews), output_dir, **options)
        return values(
            parquet.read_by_game(spark, output_dir, RAW_REVIEWS), "game", "votes_up"
        )

    assert write_and_read([review(game=name) for name in names]) == [
        (name, 0) for name in names
    ]
    refreshed = write_and_read([review(game="", votes_up=1)], keep_other_games=True)
    assert refreshed == [(name, int(name == "")) for name in names]
    assert write_and_read([review(game="712")]) == [("712", 0)]


@pytest.mark.usefixtures("many_partitions")
def test_game_time_and_vote_lookups_skip_most_row_groups(spark, tmp_path):
    start = datetime(2023, 5, 1, tzinfo=UTC)
    end = datetime(2023, 6, 1, tzinfo=UTC)
    df = spark.range(200_000).select(
        F.concat(F.lit("game "), F.floor(F.exp(6 * F.rand(1)))).alias("game"),
        (end.timestamp() - 1_200 * DAY * F.rand(2))
        .cast("long")
        .alias("timestamp_created"),
        (F.rand(3) < 0.85).cast("int").alias("voted_up"),
        F.md5(F.col("id").cast("string")).alias("review"),
    )
    table_df = parquet.save_for_lookups(
        df, "for_lookups", str(tmp_path / "sorted"), 64 << 10
    )
    row_groups = [
        (str(file), pq.read_metadata(file).row_group(i))
        for file in tmp_path.rglob("*.parquet")
        for i in range(pq.read_metadata(file).num_row_groups)
    ]

    def count_overlapping_groups(column_index, low, high):
        column_stats = [
            group.column(column_index).statistics for _, group in row_groups
        ]
        return sum(stats.min <= high and low <= stats.max for stats in column_stats)

    assert count_overlapping_groups(0, "game 1", "game 1") < 0.25 * len(row_groups)
    assert count_overlapping_groups(0, "game 50", "game 50") < 0.1 * len(row_groups)
    assert count_overlapping_groups(1, start.timestamp(), end.timestamp()) < 0.25 * len(
        row_groups
    )
    assert sum("voted_up=0" in file for file, _ in row_groups) < 0.25 * len(row_groups)
    time_filter_plan = physical_plan(
        table_df.filter(parquet.created_between(start, end))
    )
    assert re.search(r"PartitionFilters: .*created_year#\d+ >= 2023", time_filter_plan)


def test_game_lookup_skips_other_buckets(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    reviews = [row for i in range(60) for row in history(f"Game {i}", [(4, 1)])]
    exploration.store_for_game_lookups(
        convert_timestamps(create_df(spark, reviews)), workspace
    )
    files = list(tmp_path.rglob("*.parquet"))
    other_files = [
        file
        for file in files
        if "Game 7" not in pq.read_table(file)["game"].to_pylist()
    ]
    for file in other_files:
        file.write_text("made unreadable for the test")

    assert len(other_files) > 20
    assert values(exploration.look_up_games(["Game 7"], workspace)) == [
        ("Game 7", FIRST_DAY, 4, 1, None, False, 4, 0.25)
    ]


def test_table_is_stored_in_workspace_with_relative_path(spark):
    workspace = Workspace(spark, "my study", "relative_")
    workspace.store_table("numbers", spark.range(3))
    assert (
        values(workspace.load("numbers"))
        == values(spark.table("relative_numbers"))
        == [0, 1, 2]
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_reviews"):
        read_table(spark, str(tmp_path), "raw_reviews")


@pytest.mark.parametrize("folders_per_shard", [2, 100])
def test_upsert_keeps_latest_row_per_key(spark, workspace, folders_per_shard):
    table = KeyedTable(
        spark, workspace.path("counts"), COUNTS_SCHEMA, ["game"], folders_per_shard
    )
    assert table.read().isEmpty()
    for batch in ({"a": 1, "b": 1, None: 1}, {"a": 2}, {}, {None: 4, "c": 4}, {"a": 5}):
        table.upsert(counts(spark, batch))

    assert values(table.read()) == [(None, 4), ("a", 5), ("b", 1), ("c", 4)]
    assert values(table.read(before=3)) == [(None, 1), ("a", 2), ("b", 1)]
    assert values(table.changes([1, 4])) == [("a", 5)]
    keys_df = counts(spark, {"a": 0, None: 0, "z": 0}).select("game")
    assert values(table.lookup(keys_df)) == [(None, 4), ("a", 5)]


def test_failed_or_replayed_upsert_leaves_table_unchanged(spark, workspace):
    table = KeyedTable(spark, workspace.path("counts"), COUNTS_SCHEMA, ["game"])
    table.upsert(counts(spark, {"a": 1}))
    failing_df = spark.range(9).selectExpr("'a' AS game", "int(1 / (id - 8)) AS n")
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    table.upsert(counts(spark, {"a": 7}), version=0)
    assert values(table.read()) == [("a", 1)]

    table.upsert(counts(spark, {"b": 2}))
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_rejects_version_gap_and_recovers_from_partial_commit(
    spark, workspace, settings
):
    table = KeyedTable(spark, workspace.path("counts"), COUNTS_SCHEMA, ["game"])
    with pytest.raises(ValueError, match="lacks version 0"):
        table.upsert(counts(spark, {"a": 1}), version=1)
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": False})
    table.upsert(counts(spark, {"a": 1}))
    # Simulate a manifest truncated by an interrupted write.
    write_text(spark, workspace.path("counts/versions/1.json"), '{"version": 1, "sha')
    table.upsert(counts(spark, {"b": 2}), version=1)
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_compacts_only_modified_shards_and_vacuums_only_own_directories(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, ["game"], 3, F.length("game")
        )

    open_table().upsert(counts(spark, {"a": 0, "untouched": 0}))
    (previous_run_dir,) = tmp_path.glob("rows/*/shard=1")
    table = open_table()
    for i in range(1, 8):
        table.upsert(counts(spark, {"a": i}))
        table.vacuum()

    assert values(table.read()) == [("a", 7), ("untouched", 0)]
    assert values(table.read(before=7)) == [("a", 6), ("untouched", 0)]
    assert len(list(tmp_path.glob("rows/*/shard=9"))) == 1
    assert len(list(tmp_path.glob("rows/*/shard=1"))) == 4
    assert table.obsolete_folders() == [str(previous_run_dir)]


def test_intermediate_results_are_staged_in_shared_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3).select(F.rand().alias("draw")), "draws")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
