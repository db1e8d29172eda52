"""Test that stages are reused when up to date and rebuilt when incomplete or stale."""

from __future__ import annotations

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reviewsurge.operators import cleaning
from reviewsurge.plans import exploration, retargeting, stages
from reviewsurge.plans.preparation import PreparationPipeline
from reviewsurge.schema import CSV_RECORDS, RAW_REVIEWS
from reviewsurge.sources.files import MissingInputError
from reviewsurge.sources.tables import create_key_table, read_table
from tests import made_up
from tests.comparison import assert_same_rows, values
from tests.made_up import csv_text, create_df, history, review


def download(spark, reviews):
    return create_df(spark, made_up.records(map(csv_text, reviews)), CSV_RECORDS)


@pytest.fixture
def preparation(spark, workspace):
    reviews = history("Alpha", [(4, 0)] * 30 + [(20, 20)]) + history("Small", [(2, 0)])
    reviews += [reviews[0], review(game="Tiny"), review(language="german")]
    records_df = workspace.store("download", download(spark, reviews))
    return PreparationPipeline(
        workspace, records_df, create_key_table(spark, ["Small", "Misspelt"]), top_n=1
    )


def actions(runs):
    return [run.action for run in runs.values()]


def test_rerun_reuses_stages_unless_their_config_changed(preparation):
    first = preparation.run()
    unreadable_df = preparation.records.withColumn(
        "csv_text", F.raise_error("read").cast("string")
    )
    second = replace(preparation, records=unreadable_df).run()
    third = replace(preparation, ratio=2).run()

    assert actions(first) == ["built"] * 5
    assert actions(second) == ["reused"] * 5
    assert actions(third) == ["reused"] * 4 + ["rebuilt"]
    assert [runs["label"].figures["training"] for runs in (first, second, third)] == [
        120,
        120,
        60,
    ]


def test_start_at_overwrites_tables_without_duplicating_rows(
    spark, preparation, workspace
):
    with pytest.raises(MissingInputError, match="count stage"):
        preparation.run(start_at="load")
    preparation.run(stop_after="clean")
    runs = preparation.run(start_at="load", stop_after="clean")

    assert actions(runs) == ["reused", "reused", "rebuilt", "rebuilt"]
    for name in (stages.REVIEWS, stages.REVIEWS_BY_GAME):
        table_df = spark.table(workspace.table_name(name)).select(*RAW_REVIEWS.names)
        assert_same_rows(table_df, workspace.load(stages.EXTRACT))
    assert spark.table(workspace.table_name(stages.REVIEWS_CLEAN)).count() == 142


@pytest.mark.parametrize("lost_file", ["_SUCCESS", "part-*"])
def test_incomplete_extract_is_rebuilt(preparation, workspace, lost_file):
    preparation.run(stop_after="extract")
    next(Path(workspace.path(stages.EXTRACT)).glob(lost_file)).unlink()

    assert actions(preparation.run(stop_after="extract")) == ["reused", "rebuilt"]
    assert workspace.load(stages.EXTRACT).count() == 143


def test_new_watchlist_or_download_invalidates_extract(spark, preparation, workspace):
    preparation.run(stop_after="extract")
    updated = replace(preparation, watchlist=create_key_table(spark, ["Tiny"]))
    assert actions(updated.run(stop_after="extract")) == ["reused", "rebuilt"]
    assert set(values(workspace.load(stages.EXTRACT), "game")) == {"Alpha", "Tiny"}

    refreshed = replace(
        updated, records=workspace.store("download", download(spark, [review()]))
    )
    assert actions(refreshed.run(stop_after="extract")) == ["rebuilt", "rebuilt"]


def test_download_overwritten_in_place_is_reprocessed(spark, workspace, tmp_path):
    def run_count_stage(records_df):
        runs = PreparationPipeline(
            workspace, records_df, create_key_table(spark, [])
        ).run(stop_after="count")
        return runs["count"].action, runs["count"].figures["parsed"]

    def write_and_read_dump(n_rows):
        records = made_up.records(csv_text(review()) for _ in range(n_rows))
        made_up.write_tables(tmp_path, {"review_dump": records})
        return read_table(spark, str(tmp_path), "review_dump")

    assert run_count_stage(write_and_read_dump(2)) == ("built", 2)
    assert run_count_stage(write_and_read_dump(5)) == ("rebuilt", 5)
    for n_rows in (1, 3):
        assert run_count_stage(download(spark, [review()] * n_rows)) == (
            "rebuilt",
            n_rows,
        )


def test_all_missing_watchlist_games_are_stored(spark, preparation, workspace, caplog):
    missing = sorted(f"Absent {i}" for i in range(150))
    replace(preparation, watchlist=create_key_table(spark, [*missing, "Small"])).run(
        stop_after="extract"
    )
    assert values(workspace.load(stages.MISSING_GAMES)) == missing
    assert "150 watched games" in caplog.text


def test_larger_download_updates_target_games_once(spark, workspace):
    reviews = history("Former", [(3, 0)]) + history("Rising", [(2, 1)])
    initial_df = workspace.store("first", create_df(spark, reviews))
    larger_df = workspace.store(
        "second", create_df(spark, reviews + history("Rising", [(4, 4)]))
    )

    def update(download_df):
        return retargeting.update_extract(
            download_df, create_key_table(spark, ["Absent"]), workspace, 1
        )

    assert update(initial_df)
    before = retargeting.target_activity(workspace)
    assert update(larger_df) and not update(larger_df)
    assert values(
        retargeting.compare_targets(before, retargeting.target_activity(workspace))
    ) == [
        ("Absent", "kept", 0, 0, 0),
        ("Former", "dropped", 3, 0, 0),
        ("Rising", "added", 0, 6, 5),
    ]


def test_count_and_extract_stages_log_warnings_and_write_reports(
    preparation, workspace, caplog
):
    with pytest.raises(MissingInputError, match=stages.GAME_COUNTS):
        stages.store_extract(preparation.records, preparation.watchlist, workspace)
    with caplog.at_level(logging.WARNING):
        replace(preparation, keywords=["al", "zz"]).run(stop_after="extract")

    assert "may be truncated" in caplog.text and "Misspelt" in caplog.text
    assert values(workspace.load("reports/watchlist_counts")) == [("Small", 2)]
    matches = values(workspace.load("reports/keyword_matches"))
    assert matches == [("al", "Alpha", 141), ("al", "Small", 2), ("zz", None, 0)]


def test_exploration_and_dashboard_write_reports(spark, workspace):
    reviews = history("Alpha", [(1, 0)] * 19 + [(21, 10)]) + history("Beta", [(9, 0)])
    clean_df = cleaning.distinct_reviews(
        create_df(spark, [*reviews, review(timestamp_created=None)])
    )
    reports = exploration.explore(
        clean_df, create_key_table(spark, ["Alpha"]), workspace
    )
    dashboard = exploration.build_dashboard(clean_df, workspace)

    assert values(reports["overview"], "n_reviews", "n_games") == [(50, 2)]
    assert values(workspace.load("exploration/sentiment")) == [(40, 10, 80.0)]
    assert values(reports["text_and_playtime"]) == [(9.0, 9.0, 0.0, 0.0)]
    assert values(reports["top_games"]) == [("Alpha", 41, 1), ("Beta", 9, 2)]
    assert values(reports["focus_months"], "n_reviews") == [1, 11, 29]
    assert values(reports["focus_days"], "is_spike") == [False] * 19 + [True]
    assert values(dashboard["games"]) == [
        ("Alpha", 1, 41, 10, 10 / 41),
        ("Beta", 2, 9, 0, 0.0),
    ]
