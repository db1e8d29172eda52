"""Test that merges and streams reach the same state regardless of order, batching and restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reviewsurge.operators import cleaning
from reviewsurge.operators.detection import BombingRule
from reviewsurge.plans.upkeep import CleanReviewTable, merge_and_relabel
from reviewsurge.queries import streams
from reviewsurge.queries.inputs import stored_model
from reviewsurge.schema import CSV_RECORDS, REVIEW_FEED
from reviewsurge.sources.keyed_table import KeyedTable
from reviewsurge.sources.tables import create_key_table, read_table
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming.alerts import EarlyWarning
from reviewsurge.streaming.appends import ExtractCsvFiles, ExtractReviews, ScoreReviews
from reviewsurge.streaming.backfill import (
    backfill,
    backfill_files,
    split_by_arrival,
    split_by_key,
)
from reviewsurge.streaming.counts import DailyActivity, GameCounts
from reviewsurge.streaming.merges import BombingDays, CleanReviews
from tests.comparison import assert_same_rows, run_sql, values
from tests.made_up import (
    FIRST_DAY,
    START,
    csv_text,
    make_feed_rows,
    create_df,
    history,
    records,
    review,
)

BOMBING_DAILY_COUNTS = [(2, 0)] * 20 + [(30, 30)]
BOMBING_DAY = FIRST_DAY + timedelta(20)


def test_incremental_merge_is_idempotent_and_matches_batch_dedup(
    spark, awkward_tables, workspace
):
    raw_df = read_table(spark, awkward_tables, "raw_reviews")
    table = CleanReviewTable(workspace)
    for batch_df in [*split_by_key(raw_df, "review"), raw_df]:
        table.merge(batch_df)

    assert_same_rows(table.read(), cleaning.distinct_reviews(raw_df))
    assert table.copies.changes([3]).isEmpty()


def test_merge_reads_only_affected_id_ranges(spark, tmp_path):
    table = CleanReviewTable(Workspace(spark, str(tmp_path)), range_bits=4)
    table.merge(create_df(spark, [review(recommendationid=i) for i in range(80)]))
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.rglob("shard=[!1]/*.parquet")
    }
    for file in unaffected_files:
        file.write_text("made unreadable for the test")

    earlier = review(recommendationid=17, timestamp_created=0, review="earlier")
    tied = [
        review(recommendationid=18, review="a tie"),
        review(recommendationid=19, review="z"),
    ]
    table.merge(
        create_df(spark, [earlier, *tied, review(recommendationid=500, review="new")])
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    assert len(unaffected_files) == 4
    assert table.read().count() == 81
    changed_df = table.read().filter("review != 'great fun'")
    assert values(changed_df, "review") == ["a tie", "earlier", "new"]


def test_rule_change_clears_stale_labels(spark, workspace):
    merge_and_relabel(
        create_df(spark, history("Alpha", BOMBING_DAILY_COUNTS)), workspace
    )
    other_game_df = create_df(spark, [review(game="Beta")])
    changed_df = merge_and_relabel(other_game_df, workspace, BombingRule(volume_z=100))
    assert values(changed_df) == [("Alpha", BOMBING_DAY, 1, 0)]


def test_later_volume_spike_relabels_day_without_new_rows(spark, workspace):
    def merge_and_collect_changes(reviews):
        return values(merge_and_relabel(create_df(spark, reviews), workspace))

    spike_reviews = history("Alpha", [(200, 0)], first=40)
    assert merge_and_collect_changes(history("Alpha", BOMBING_DAILY_COUNTS)) == [
        ("Alpha", BOMBING_DAY, None, 1)
    ]
    assert merge_and_collect_changes(spike_reviews) == [("Alpha", BOMBING_DAY, 1, 0)]
    assert merge_and_collect_changes(spike_reviews) == []


def test_earlier_blank_duplicates_retract_bombing_day(spark, workspace):
    reviews = history("Alpha", BOMBING_DAILY_COUNTS)
    job = BombingDays(workspace)
    duplicates = [
        row | {"timestamp_created": START, "review": ""} for row in reviews[-30:]
    ]

    initial_df = backfill(job, [create_df(spark, make_feed_rows(reviews), REVIEW_FEED)])
    assert values(initial_df, "day", "n_reviews") == [(BOMBING_DAY, 30)]
    assert backfill(
        job, [create_df(spark, make_feed_rows(duplicates, 100), REVIEW_FEED)]
    ).isEmpty()


@pytest.mark.parametrize(
    ("job_type", "sql", "writes_before_stop"),
    [
        (DailyActivity, streams.STREAM_DAILY_ACTIVITY_SQL, 1),
        (CleanReviews, streams.STREAM_CLEAN_REVIEWS_SQL, 1),
        (BombingDays, streams.STREAM_BOMBING_DAYS_SQL, 1),
        (BombingDays, streams.STREAM_BOMBING_DAYS_SQL, 2),
        (EarlyWarning, streams.STREAM_EARLY_WARNING_SQL, 1),
        (EarlyWarning, streams.STREAM_EARLY_WARNING_SQL, 2),
    ],
    ids=[
        "activity",
        "reviews",
        "days_midway",
        "days_done",
        "alerts_midway",
        "alerts_done",
    ],
)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, awkward_tables, workspace, monkeypatch, job_type, sql, writes_before_stop
):
    def create_job():
        raw_df = read_table(spark, awkward_tables, "raw_reviews")
        return (
            EarlyWarning(workspace, raw_df)
            if job_type is EarlyWarning
            else job_type(workspace)
        )

    original_upsert = KeyedTable.upsert
    completed_writes = []

    def upsert_then_fail(table, *args):
        completed_writes.append(original_upsert(table, *args))
        if len(completed_writes) == writes_before_stop:
            raise RuntimeError("stopped by the test")

    batch_1, batch_2, batch_3 = split_by_arrival(
        read_table(spark, awkward_tables, "review_feed")
    )
    backfill(create_job(), [batch_1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        backfill(create_job(), [batch_2])

    expected = run_sql(awkward_tables, sql)
    assert expected.num_rows > 0
    assert_same_rows(backfill(create_job(), [batch_3]), expected)


def test_alert_accumulates_counts_across_batches_and_fires_once(spark, workspace):
    # The baseline is 2 reviews a day (standard deviation 1), so the sixth review is a spike.
    job = EarlyWarning(
        workspace, create_df(spark, history("Alpha", [(1, 0), (2, 0), (3, 0)]))
    )
    votes = [1, 1, 1, 0, 1, 1, 1, 0, 0, 0, 0, 0]
    feed = make_feed_rows(
        [review(voted_up=vote) for vote in votes] + history("Unknown", [(50, 50)])
    )
    batches = [
        create_df(spark, rows, REVIEW_FEED)
        for rows in (feed[:6], feed[9:5:-1], feed[10:])
    ]

    assert values(backfill(job, batches), "feed_id", "n_reviews", "n_negative") == [
        (7, 8, 2)
    ]


def test_alerts_reject_batching_that_could_break_arrival_order(spark, workspace):
    job = EarlyWarning(workspace, create_df(spark, history("Alpha", [(1, 0), (2, 0)])))
    feed = make_feed_rows([review() for _ in range(4)])
    with pytest.raises(ValueError, match="one batch"):
        job.watch(workspace.root, max_files_per_batch=1)
    with pytest.raises(
        StreamingQueryException, match="Alpha on 2023-04-20 are out of order"
    ):
        backfill(
            job,
            [create_df(spark, rows, REVIEW_FEED) for rows in (feed[::2], feed[1::2])],
        )


def test_backfill_lands_each_source_file_in_separate_partition(spark, tmp_path):
    download_df = create_df(
        spark, records(csv_text(review()) for _ in range(230)), CSV_RECORDS
    )
    job = ExtractReviews(
        Workspace(spark, str(tmp_path)), create_key_table(spark, ["Alpha"])
    )

    assert backfill_files(job, download_df).count() == 230
    assert len(list(tmp_path.glob("landing/*/unit=*/*.parquet"))) == 5
    assert len(list(tmp_path.glob("progress/*/commits/[0-9]"))) == 3


def test_game_counts_report_all_rows_read(spark, workspace):
    rows = [review(), review(), review(language="English"), review(game=None)]
    job = GameCounts(workspace)

    assert values(backfill(job, [create_df(spark, rows)] * 2)) == [("Alpha", 4)]
    assert job.rows_read() == 8


def test_landing_csv_files_are_extracted_once(spark, workspace, tmp_path):
    job = ExtractCsvFiles(workspace, create_key_table(spark, ["Alpha"]))

    def ingest_and_collect(filename, *lines):
        (tmp_path / filename).write_text("\n".join(lines))
        job.catch_up(job.watch(str(tmp_path)))
        return values(job.result(), "review")

    # The first test file is truncated inside a quoted field.
    truncated_lines = [
        csv_text(review(review="a\nb")),
        csv_text(review(game="Other")),
        '1,2,"Al',
    ]
    assert ingest_and_collect("day 1.csv", *truncated_lines) == ["a\nb"]
    assert ingest_and_collect("day 2.csv") == ["a\nb"]
    assert ingest_and_collect("day [3].csv", csv_text(review(review="c"))) == [
        "a\nb",
        "c",
    ]


def test_streaming_job_scores_each_file_once(spark, awkward_tables, workspace):
    landing_dir = workspace.path("landing")
    read_table(spark, awkward_tables, "review_feed").repartition(3).write.parquet(
        landing_dir
    )
    job = ScoreReviews(workspace, stored_model(spark, awkward_tables))
    stream = job.watch(landing_dir, max_files_per_batch=1)

    query = job.start(stream)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up(stream)
    assert_same_rows(
        job.result(), run_sql(awkward_tables, streams.STREAM_SCORE_REVIEWS_SQL)
    )
