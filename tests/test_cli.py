"""End-to-end CLI tests, from CSV import to review scoring."""

from __future__ import annotations

import re
from pathlib import Path

from reviewsurge.cli import main
from reviewsurge.queries import all_queries
from reviewsurge.schema import RAW_REVIEWS, REVIEW_FEED
from reviewsurge.streaming.merges import BombingDays
from tests.comparison import values
from tests.made_up import csv_text, make_feed_rows, create_df, history


def run(workspace, *args):
    workspace_args = [
        "--workspace",
        workspace.root,
        "--table-prefix",
        workspace.table_prefix,
    ]
    return main([*map(str, args), *workspace_args])


def test_end_to_end_from_csv_to_scored_reviews(spark, workspace, tmp_path, capsys):
    reviews = [
        row
        | {
            "review": (
                "the great story,\nfun" if row["voted_up"] else 'the "refund" scam'
            )
        }
        for row in history("Alpha", [(4, 0)] * 30 + [(20, 20)])
    ]
    # The last line is a synthetic malformed record.
    lines = [",".join(RAW_REVIEWS.names), *map(csv_text, reviews), "1,2,3"]
    (tmp_path / "download.csv").write_text("\n".join(lines))
    (tmp_path / "games.txt").write_text("Alpha\n")
    create_df(spark, make_feed_rows(reviews), REVIEW_FEED).write.parquet(
        str(tmp_path / "feed")
    )

    for command in [
        ["import-csv", tmp_path / "download.csv"],
        ["prepare", "--watchlist", tmp_path / "games.txt"],
        ["explore", "Alpha"],
        ["dashboard"],
        ["train"],
        ["cluster"],
        ["score", tmp_path / "feed"],
        ["merge", tmp_path / "feed"],
        ["stream", "scores", tmp_path / "feed"],
        ["try", "What a SCAM"],
        ["examples"],
        ["load-csv", tmp_path / "download.csv"],
    ]:
        assert run(workspace, *command) == 0

    assert values(workspace.load("quarantine"), "reason") == [
        "header",
        "too_few_fields",
    ]
    assert values(workspace.load("training/comparison"), "f1") == [1.0] * 3
    assert values(workspace.load("clustering/profiles"), "label_rate", "top_terms") == [
        (0.0, "fun, great, story"),
        (1.0, "refund, scam"),
    ]
    for output in ("scoring/scores", "streamed_scores"):
        predictions = values(spark.read.parquet(workspace.path(output)), "prediction")
        assert predictions == [0] * 120 + [1] * 20
    assert (
        values(workspace.load("examples"), "label", "prediction")
        == [(0, 0)] * 3 + [(1, 1)] * 3
    )
    assert workspace.load("loaded/rows").count() == len(reviews)
    assert values(workspace.load("tried/explanations"), "term") == ["scam"] * 2
    assert "|What a SCAM|bombing|       1|scam|" in capsys.readouterr().out


def test_merge_writes_all_label_changes_and_updates_downstream_inputs(
    spark, workspace, tmp_path, capsys
):
    games = [f"Game {i}" for i in range(60)]
    baseline_rows = [row for game in games for row in history(game, [(1, 0)] * 15)]
    bombing_rows = [row for game in games for row in history(game, [(9, 9)], first=15)]
    (tmp_path / "download.csv").write_text("\n".join(map(csv_text, baseline_rows)))
    (tmp_path / "games.txt").write_text("Game 1\n")
    workspace.store("feed", create_df(spark, bombing_rows))
    prepare_command = ["prepare", "--watchlist", tmp_path / "games.txt"]

    for command in [
        ["import-csv", tmp_path / "download.csv"],
        prepare_command,
        ["merge", workspace.path("feed")],
        ["dashboard"],
        ["look-up", "Game 1"],
        prepare_command,
    ]:
        assert run(workspace, *command) == 0

    changes_df = spark.read.parquet(
        re.search("All 60 rows are in (.*)", capsys.readouterr().out)[1]
    )
    assert values(changes_df, "game") == sorted(games)
    assert values(workspace.load("dashboard/games"), "n_reviews") == [24] * 60
    assert values(workspace.load("lookup"), "total_reviews") == [24] * 16
    assert workspace.load("training_set").filter("label = 1").count() == len(
        bombing_rows
    )


def test_import_warns_on_column_order_mismatch(workspace, tmp_path, caplog):
    (tmp_path / "swapped.csv").write_text("recommendationid,game,appid")
    assert run(workspace, "import-csv", tmp_path) == 0
    assert "swapped.csv has another header" in caplog.text


def test_stream_applies_bombing_rule_thresholds(spark, workspace):
    feed_df = create_df(
        spark, make_feed_rows(history("Alpha", [(1, 0), (1, 0), (4, 4)])), REVIEW_FEED
    )
    workspace.store("feed", feed_df)
    assert (
        run(
            workspace, "stream", "bombing-days", workspace.path("feed"), "--volume-z", 1
        )
        == 0
    )
    assert values(BombingDays(workspace).result(), "n_reviews") == [4]


def test_missing_input_exits_with_error_message(workspace, caplog):
    assert run(workspace, "train") == 1
    assert "training_set is missing" in caplog.text


def test_builtin_query_writes_output(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "top")
    assert main(["query", "top_games", sample_tables, "--output", output_path]) == 0
    assert values(spark.read.parquet(output_path), "position") == list(range(1, 21))


def test_all_builtin_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
