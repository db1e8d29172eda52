"""Detect game review bombing and train models to identify it from text alone."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reviewsurge import schema
from reviewsurge.models.classifiers import DECISION_THRESHOLD
from reviewsurge.models.latent import CLASSIFIER_COMPONENTS, CLUSTER_COMPONENTS
from reviewsurge.models.vocabulary import VOCABULARY_SIZE
from reviewsurge.operators.detection import DEFAULT_RULE, BombingRule
from reviewsurge.operators.sampling import NORMAL_PER_BOMBING
from reviewsurge.operators.selection import POPULAR_GAMES
from reviewsurge.plans import (
    clustering,
    exploration,
    scoring,
    stages,
    training,
    upkeep,
    validation,
)
from reviewsurge.plans.preparation import STAGE_NAMES, PreparationPipeline
from reviewsurge.queries import all_queries
from reviewsurge.sources.csv_download import read_records
from reviewsurge.sources.csv_headers import load_by_header
from reviewsurge.sources.files import MissingInputError
from reviewsurge.sources.tables import (
    create_key_table,
    read_list,
    read_parquet,
    collect_distinct_values,
)
from reviewsurge.sources.workspace import Workspace
from reviewsurge.streaming import alerts, appends, counts, merges
from reviewsurge.streaming.base import StreamJob

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

# Factories that build each streaming job from the outputs of earlier commands.
_STREAM_JOBS: dict[str, Callable[[Workspace, BombingRule], StreamJob]] = {
    "extract": lambda ws, _: appends.ExtractCsvFiles(ws, ws.load(stages.TARGET_GAMES)),
    "game-counts": lambda ws, _: counts.GameCounts(ws),
    "daily-activity": lambda ws, _: counts.DailyActivity(ws),
    "clean-reviews": lambda ws, _: merges.CleanReviews(ws),
    "bombing-days": merges.BombingDays,
    "alerts": lambda ws, rule: alerts.EarlyWarning(ws, stages.stored_reviews(ws), rule),
    "scores": lambda ws, _: appends.ScoreReviews(ws, training.load_model(ws)),
}

# Row limit for console previews. Results are always written in full.
PREVIEW_ROWS = 50


def _get_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(spark, args.workspace, args.table_prefix)


def _rule(args: Namespace) -> BombingRule:
    return BombingRule(args.volume_z, args.neg_rate_gap)


def _load_stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    if args.stop_words is None:
        return StopWordsRemover.loadDefaultStopWords(schema.ENGLISH)
    return collect_distinct_values(read_list(spark, args.stop_words, "word"), "word")


def _show_preview(df: DataFrame) -> None:
    """Preview a saved result and print its row count and output directory."""
    df.show(PREVIEW_ROWS, truncate=80)
    print(
        f"All {df.count()} rows are in {unquote(df.inputFiles()[0]).rpartition('/')[0]}"
    )


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Parse downloaded CSV files into records and quarantine the malformed ones."""
    stages.store_records(args.source, _get_workspace(spark, args))


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert arbitrary CSV files to Parquet using their headers and inferred types."""
    workspace = _get_workspace(spark, args)
    records = read_records(spark, args.source)
    columns = load_by_header(records, workspace.path("loaded/rows"), args.as_text)
    _show_preview(workspace.store("loaded/columns", columns))


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build a balanced training set from the imported records, reusing completed stages."""
    workspace = _get_workspace(spark, args)
    PreparationPipeline(
        workspace,
        workspace.load(stages.RECORDS),
        read_list(spark, args.watchlist, "game"),
        keywords=args.keywords,
        language=args.language,
        top_n=args.top_n,
        rule=_rule(args),
        ratio=args.ratio,
    ).run(args.start_at, args.stop_after)


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile the clean reviews and track selected games over time."""
    workspace = _get_workspace(spark, args)
    reviews = upkeep.read_clean_reviews(workspace)
    _show_preview(
        exploration.explore(reviews, create_key_table(spark, args.games), workspace)[
            "focus_spikes"
        ]
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write per-game totals, daily timelines, and the reviews used for single-game lookups."""
    workspace = _get_workspace(spark, args)
    reviews = upkeep.read_clean_reviews(workspace)
    exploration.build_dashboard(reviews, workspace)
    exploration.store_for_game_lookups(reviews, workspace)


def _look_up_game(spark: SparkSession, args: Namespace) -> None:
    """Show one game's timeline and totals as of the last dashboard run, reading only its data."""
    workspace = _get_workspace(spark, args)
    timeline = exploration.look_up_games([args.game], workspace)
    _show_preview(workspace.store("lookup", timeline.orderBy("day").coalesce(1)))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate three classifiers on the training set, and save the text model."""
    workspace = _get_workspace(spark, args)
    train_df = workspace.load(stages.TRAINING_SET)
    stop_words = _load_stop_words(spark, args)
    training.train_classifiers(
        train_df, stop_words, workspace, args.terms, args.components
    )


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the training set by text and profile the clusters."""
    workspace = _get_workspace(spark, args)
    train_df = workspace.load(stages.TRAINING_SET)
    stop_words = _load_stop_words(spark, args)
    reports = clustering.cluster_reviews(
        train_df, stop_words, workspace, args.terms, args.components
    )
    _show_preview(reports["profiles"])


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of reviews with the saved model and write scores and explanations."""
    workspace = _get_workspace(spark, args)
    reviews = read_parquet(spark, args.reviews)
    results = scoring.score_and_explain(reviews, workspace, args.key, args.threshold)
    workspace.store_reports("scoring", results)


def _score_texts(spark: SparkSession, args: Namespace) -> None:
    """Score texts passed on the command line with the saved model."""
    texts = create_key_table(spark, args.texts, "review")
    workspace = _get_workspace(spark, args)
    results = scoring.score_and_explain(texts, workspace, "review")
    for report in workspace.store_reports("tried", results).values():
        _show_preview(report)


def _score_examples(spark: SparkSession, args: Namespace) -> None:
    """Score three random training reviews per label with the saved model."""
    workspace = _get_workspace(spark, args)
    train_df = workspace.load(stages.TRAINING_SET)
    model = training.load_model(workspace)
    _show_preview(workspace.store("examples", scoring.score_examples(train_df, model)))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the text model on held-out games."""
    workspace = _get_workspace(spark, args)
    train_df = workspace.load(stages.TRAINING_SET)
    validation.validate_on_unseen_games(
        train_df, _load_stop_words(spark, args), workspace
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge raw reviews into the clean table and write the days whose label changed."""
    raw_reviews = read_parquet(spark, args.reviews, schema.RAW_REVIEWS)
    _show_preview(
        upkeep.merge_and_relabel(raw_reviews, _get_workspace(spark, args), _rule(args))
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output from files in a landing directory."""
    job = _STREAM_JOBS[args.job](_get_workspace(spark, args), _rule(args))
    stream = job.watch(args.landing, args.max_files)
    if args.every is None:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    output_path = args.output or args.name
    all_queries()[args.name](spark, args.tables).write.parquet(output_path)
    _show_preview(read_parquet(spark, output_path))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("reviewsurge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    workspace_parser = argparse.ArgumentParser(add_help=False)
    workspace_parser.add_argument(
        "--workspace", required=True, help="folder for all outputs"
    )
    workspace_parser.add_argument(
        "--table-prefix", default="", help="put before catalog names"
    )
    rule_parser = argparse.ArgumentParser(add_help=False)
    rule_parser.add_argument("--volume-z", type=float, default=DEFAULT_RULE.volume_z)
    rule_parser.add_argument(
        "--neg-rate-gap", type=float, default=DEFAULT_RULE.neg_rate_gap
    )

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("import-csv", _import_csv, workspace_parser)
    add_arg("source", help="a CSV file, or a folder of them")

    add_arg = add_command("load-csv", _load_csv, workspace_parser)
    add_arg("source", help="a CSV file, or a folder of them")
    add_arg(
        "--as-text",
        nargs="+",
        default=(),
        help="columns to keep as text whatever they hold",
    )

    add_arg = add_command("prepare", _prepare, workspace_parser, rule_parser)
    add_arg("--watchlist", required=True, help="text file with one game per line")
    add_arg(
        "--keywords",
        nargs="+",
        default=(),
        help="report the game names that hold these",
    )
    add_arg("--language", default=schema.ENGLISH)
    add_arg(
        "--top-n", type=int, default=POPULAR_GAMES, help="most reviewed games to add"
    )
    add_arg(
        "--ratio",
        type=int,
        default=NORMAL_PER_BOMBING,
        help="normal per bombing review",
    )
    add_arg("--start-at", choices=STAGE_NAMES, help="rebuild from this stage on")
    add_arg("--stop-after", choices=STAGE_NAMES, default=STAGE_NAMES[-1])

    add_command("explore", _explore, workspace_parser)(
        "games", nargs="+", help="the games to follow"
    )
    add_command("dashboard", _dashboard, workspace_parser)
    add_command("look-up", _look_up_game, workspace_parser)(
        "game", help="its exact name"
    )

    for name, handler, default_components in [
        ("train", _train, CLASSIFIER_COMPONENTS),
        ("cluster", _cluster, CLUSTER_COMPONENTS),
    ]:
        add_arg = add_command(name, handler, workspace_parser)
        add_arg(
            "--terms", type=int, default=VOCABULARY_SIZE, help="size of the vocabulary"
        )
        add_arg(
            "--components",
            type=int,
            default=default_components,
            help="latent dimensions",
        )
        add_arg(
            "--stop-words", help="text file with one per line; default: Spark's list"
        )

    add_arg = add_command("score", _score, workspace_parser)
    add_arg("reviews", help="Parquet with a key and a review column")
    add_arg("--key", default=schema.REVIEW_ID)
    add_arg("--threshold", type=float, default=DECISION_THRESHOLD)

    add_command("validate", _validate, workspace_parser)(
        "--stop-words", help="as for train"
    )
    add_command("examples", _score_examples, workspace_parser)
    add_command("try", _score_texts, workspace_parser)("texts", nargs="+")
    add_command("merge", _merge, workspace_parser, rule_parser)(
        "reviews", help="Parquet with the raw review columns"
    )

    add_arg = add_command("stream", _run_stream, workspace_parser, rule_parser)
    add_arg("job", choices=_STREAM_JOBS)
    add_arg("landing", help="the folder to watch: CSV files for extract, else Parquet")
    add_arg(
        "--every", help="keep running, such as '5 minutes'; default: catch up and stop"
    )
    add_arg("--max-files", type=int, help="most files per batch")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("tables", help="the folder with the input tables")
    add_arg("--output", help="a new folder for the result; default: the query's name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName(__package__).getOrCreate(), args)
    except MissingInputError as error:
        log.error("%s", error)
        return 1
    return 0
