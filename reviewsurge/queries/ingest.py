"""Queries that validate, parse and filter the raw CSV dump.

Records are validated independently, so a malformed one never affects the others. A record is well
formed if it is valid CSV with 24 fields and its numeric values fit their types. Duplicates are kept
until the cleaning stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsurge.functions.columns import inline_rows
from reviewsurge.operators import profiling
from reviewsurge.plans import stages
from reviewsurge.plans.preparation import PreparationPipeline
from reviewsurge.queries import shared_sql as sql
from reviewsurge.schema import RAW_REVIEWS
from reviewsurge.sources import csv_headers, csv_records
from reviewsurge.sources.scratch import checkpoint
from reviewsurge.sources.tables import read_table, collect_distinct_values
from reviewsurge.sources.workspace import Workspace

# Row count metrics in pipeline order, from the raw dump to the training set.
FUNNEL_STEPS = (
    "parsed",
    "games",
    "targets",
    "extracted",
    "clean",
    "game_days",
    "bombing_days",
    "labeled",
    "label_1",
    "training",
)


def _read_dump_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "review_dump", spread=True)


def parse_review_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the dump's well-formed records into typed reviews, keeping their record numbers."""
    return csv_records.parse_records(
        _read_dump_records(spark, sf_dir), keep=["record_no"]
    )


PARSE_REVIEW_DUMP_SQL = f"WITH {sql.PARSED} SELECT * FROM parsed"


def preview_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five well-formed records for manual inspection."""
    return csv_records.preview(read_table(spark, sf_dir, "review_dump"))


PREVIEW_DUMP_SQL = f"{PARSE_REVIEW_DUMP_SQL} ORDER BY record_no LIMIT 5"


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the records skipped during parsing, each with its rejection reason."""
    return stages.store_rejected_records(
        _read_dump_records(spark, sf_dir), Workspace.scratch(spark, "rejects")
    )


REJECTED_RECORDS_SQL = f"""
    WITH {sql.PARSED}
    SELECT record_no, file_name, csv_text, reason,
           CASE WHEN reason = 'bad_number' THEN misfit END AS bad_column
    FROM checked WHERE reason IS NOT NULL
"""


def infer_dump_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's type from its values, with two columns always typed as strings.

    All values are scanned, so this detects drift from the declared schema in a new dump.
    """
    return csv_records.infer_column_types(_read_dump_records(spark, sf_dir))


INFER_DUMP_SCHEMA_SQL = f"""
    WITH {sql.PARSED},
    cells AS (
        SELECT unnest(range(1, 25)) AS position, unnest(fields) AS value FROM split
        WHERE len(fields) = 24 AND NOT starts_with(csv_text, 'recommendationid,')
    ),
    names AS (SELECT unnest(range(1, 25)) AS position, unnest({RAW_REVIEWS.names}) AS column_name)
    SELECT position::INTEGER AS position, column_name, count(value) AS n_values,
           count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '{sql.INTEGER}'))
               AS n_integers,
           count(*) FILTER (regexp_full_match(value, '{sql.NUMBER}')) AS n_numbers,
           CASE WHEN n_values = 0 OR column_name IN ('review', 'steam_china_location') THEN 'string'
                WHEN n_integers = n_values THEN 'bigint'
                WHEN n_numbers = n_values THEN 'double' ELSE 'string' END AS inferred_type
    FROM names LEFT JOIN cells USING (position) GROUP BY position, column_name
"""


def load_dump_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dump using its header names and inferred types, and profile each column.

    No schema is declared, so this also handles dumps with reordered or new columns.
    """
    output_path = Workspace.scratch(spark, "by-header").path("rows")
    return csv_headers.load_by_header(_read_dump_records(spark, sf_dir), output_path)


LOAD_DUMP_BY_HEADER_SQL = f"""
    WITH {sql.PARSED},
    firsts AS (
        SELECT file_name, record_no AS header_no, fields AS names,
               count(*) OVER (PARTITION BY file_name) - 1 AS n_records
        FROM split QUALIFY record_no = min(record_no) OVER (PARTITION BY file_name)
    ),
    headers AS (SELECT * FROM firsts WHERE list_unique(names) = len(names)),
    cells AS (
        SELECT *, regexp_full_match(value, '{sql.NUMBER}') AS is_number,
               regexp_full_match(value, '{sql.INTEGER}') AND try_cast(value AS BIGINT) IS NOT NULL
                   AS is_integer
        FROM (
            SELECT file_name, record_no, unnest(names) AS column_name, unnest(fields) AS value
            FROM split JOIN headers USING (file_name)
            WHERE record_no > header_no AND len(fields) = len(names)
        )
    ),
    types AS (
        SELECT column_name,
               CASE WHEN 100 * count(*) FILTER (is_integer) >= 99 * count(*) THEN 'bigint'
                    WHEN 100 * count(*) FILTER (is_number) >= 99 * count(*) THEN 'double'
               END AS kind
        FROM cells WHERE value IS NOT NULL GROUP BY column_name
    ),
    misfits AS (
        SELECT record_no FROM cells JOIN types USING (column_name)
        WHERE value IS NOT NULL
          AND (kind = 'bigint' AND NOT is_integer OR kind = 'double' AND NOT is_number)
    ),
    declared AS (
        SELECT file_name, n_records, unnest(names) AS column_name,
               generate_subscripts(names, 1)::INTEGER AS position
        FROM headers
    )
    SELECT file_name, column_name, position, coalesce(kind, 'string') AS inferred_type,
           count(record_no) AS n_loaded, n_records - count(record_no) AS n_skipped,
           count(value) AS n_values,
           max(try_cast(value AS BIGINT)) FILTER (kind = 'bigint') AS max_integer,
           max(try_cast(value AS DOUBLE)) FILTER (kind = 'double') AS max_number,
           (sum(length(value)) FILTER (kind IS NULL))::BIGINT AS text_chars
    FROM declared LEFT JOIN types USING (column_name)
    LEFT JOIN (FROM cells ANTI JOIN misfits USING (record_no)) USING (file_name, column_name)
    GROUP BY file_name, column_name, position, kind, n_records
"""


def ingest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dump's record, language and game counts, warning if it looks truncated."""
    counts = profiling.count_download_records(
        csv_records.try_parse_records(_read_dump_records(spark, sf_dir))
    )
    audit = checkpoint(profiling.audit_download(counts))
    stages.check_download(audit)
    return audit


INGEST_AUDIT_SQL = f"""
    WITH {sql.PARSED}, {sql.extract("parsed")},
    records AS (SELECT count(*) AS n_records, count(*) - count(reason) AS n_good FROM checked)
    SELECT n_records, n_good, n_records - n_good AS n_skipped, n_good < 50000000 AS too_few_rows,
           (SELECT count(*) FROM parsed WHERE language = 'english') AS n_english,
           (SELECT count(*) FROM counts) AS n_game_groups,
           (SELECT count(*) FROM counts WHERE game IS NULL)::INTEGER AS n_null_name_groups
    FROM records
"""


def count_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the dump's games by English review count, write the ranking as CSV and read it back.

    The ranking determines which games are extracted. Keyword matches are written alongside it.
    """
    keywords = collect_distinct_values(
        read_table(spark, sf_dir, "game_keywords"), "keyword"
    )
    workspace = Workspace.scratch(spark, "game-counts")
    return stages.store_game_counts(
        _read_dump_records(spark, sf_dir), workspace, keywords
    ).rows


COUNT_GAMES_SQL = f"""
    WITH {sql.PARSED}, {sql.extract("parsed")}
    SELECT *, row_number() OVER (ORDER BY review_count DESC, game) AS position FROM counts
"""


def extract_target_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the English reviews of the watchlist and popular games, and read them back."""
    records = _read_dump_records(spark, sf_dir)
    watchlist = read_table(spark, sf_dir, "watchlist")
    workspace = Workspace.scratch(spark, "extract")
    stages.store_game_counts(records, workspace)
    return stages.store_extract(records, watchlist, workspace).rows


EXTRACT_TARGET_REVIEWS_SQL = (
    f'WITH {sql.PARSED}, {sql.extract("parsed")} SELECT * FROM "extract"'
)


def run_preparation_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages from the raw dump to the training set and return the row count at each step.

    Each stage reads the previous stage's output, so the counts show where rows were dropped.
    """
    records = _read_dump_records(spark, sf_dir)
    watchlist = read_table(spark, sf_dir, "watchlist")
    runs = PreparationPipeline(
        Workspace.scratch(spark, "preparation"), records, watchlist
    ).run()
    metrics = {
        name: count for run in runs.values() for name, count in run.figures.items()
    }
    funnel = inline_rows(
        {"stage": name, "n_rows": metrics[name]} for name in FUNNEL_STEPS
    )
    return (
        spark.range(1, numPartitions=1)
        .select(funnel)
        .selectExpr("stage", "bigint(n_rows)")
    )


RUN_PREPARATION_STAGES_SQL = f"""
    WITH {sql.PARSED}, {sql.extract("parsed")}, {sql.clean('"extract"')}, {sql.days("clean")},
    labels AS (
        SELECT count(*) AS n_all, count(*) FILTER (label = 1) AS n_1
        FROM dated JOIN days USING (game, day)
    )
    SELECT 'parsed' AS stage, count(*) AS n_rows FROM parsed
    UNION ALL SELECT 'games', count(*) FROM counts
    UNION ALL SELECT 'targets', count(*) FROM targets
    UNION ALL SELECT 'extracted', count(*) FROM "extract"
    UNION ALL SELECT 'clean', count(*) FROM clean
    UNION ALL SELECT 'game_days', count(*) FROM days
    UNION ALL SELECT 'bombing_days', count(*) FROM days WHERE label = 1
    UNION ALL SELECT 'labeled', n_all FROM labels
    UNION ALL SELECT 'label_1', n_1 FROM labels
    UNION ALL SELECT 'training', n_1 + least(5 * n_1, n_all - n_1) FROM labels
"""
