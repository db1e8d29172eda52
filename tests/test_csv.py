"""Tests for CSV record validation and CSV export.

All corrupted records here are synthetic.
"""

from __future__ import annotations

import random

from reviewsurge.queries import ingest
from reviewsurge.schema import CSV_RECORDS, RAW_REVIEWS
from reviewsurge.sources import csv_records
from reviewsurge.sources.csv_files import read_csv, write_csv
from tests import made_up
from tests.comparison import assert_same_rows, run_sql, values
from tests.made_up import csv_text, review

HEADER = ",".join(RAW_REVIEWS.names)
AUTHOR = 10**16 + 1
ADVERSARIAL_CHARACTERS = '""",,\n\n\r\\\\ \taé#\0\x1a\x85\u2028\ufeff\uffff'


def create_records_df(spark, texts):
    return made_up.create_df(spark, made_up.records(texts), CSV_RECORDS)


def make_adversarial_reviews(count):
    rng = random.Random(5)

    def random_text():
        return "".join(rng.choices(ADVERSARIAL_CHARACTERS, k=rng.randint(1, 40)))

    return [
        review(
            game=random_text(),
            review=random_text(),
            author_steamid=rng.choice([AUTHOR, AUTHOR, None]),
        )
        for _ in range(count)
    ]


def test_rejected_records_report_first_matching_reason(spark):
    row = review()
    expected = {
        HEADER: ("header", None),
        csv_text(row, review='stray " quote', votes_up="many"): ("quoting", None),
        csv_text(row, review="bare\nbreak"): ("quoting", None),
        "many,2,3": ("too_few_fields", None),
        csv_text(row) + ",": ("too_many_fields", None),
        csv_text(row, appid="1.5", votes_up="many"): ("bad_number", "appid"),
        csv_text(row, voted_up=str(2**31)): ("bad_number", "voted_up"),
        csv_text(row, votes_up=str(-(2**63) - 1)): ("bad_number", "votes_up"),
    }
    records_df = create_records_df(
        spark, [*expected, csv_text(row, votes_up=f'"00{2**63 - 1}"')]
    )
    rejects = values(
        csv_records.diagnose_rejects(records_df), "csv_text", "reason", "bad_column"
    )

    assert {text: (reason, column) for text, reason, column in rejects} == expected
    assert values(csv_records.parse_records(records_df), "votes_up") == [2**63 - 1]


def test_integers_are_accepted_only_within_type_bounds(spark):
    offsets = [0, *(sign * 10**power for sign in (1, -1) for power in range(20))]
    longs = [limit + offset for limit in (2**63 - 1, -(2**63)) for offset in offsets]
    ints = [limit + offset for limit in (2**31 - 1, -(2**31)) for offset in offsets]
    reviews = [review(appid=n, voted_up=None) for n in longs]
    reviews += [review(appid=None, voted_up=n) for n in ints]
    parsed_df = csv_records.parse_records(
        create_records_df(spark, map(csv_text, reviews))
    )

    for column, numbers, bound in [("appid", longs, 2**63), ("voted_up", ints, 2**31)]:
        accepted = values(parsed_df.dropna(subset=column), column)
        assert accepted == sorted(n for n in numbers if -bound <= n < bound)


def test_ingest_of_randomly_corrupted_records_matches_reference_sql(spark, tmp_path):
    rng = random.Random(7)

    def corrupt(text):
        index = rng.randrange(len(text))
        return text[:index] + rng.choice(['"', *",\n\r-.e+ 9", ""]) + text[index + 1 :]

    texts = [corrupt(csv_text(row)) for row in make_adversarial_reviews(3_000)]
    data_dir = made_up.write_tables(tmp_path, {"review_dump": made_up.records(texts)})
    for query, sql in [
        (ingest.parse_review_dump, ingest.PARSE_REVIEW_DUMP_SQL),
        (ingest.rejected_records, ingest.REJECTED_RECORDS_SQL),
        (ingest.infer_dump_schema, ingest.INFER_DUMP_SCHEMA_SQL),
    ]:
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


def test_adversarial_text_is_parsed_unchanged(spark):
    reviews = [*make_adversarial_reviews(300), review(review='"",' * 300_000)]
    parsed_df = csv_records.parse_records(
        create_records_df(spark, map(csv_text, reviews))
    )
    assert_same_rows(parsed_df, made_up.create_df(spark, reviews))


def test_column_pruning_does_not_change_valid_record_count(spark):
    parsed_df = csv_records.parse_records(
        create_records_df(spark, made_up.make_corrupted_records())
    )
    assert (
        parsed_df.count()
        == len(parsed_df.select("game").collect())
        == len(parsed_df.collect())
        == 7
    )


def test_preview_skips_long_run_of_malformed_records(spark):
    valid_record = csv_text(review())
    records_df = create_records_df(
        spark, [valid_record, *["junk"] * 2_000, valid_record, valid_record]
    )
    assert values(csv_records.preview(records_df, 2), "record_no") == [0, 2_001]


def test_export_overwrites_previous_output_and_round_trips(spark, workspace):
    reviews_df = made_up.create_df(spark, make_adversarial_reviews(300))
    output_path = workspace.path("export")
    write_csv(made_up.create_df(spark, [review()]), output_path)
    write_csv(reviews_df, output_path)
    assert_same_rows(read_csv(spark, output_path, RAW_REVIEWS), reviews_df)
