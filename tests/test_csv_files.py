"""Tests for splitting CSV files into records and loading them by header.

All corrupted records here are synthetic.
"""

from __future__ import annotations

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewsurge.queries import ingest
from reviewsurge.sources.csv_download import read_records
from reviewsurge.sources.csv_headers import read_csv_inferred
from reviewsurge.sources.csv_records import parse_records
from reviewsurge.sources.files import MissingInputError
from tests import made_up
from tests.comparison import assert_same_rows, run_sql, values
from tests.made_up import csv_text, review
from tests.test_csv import HEADER, make_adversarial_reviews

# (bytes per input split, lines per Arrow batch)
READ_SIZES = [(150, 1), (400, 3), (1_000, 17), (1 << 20, 10_000)]


@pytest.fixture(params=READ_SIZES, ids=str)
def any_read_size(request, settings):
    split_bytes, batch_lines = request.param
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    settings({"spark.sql.files.maxPartitionNum": 8})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines})


def texts_in_order(records_df):
    return [
        text for _, _, text in values(records_df, "file_name", "record_no", "csv_text")
    ]


def split_records_sequentially(content):
    """Split content into CSV records, falling back to a single line where no record matches."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n][^,\n]*+|)'
    matches = re.findall(
        rf"({field_pattern}(?:,{field_pattern})*\r?|.*)(?:\n|\Z)", content
    )
    return [
        record for record in (text.removesuffix("\r") for text in matches) if record
    ]


def test_splitting_valid_files_matches_csv_module(spark, tmp_path, any_read_size):
    nested_csv_review = review(
        review=f"see\n{csv_text(review(author_steamid=10**16))}\nand more"
    )
    multi_split_review = review(author_steamid=7, review="line\n" * 100 + "w" * 1_000)
    texts = [
        HEADER,
        *map(
            csv_text,
            [*make_adversarial_reviews(40), nested_csv_review, multi_split_review],
        ),
    ]
    contents = [line_end.join([*texts, ""]) for line_end in ("\n", "\r\n")]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())

    actual = texts_in_order(read_records(spark, str(tmp_path)))
    assert actual == texts * 2
    assert list(csv.reader(actual)) == list(
        csv.reader(io.StringIO("".join(contents), newline=""))
    )


def test_splitting_random_input_matches_sequential_read(spark, tmp_path, any_read_size):
    rng = random.Random(11)
    contents = [
        "".join(rng.choices('"a,\n\r', [quote_weight, 6, 6, 6, 1], k=500))
        for quote_weight in (0.1, 0.5, 2, 8)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    expected = [
        record for content in contents for record in split_records_sequentially(content)
    ]
    assert texts_in_order(read_records(spark, str(tmp_path))) == expected


def test_malformed_record_does_not_affect_adjacent_records_or_next_file(
    spark, tmp_path
):
    plain = review(author_steamid=None)
    quoted = review(author_steamid=None, review="two\nlines")
    records_a = []
    for bad_field in ('stray " quote', '"never closed', '"closed" early'):
        records_a += [
            csv_text(plain, review=bad_field),
            csv_text(plain),
            csv_text(quoted),
        ]
    records_a += ["junk", csv_text(quoted).partition("\n")[0]]
    records_b = [HEADER, csv_text(quoted)]
    (tmp_path / "a.csv").write_text("\n".join(records_a))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n\n".join(records_b).encode()))
    (tmp_path / "c.csv").touch()

    records_df = read_records(spark, str(tmp_path))
    assert texts_in_order(records_df) == records_a + records_b
    assert parse_records(records_df).count() == 7


@pytest.mark.usefixtures("many_partitions")
def test_file_with_unclosed_quote_is_split_across_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 2_000})
    (tmp_path / "other.csv").write_text('"' + "a;b\n" * 4_000)
    partition_sizes_df = (
        read_records(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
    )
    assert sum(values(partition_sizes_df, "count")) == 4_000
    assert max(values(partition_sizes_df, "count")) < 1_000


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_records(spark, str(tmp_path / "absent.csv"))


def test_files_are_loaded_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,score,game,review\n12345678901,0.5,0712,"a\n""b"""\n1,2\n'
    )
    (tmp_path / "b.csv").write_text("game,id\n9,5\n")
    df = read_csv_inferred(spark, str(tmp_path), pinned_to_text=["game"])

    assert df.schema == StructType.fromDDL(
        "game string, id bigint, score double, review string"
    )
    assert values(df) == [("0712", 12345678901, 0.5, 'a\n"b"'), ("9", 5, None, None)]


def test_loading_edge_case_headers_and_type_mismatches_matches_reference_sql(
    spark, tmp_path
):
    lines_by_file = {
        "one misfit in a hundred": [
            "n,x",
            *(f"{n},{n}.5" for n in range(99)),
            "many,1",
        ],
        "two misfits": [
            'm,"a.`b`",N,file_name',
            *(f'{n},"",é,f' for n in range(98)),
            "?,,,",
        ]
        * 2,
        "only a header": ["unused,x"],
        "repeated name": ["n,n", "a,b"],
        "empty name": ["n,", "a,b"],
        "invalid header": ['n,"x', "a,b"],
    }
    lines = [(name, text) for name, texts in lines_by_file.items() for text in texts]
    records = [
        dict(record_no=n, file_name=name, csv_text=t)
        for n, (name, t) in enumerate(lines)
    ]
    data_dir = made_up.write_tables(tmp_path, {"review_dump": records})

    result_df = ingest.load_dump_by_header(spark, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, ingest.LOAD_DUMP_BY_HEADER_SQL))
    assert values(
        result_df.filter("column_name = 'n'"), "inferred_type", "n_skipped"
    ) == [("bigint", 1)]
