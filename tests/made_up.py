"""Test data generators. All names, texts and corrupted records here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewsurge.schema import RAW_REVIEWS, TABLES

DAY = 86_400
FIRST_DAY = date(2023, 4, 20)
START = int(datetime(2023, 4, 20, tzinfo=UTC).timestamp())

EDGE_CASE_NAMES = [
    "0712",
    "712",
    "",
    " ",
    "~tilde",
    "__HIVE_DEFAULT_PARTITION__",
    "null",
    "A: b/c=d #1 [x] {y} *?",
    '100% "Sure", isn\'t it',
    "a%2Fb+c",
    "back\\slash",
    "Élan",
    "élan",
    "élan ",
    "Игра 🎮",
    "～wide",
    "two\nlines",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\u00a0\u3000",
    "\n",
    "\t \u00a0",
    "\r",
    "null",
    "x ! ?",
    " padded\u2003",
    'She said "no", twice\\',
    '\\"escaped\\"',
    '""',
    "first line\r\nsecond line\nthird\r",
    "#comment \ufeff",
    "Don't CAFÉ cafe\u0301 a_b x 42 ²½ 日本語 🎮🎮 𐐀𐐁",
    "refund " * 400 + "w" * 3_000,
]

POSITIVE_WORDS = (
    "great fun story music the and game play friends world map craft".split()
)
NEGATIVE_WORDS = (
    "refund greedy broken patch the and game play devs price boycott scam".split()
)

_ids = count(1_000)


def review(**values: object) -> dict[str, object]:
    """Build a raw review with a unique id and default fields, overridden by ``values``."""
    defaults = {
        "recommendationid": next(_ids),
        "game": "Alpha",
        "language": "english",
        "review": "great fun",
        "timestamp_created": START,
        "timestamp_updated": START,
        "voted_up": 1,
        "weighted_vote_score": 0.0,
        "steam_china_location": None,
    }
    return dict.fromkeys(RAW_REVIEWS.names, 0) | defaults | values


def history(
    game: str, daily_counts: Iterable[tuple[int, int]], first: int = 0
) -> list[dict[str, object]]:
    """Build reviews of one game on consecutive days from (total, negative) counts."""
    return [
        review(
            game=game,
            timestamp_created=START + day * DAY + i,
            voted_up=int(i >= n_negative),
        )
        for day, (n_reviews, n_negative) in enumerate(daily_counts, first)
        for i in range(n_reviews)
    ]


def make_feed_rows(
    reviews: Iterable[dict[str, object]], first_id: int = 0
) -> list[dict[str, object]]:
    """Convert reviews to feed rows in input order, two per ``received_at`` timestamp."""
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    return [
        {
            "feed_id": feed_id,
            "received_at": start_time + timedelta(minutes=feed_id // 2),
            **row,
        }
        for feed_id, row in enumerate(reviews, first_id)
    ]


def labeled(
    texts: Sequence[str | None], labels: Sequence[int] | None = None
) -> list[dict]:
    """Build labeled reviews for one game and day, with ids from 0. Labels default to 0."""
    return [
        dict(
            recommendationid=review_id,
            review=text,
            label=label,
            game="Alpha",
            day=FIRST_DAY,
        )
        for review_id, (text, label) in enumerate(
            zip(texts, labels or [0] * len(texts))
        )
    ]


def csv_text(row: Mapping[str, object], **raw_fields: str) -> str:
    """Serialize a review as a CSV record. ``raw_fields`` are inserted verbatim, without quoting."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = any(character in text for character in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(
        raw_fields.get(name, format_field(row[name])) for name in RAW_REVIEWS.names
    )


def records(texts: Iterable[str]) -> list[dict[str, object]]:
    """Convert CSV records to review dump rows, with 50 records per file."""
    return [
        {
            "record_no": record_no,
            "file_name": f"part{record_no // 50}.csv",
            "csv_text": text,
        }
        for record_no, text in enumerate(texts)
    ]


def create_df(
    spark: SparkSession, rows: list[dict[str, object]], schema: StructType = RAW_REVIEWS
) -> DataFrame:
    """Create a DataFrame from the rows with the given schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, list[dict[str, object]]]
) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_text(rng: random.Random, is_negative: bool) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    words = NEGATIVE_WORDS if is_negative != (rng.random() < 0.2) else POSITIVE_WORDS
    return " ".join(rng.choices(words + POSITIVE_WORDS[:3], k=rng.randint(1, 30)))


def _make_edge_case_reviews(rng: random.Random) -> list[dict[str, object]]:
    rows = history(
        "Brakkenfold: Iron Tide", [(3, 1)] * 20 + [(45, 40)] * 2 + [(3, 0)] * 20
    )
    rows += history("0712", [(2, 0)] * rng.randint(18, 22) + [(30, 28)])
    rows += history("Élan", [(30, 2)] + [(2, 1)] * 20)
    for name in [*EDGE_CASE_NAMES, None]:
        rows += history(name, [(1, 0), (2, 1)])
    rare_values = {
        "recommendationid": [None, 7, -1],
        "language": [None, "English", "german", ""],
        "timestamp_created": [None],
        "timestamp_updated": [None, 0],
        "voted_up": [None, 2, -1],
        "votes_funny": [None, 2**32 - 1],
        "author_playtime_at_review": [None, 0],
        "weighted_vote_score": [None, 0.1 + 0.2, 1e-7],
        "steam_purchase": [None, 1, 2],
        "steam_china_location": ["", "0712"],
    }
    for row in rows:
        row["review"] = _random_text(rng, row["voted_up"] == 0)
        row["author_playtime_at_review"] = rng.randint(1, 500)
        row["author_steamid"] = 10**16 + rng.randint(1, 99)
        row["votes_up"] = rng.randint(0, 5)
        row.update(
            {k: rng.choice(v) for k, v in rare_values.items() if rng.random() < 0.03}
        )
    rows += [
        review(game="Old", timestamp_created=seconds)
        for seconds in (-1, 0, DAY - 1, DAY)
    ]
    return rows + _make_duplicates(rng, rows)


def _make_duplicates(
    rng: random.Random, rows: list[dict[str, object]]
) -> list[dict[str, object]]:
    def make_variant(row: dict[str, object]) -> dict[str, object]:
        overrides = [
            {},
            {"review": rng.choice(EDGE_CASE_TEXTS)},
            {"review": f"{row['review']} too", "voted_up": 0},
            {"voted_up": rng.choice([None, 0, 1])},
            {"votes_up": rng.choice([None, 0, 9])},
            {"game": rng.choice(EDGE_CASE_NAMES)},
            {"timestamp_created": rng.choice([None, START, START + 50 * DAY])},
            {"timestamp_updated": START + 1, "review": "edited"},
        ]
        return row | rng.choice(overrides)

    return [make_variant(row) for row in rng.choices(rows, k=len(rows) // 3)]


def make_corrupted_records() -> list[str]:
    """Build CSV records covering every type of corruption, plus some valid edge cases."""
    row = review()
    numbers = ["+1", " 1", "1.0", "1e3", "-", "٣", "2023-01-01", '"0,5"', str(2**63)]
    numbers += ['"12"', "-007"]
    scores = ["NaN", "Infinity", ".5", "5.", "1e", "1d", "-1.5E-3", "2e5", '""']
    return [
        ",".join(RAW_REVIEWS.names),
        "",
        "," * 23,
        csv_text(row) + ",extra",
        csv_text(row) + "\n",
        csv_text(row).rpartition(",")[0],
        csv_text(row, review='"broken off').partition("off")[0],
        csv_text(row, review='stray " quote'),
        csv_text(row, review='"closed" early'),
        csv_text(row, review="bare\nbreak"),
        csv_text(row, voted_up=str(2**31)),
        csv_text(
            row, voted_up=str(-(2**31)), votes_up=str(2**63 - 1), appid=str(-(2**63))
        ),
        *(csv_text(row, comment_count=number) for number in numbers),
        *(csv_text(row, weighted_vote_score=score) for score in scores),
    ]


def make_edge_case_rows() -> dict[str, list[dict[str, object]]]:
    """Build edge-case rows for every input table. Deterministic except for review ids."""
    rng = random.Random(1)
    raw_reviews = _make_edge_case_reviews(rng)
    feed_reviews = _make_edge_case_reviews(rng) + _make_duplicates(rng, raw_reviews)
    rng.shuffle(raw_reviews)
    rng.shuffle(feed_reviews)
    examples = [
        {
            "recommendationid": i - 5,
            "review": _random_text(rng, i % 6 == 0),
            "label": int(i % 6 == 0),
            "game": rng.choice(EDGE_CASE_NAMES),
            "day": FIRST_DAY + timedelta(rng.randint(0, 2)),
        }
        for i in range(300)
    ]
    examples.append(
        examples[0] | {"recommendationid": 999, "game": "Wordless", "review": "?"}
    )
    vectors = [[rng.gauss(n % 3, 0.3) for _ in range(64)] for n in range(60)]
    vectors += [vectors[0]] * 20 + [None, [], [1.0] * 63]
    vectors += [
        [invalid] + [0.0] * 63 for invalid in (None, float("nan"), float("inf"))
    ]
    vocabulary = sorted(
        {*POSITIVE_WORDS[1:], *NEGATIVE_WORDS, "café", "42", "日本語", "𐐨𐐩", "unused"}
    )
    return {
        "raw_reviews": raw_reviews,
        "review_feed": make_feed_rows(feed_reviews),
        "review_dump": records(
            make_corrupted_records() + list(map(csv_text, _make_edge_case_reviews(rng)))
        ),
        "labeled_reviews": examples,
        "watchlist": [
            {"game": name, "focus": name in ("0712", "", "Élan")}
            for name in [*EDGE_CASE_NAMES, "Absent"]
        ],
        "game_keywords": [
            {"keyword": word} for word in ("", "%", "_", "élan ", "Élan", ".", "'")
        ],
        "stop_words": [{"word": word} for word in ("the", "and", "i", "isn't", "")],
        "model_terms": [
            {
                "term": term,
                "idf": rng.choice([1.0, 2.5]),
                "logistic_weight": (
                    rng.choice([1.5, 0.7]) if term in NEGATIVE_WORDS else -0.6
                ),
                "bayes_weight": rng.uniform(-1, 1),
            }
            for term in vocabulary
        ],
        "embeddings": [
            {"vec_id": n, "embedding": vector, "label": None if n % 11 == 0 else n % 3}
            for n, vector in enumerate(vectors)
        ],
    }
