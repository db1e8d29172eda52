"""Common table expressions (CTEs) and fragments shared by the SQL query definitions."""

from __future__ import annotations

from reviewsurge.schema import RAW_REVIEWS

RAW_COLUMNS = ", ".join(RAW_REVIEWS.names)
CREATED_DAY = "(DATE '1970-01-01' + floor(timestamp_created / 86400)::INTEGER)"
CREATED_MONTH = f"date_trunc('month', {CREATED_DAY})::DATE"
HAS_TEXT = r"coalesce(regexp_matches(review, '\P{Zs}'), false)"
HAS_VISIBLE_TEXT = r"regexp_matches(review, '[^\p{Z}\t-\r\x{85}]')"
TERMS = r"regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}')"
N_NEGATIVE = "count(*) FILTER (voted_up = 0)"

CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
INTEGER = "-?[0-9]+"
NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def timestamp(seconds: str) -> str:
    """Return SQL that converts Unix seconds to a UTC timestamp."""
    return f"make_timestamp({seconds} * 1000000)"


def rounded(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero to ``decimals`` places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)"
    scale = 10**decimals
    return f"(sign({dividend}) * ((2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})) / {scale})"


def clean(source: str = "raw_reviews", tie_breaks: str = RAW_COLUMNS) -> str:
    """Build the ``clean`` CTE: keep the earliest row per review ID, then drop blank reviews."""
    return f"""
    first_copies AS (
        SELECT * FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY recommendationid
            ORDER BY timestamp_created, timestamp_updated, {tie_breaks}
        ) = 1
    ),
    clean AS (SELECT * FROM first_copies WHERE {HAS_TEXT})"""


def days(source: str) -> str:
    """Build CTEs ``dated`` (rows with a game and date) and ``days`` (scored, labeled game-days)."""
    return f"""
    dated AS (
        SELECT *, {CREATED_DAY} AS day FROM {source}
        WHERE game IS NOT NULL AND timestamp_created IS NOT NULL
    ),
    daily AS (
        SELECT game, day, count(*) AS n_reviews, {N_NEGATIVE} AS n_negative,
               n_negative / n_reviews AS neg_rate
        FROM dated GROUP BY game, day
    ),
    baselines AS (
        SELECT game, count(*) AS n_days, avg(n_reviews) AS mean_reviews,
               stddev_samp(n_reviews) AS std_reviews, avg(neg_rate) AS mean_neg_rate
        FROM daily GROUP BY game
    ),
    days AS (
        SELECT *, (n_reviews - mean_reviews) / nullif(std_reviews, 0) AS volume_z,
               neg_rate - mean_neg_rate AS neg_rate_gap,
               coalesce(volume_z > 3 + 1e-9, false) AS is_spike,
               (is_spike AND neg_rate_gap > 0.2 + 1e-9)::INTEGER AS label
        FROM daily JOIN baselines USING (game)
    )"""


CLEAN_DAYS = f"{clean()}, {days('clean')}"


def extract(source: str, top_n: int = 500) -> str:
    """Build the ``counts``, ``popular``, ``targets`` and ``extract`` CTEs for English reviews."""
    return f"""
    counts AS (
        SELECT game, count(*) AS review_count FROM {source} WHERE language = 'english' GROUP BY game
    ),
    popular AS (
        SELECT game FROM counts WHERE game IS NOT NULL
        ORDER BY review_count DESC, game LIMIT {top_n}
    ),
    targets AS (SELECT game FROM popular UNION SELECT game FROM watchlist),
    "extract" AS (
        SELECT {RAW_COLUMNS} FROM {source}
        WHERE language = 'english' AND game IN (SELECT game FROM targets)
    )"""


def _type_mismatch_case(position: int, name: str, sql_type: str) -> str:
    value = f"fields[{position}]"
    pattern = NUMBER if sql_type == "double" else INTEGER
    is_in_range = f"try_cast({value} AS {sql_type}) IS NOT NULL"
    is_valid = f"regexp_full_match({value}, '{pattern}') AND {is_in_range}"
    return f"WHEN {value} IS NOT NULL AND NOT ({is_valid}) THEN '{name}'"


_FIELDS = [
    (i, field.name, field.dataType.simpleString())
    for i, field in enumerate(RAW_REVIEWS, 1)
]
_TYPE_MISMATCH_CASES = " ".join(
    _type_mismatch_case(i, name, dtype)
    for i, name, dtype in _FIELDS
    if dtype != "string"
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(fields[{i}] AS {dtype}) AS {name}" for i, name, dtype in _FIELDS
)

# CSV parsing CTEs: ``split`` extracts and unquotes the fields of well-formed records, ``checked``
# adds a rejection reason to invalid records, and ``parsed`` casts valid records to the schema.
PARSED = f"""
    split AS (
        SELECT *, CASE WHEN regexp_full_match(csv_text, '{CSV_FIELD}(,{CSV_FIELD})*') THEN [
            nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(csv_text || ',', '({CSV_FIELD}),', 1)
        ] END AS fields
        FROM review_dump
    ),
    checked AS (
        SELECT *,
            CASE {_TYPE_MISMATCH_CASES} END AS misfit,
            CASE WHEN starts_with(csv_text, 'recommendationid,') THEN 'header'
                 WHEN fields IS NULL THEN 'quoting'
                 WHEN len(fields) < 24 THEN 'too_few_fields'
                 WHEN len(fields) > 24 THEN 'too_many_fields'
                 WHEN misfit IS NOT NULL THEN 'bad_number' END AS reason
        FROM split
    ),
    parsed AS (
        SELECT record_no, {_TYPED_COLUMNS} FROM checked WHERE reason IS NULL
    )"""


def weights(source: str, key: str, vocabulary: str, name: str = "weights") -> str:
    """Build a CTE of L2-normalized TF-IDF weights per review and term, joined to the vocabulary."""
    return f"""
    {name} AS (
        SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY {key}))
                  AS weight
        FROM (
            SELECT {key}, term, count(*) AS term_count
            FROM (SELECT {key}, unnest({TERMS}) AS term FROM {source}) GROUP BY ALL
        ) JOIN {vocabulary} USING (term)
    )"""


def scored(source: str) -> str:
    """Build the ``scored`` CTE, which adds the stored model's predictions to the source rows."""
    return f"""
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {source}),
    {weights("numbered", "row_id", "model_terms")},
    sums AS (
        SELECT row_id, count(*) AS known, sum(weight * logistic_weight) AS logistic_sum,
               sum(weight * bayes_weight) AS bayes_sum
        FROM weights GROUP BY row_id
    ),
    scored AS (
        SELECT numbered.*, coalesce(known, 0)::INTEGER AS n_terms,
               1 / (1 + exp(0.8 - coalesce(logistic_sum, 0))) AS probability,
               (probability > 0.5)::INTEGER AS prediction,
               (coalesce(bayes_sum, 0) > 0)::INTEGER AS bayes_prediction
        FROM numbered LEFT JOIN sums USING (row_id)
    )"""


TEXTS = "texts AS (SELECT * FROM labeled_reviews WHERE review IS NOT NULL)"

# CTEs that fit ``vocabulary`` on ``texts`` and compute their TF-IDF ``weights``.
TFIDF = f"""
    {TEXTS},
    vocabulary AS (
        SELECT term, row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS position,
               count(*) AS n_occurrences, count(DISTINCT recommendationid) AS df,
               1 + ln((1 + (SELECT count(*) FROM texts)) / (1 + df)) AS idf
        FROM (SELECT recommendationid, unnest({TERMS}) AS term FROM texts)
        WHERE term NOT IN (SELECT word FROM stop_words)
        GROUP BY term QUALIFY position <= 20000
    ),
    {weights("texts", "recommendationid", "vocabulary")}"""
