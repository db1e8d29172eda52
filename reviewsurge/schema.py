"""Schema definitions for the input tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_ID = "recommendationid"
ENGLISH = "english"

FLAG_COLUMNS = (
    "voted_up",
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
    "hidden_in_steam_china",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_REVIEWS = _build_schema(
    recommendationid=LongType(),
    appid=LongType(),
    game=StringType(),
    author_steamid=LongType(),
    author_num_games_owned=LongType(),
    author_num_reviews=LongType(),
    author_playtime_forever=LongType(),
    author_playtime_last_two_weeks=LongType(),
    author_playtime_at_review=LongType(),
    author_last_played=LongType(),
    language=StringType(),
    review=StringType(),
    timestamp_created=LongType(),
    timestamp_updated=LongType(),
    voted_up=IntegerType(),
    votes_up=LongType(),
    votes_funny=LongType(),
    weighted_vote_score=DoubleType(),
    comment_count=LongType(),
    steam_purchase=IntegerType(),
    received_for_free=IntegerType(),
    written_during_early_access=IntegerType(),
    hidden_in_steam_china=IntegerType(),
    steam_china_location=StringType(),
)

REVIEW_FEED = StructType(
    [*_build_schema(feed_id=LongType(), received_at=TimestampType()), *RAW_REVIEWS]
)

CSV_RECORDS = _build_schema(
    record_no=LongType(), file_name=StringType(), csv_text=StringType()
)

# Schema of Spark's binaryFile data source.
FILE_LISTING = _build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)

MODEL_TERMS = _build_schema(
    term=StringType(),
    idf=DoubleType(),
    logistic_weight=DoubleType(),
    bayes_weight=DoubleType(),
)

TABLES = {
    "raw_reviews": RAW_REVIEWS,
    "review_feed": REVIEW_FEED,
    "review_dump": CSV_RECORDS,
    "labeled_reviews": _build_schema(
        recommendationid=LongType(),
        review=StringType(),
        label=IntegerType(),
        game=StringType(),
        day=DateType(),
    ),
    "watchlist": _build_schema(game=StringType(), focus=BooleanType()),
    "game_keywords": _build_schema(keyword=StringType()),
    "stop_words": _build_schema(word=StringType()),
    "model_terms": MODEL_TERMS,
    "embeddings": _build_schema(
        vec_id=LongType(), embedding=ArrayType(FloatType()), label=IntegerType()
    ),
}
