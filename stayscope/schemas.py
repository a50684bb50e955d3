"""Declared schemas of the raw tables.

Scores and dates are declared as text so that a column's type never depends on
what a scrape happened to contain; parsing is an explicit step.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The six catalogue scores, in display order, and the five aspects (all but the first).
SCORES = ["total_score", "location", "cleanliness", "service", "facilities", "value_for_money"]
ASPECTS = SCORES[1:]


def _s(name: str) -> StructField:
    return StructField(name, StringType(), True)


HOTEL_INFO = StructType([
    StructField("hotel_id", LongType(), True),
    _s("hotel_name"), _s("hotel_rank"), _s("hotel_address"), _s("description"),
    *[_s(c) for c in SCORES],
    _s("comfort_and_room_quality"),
    StructField("comments_count", IntegerType(), True),
])

HOTEL_COMMENTS = StructType([
    StructField("review_id", LongType(), True),
    StructField("hotel_id", LongType(), True),
    _s("reviewer_name"), _s("nationality"), _s("group_name"), _s("room_type"),
    _s("score"), _s("score_level"), _s("title"), _s("body"), _s("review_date"),
    StructField("crawled_at", TimestampType(), True),
])

STOPWORDS = StructType([_s("word")])

COMPOUND_WORDS = StructType([_s("phrase")])

SEARCH_QUERIES = StructType([
    StructField("query_id", LongType(), True),
    StructField("submitted_at", TimestampType(), True),
    _s("query_text"), _s("method"),
    StructField("min_reviews", IntegerType(), True),
    StructField("top_k", IntegerType(), True),
])

HOTEL_PICKS = StructType([
    StructField("pick_id", LongType(), True),
    StructField("picked_at", TimestampType(), True),
    _s("hotel_name"),
    StructField("hotel_id", LongType(), True),
])

REC_REQUESTS = StructType([
    StructField("request_id", LongType(), True),
    StructField("requested_at", TimestampType(), True),
    _s("user_key"),
    StructField("top_k", IntegerType(), True),
])

TABLES = {
    "hotel_info": HOTEL_INFO,
    "hotel_comments": HOTEL_COMMENTS,
    "stopwords": STOPWORDS,
    "compound_words": COMPOUND_WORDS,
    "compound_lexicon": COMPOUND_WORDS,
    "search_queries": SEARCH_QUERIES,
    "hotel_picks": HOTEL_PICKS,
    "rec_requests": REC_REQUESTS,
}

# Columns of a current review as published by the review loader.
CURRENT_REVIEW_COLUMNS = [
    "review_id", "hotel_id", "reviewer_name", "nationality", "group_name", "room_type",
    "score", "score_value", "score_level", "title", "body", "review_date", "review_day",
    "pseudo_user_id", "crawled_at",
]
