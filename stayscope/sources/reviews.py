"""Current reviews: one row per review, the latest crawl wins, with parsed fields.

The scraper re-fetches reviews; a later crawl of the same ``review_id`` may
carry an edited body or score. Every per-review result of the library is
computed over these current reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.functions.dates import review_day
from stayscope.functions.scores import lenient_score
from stayscope.functions.text import clean_title, pseudo_user

RAW_COLUMNS = [f.name for f in schemas.HOTEL_COMMENTS.fields]


def latest_crawl(raw: DataFrame, key: str | list[str] = "review_id", order: str = "crawled_at") -> DataFrame:
    """Keep, for each ``key``, its row with the greatest ``order`` value.

    Rows equal in key and crawl time are copies, so the pick among them does
    not matter. One shuffle by key; review ids are near-unique, so there is no
    hot key here.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (raw.withColumn("_latest", F.row_number().over(w))
            .where(F.col("_latest") == 1).drop("_latest"))


def with_review_fields(reviews: DataFrame) -> DataFrame:
    """Add parsed score, review day and pseudo user; strip quotes from titles."""
    return reviews.withColumns({
        "title": clean_title(F.col("title")),
        "score_value": lenient_score(F.col("score")),
        "review_day": review_day(F.col("review_date")),
        "pseudo_user_id": pseudo_user(F.col("reviewer_name"), F.col("nationality"),
                                      F.col("group_name")),
    })


def load_reviews(raw: DataFrame) -> DataFrame:
    """Current reviews with derived columns; rows of unknown hotels are kept."""
    current = latest_crawl(raw.select(*RAW_COLUMNS))
    return with_review_fields(current).select(*schemas.CURRENT_REVIEW_COLUMNS)


def of_catalogued_hotels(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reviews whose hotel is in the catalogue (a semi join; the catalogue side is small)."""
    return reviews.join(catalogue.select("hotel_id"), "hotel_id", "left_semi")


def quarantined(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reviews with a NULL hotel id or one that names no catalogued hotel."""
    known = reviews.join(catalogue.select("hotel_id"), "hotel_id", "left_anti")
    return known


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with both a body and a reviewer name (empty strings count as present)."""
    return reviews.where(F.col("body").isNotNull() & F.col("reviewer_name").isNotNull())
