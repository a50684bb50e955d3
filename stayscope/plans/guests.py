"""Jobs over what guests wrote and where they stayed: hotels that share guests,
words that go with better or worse scores, and scores estimated from texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.functions.scores import EDGE_SPACE
from stayscope.operators.blocks import blocked_pairs, blocked_top_k
from stayscope.operators.ranking import top_per_group
from stayscope.operators.similarity import RANK_DIGITS
from stayscope.operators.text_regression import cross_fitted_scores
from stayscope.plans.inputs import Inputs
from stayscope.plans.insight import review_tokens
from stayscope.plans.reviews import HOTEL_REVIEWS_CTE
from stayscope.session import materialize

# The name that the site shows for guests who hide theirs.
ANONYMOUS = "khách ẩn danh"
ALSO_REVIEWED = 5
# Hotels are compared in blocks of at most about this many.
HOTEL_BLOCK = 16384


def common_guests(stays: DataFrame, most: int | None = None) -> DataFrame:
    """(hotel_id, also_id, common_guests, similarity) for hotels that share a guest, both ways round.

    ``stays`` has distinct rows (guest, hotel_id). ``similarity`` is the number
    of common guests divided by the square root of the product of both hotels'
    stays, which is the cosine of their guest lists. With ``most``, only that many
    most similar hotels of each hotel are returned, and no other pair leaves a task.
    """
    sizes = materialize(stays.groupBy("hotel_id").agg(F.count("*").alias("_stays")), "hotel-stays")
    guests = stays.join(sizes, "hotel_id").select("hotel_id", F.col("guest").alias("term"), (1 / F.sqrt("_stays")).alias("weight"))
    if most is None:
        near = blocked_pairs(guests, sizes, "hotel_id", "hotel_id", "also_id", HOTEL_BLOCK).where("hotel_id <> also_id")
    else:
        near = blocked_top_k(guests, sizes, "hotel_id", "also_id", most, block_size=HOTEL_BLOCK, positive=True)
    also = sizes.select(F.col("hotel_id").alias("also_id"), F.col("_stays").alias("_also"))
    scale = F.sqrt(F.col("_stays").cast("double") * F.col("_also"))
    return (near.join(sizes, "hotel_id").join(also, "also_id")
            .withColumn("common_guests", F.round(F.col("similarity") * scale).cast("long"))
            .select("hotel_id", "also_id", "common_guests", (F.col("common_guests") / scale).alias("similarity")))


def also_reviewed_hotels(spark: SparkSession, base: str) -> DataFrame:
    """For every hotel, the five others that share most of its guests, in proportion to both hotels' stays."""
    name = F.lower(F.regexp_replace("reviewer_name", EDGE_SPACE, ""))
    named = Inputs(spark, base).hotel_reviews.where((name != "") & (name != ANONYMOUS))
    stays = materialize(named.select(F.col("pseudo_user_id").alias("guest"), "hotel_id").distinct(), "stays")
    ranked = top_per_group(common_guests(stays, ALSO_REVIEWED), ["hotel_id"],
                           [F.round("similarity", RANK_DIGITS).desc(), F.col("also_id").asc()], ALSO_REVIEWED)
    return ranked.select("hotel_id", F.col("rank").cast("int").alias("rank"), "also_id", "common_guests", "similarity")


def score_drivers(spark: SparkSession, base: str) -> DataFrame:
    """For every word guests use, the mean score of reviews with it next to what their hotels usually get.

    Every review adds one row without a word, so that one aggregation per
    word and hotel also gives each hotel's usual score.
    """
    inputs = Inputs(spark, base)
    scored = inputs.hotel_reviews.where(F.col("score_value").isNotNull() & F.col("body").isNotNull())
    scored = materialize(scored.select("review_id", "hotel_id", "score_value", "body"), "scored-reviews")
    words = review_tokens(inputs, scored).select("hotel_id", "score_value", F.explode_outer(F.array_distinct("tokens")).alias("word"))
    rows = (words.where(F.col("word").isNotNull())
            .unionByName(scored.select("hotel_id", "score_value", F.lit(None).cast("string").alias("word"))))
    per_hotel = rows.groupBy("hotel_id", "word").agg(F.count("*").alias("n"), F.sum("score_value").alias("total"))
    usual = F.max(F.when(F.col("word").isNull(), F.col("total") / F.col("n"))).over(Window.partitionBy("hotel_id"))
    return (per_hotel.withColumn("usual", usual).where(F.col("word").isNotNull()).groupBy("word")
            .agg(F.sum("n").alias("review_count"), F.count("*").alias("hotel_count"),
                 (F.sum("total") / F.sum("n")).alias("avg_score"),
                 (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_score")))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every review's score as its title and body suggest it, next to the score that the guest gave."""
    reviews = Inputs(spark, base).reviews.where(F.col("body").rlike(r"\p{L}"))
    text = F.concat_ws("\n", "title", "body")
    estimated = cross_fitted_scores(reviews.select("review_id", "score_value", text.alias("text")), "review_id", "score_value", "text")
    return estimated.select("review_id", "score_value", "text_score", (F.col("score_value") - F.col("text_score")).alias("gap"))


ALSO_REVIEWED_HOTELS_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE}, s AS (SELECT DISTINCT pseudo_user_id AS guest, hotel_id FROM hr "
    f"WHERE trim(reviewer_name) <> '' AND lower(trim(reviewer_name)) <> '{ANONYMOUS}'), "
    "n AS (SELECT hotel_id, count(*) AS stays FROM s GROUP BY hotel_id), "
    "p AS (SELECT a.hotel_id, b.hotel_id AS also_id, count(*) AS common_guests FROM s a JOIN s b USING (guest) "
    "WHERE a.hotel_id <> b.hotel_id GROUP BY ALL), "
    "q AS (SELECT p.*, common_guests / sqrt(x.stays * y.stays) AS similarity FROM p JOIN n x ON x.hotel_id = p.hotel_id "
    "JOIN n y ON y.hotel_id = also_id) SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY "
    "round(similarity, 6) DESC, also_id) AS INTEGER) AS rank, also_id, common_guests, similarity FROM q "
    "QUALIFY rank <= 5")
