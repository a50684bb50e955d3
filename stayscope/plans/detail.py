"""The hotel detail card of every searchable hotel, and the stop list table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators.cleaning import filter_min_reviews
from stayscope.plans.inputs import Inputs
from stayscope.plans.insight import top_reviews_of
from stayscope.plans.search import COSINE_SIMILARITY, Corpus, similar_hotels_of
from stayscope.schemas import SCORES


def detail_cards(inputs: Inputs, profile: DataFrame, corpus: Corpus) -> DataFrame:
    """Attributes, scores with upper-case classes, top three reviews, five similar hotels of ``corpus``.

    The card lists are bounded (three reviews, five neighbours), so gathering
    them per hotel never collects an unbounded group.
    """
    scores = F.array(*[F.struct(F.lit(c).alias("aspect"), F.col(c).alias("score"),
                                F.upper(F.col(f"{c}_class")).alias("class")) for c in SCORES])
    cards = profile.select("hotel_id", "hotel_name", "hotel_rank", "hotel_address", "description",
                           scores.alias("scores"))
    reviews = (top_reviews_of(inputs.hotel_reviews).join(profile.select("hotel_id"), "hotel_id", "left_semi")
               .groupBy("hotel_id")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "review_id", "score", "title", "body")))
                    .alias("top_reviews")))
    names = inputs.catalogue.select(F.col("hotel_id").alias("similar_id"), F.col("hotel_name").alias("_name"))
    similar = (similar_hotels_of(corpus).join(names, "similar_id")
               .groupBy("hotel_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("rank"), F.col("similar_id").alias("hotel_id"), F.col("_name").alias("hotel_name"),
                   F.col("similarity")))).alias("similar")))
    empty_reviews = F.array().cast("array<struct<rank:int,review_id:bigint,score:double,title:string,body:string>>")
    empty_similar = F.array().cast("array<struct<rank:int,hotel_id:bigint,hotel_name:string,similarity:double>>")
    return (cards.join(reviews, "hotel_id", "left").join(similar, "hotel_id", "left")
            .select("hotel_id", "hotel_name", "hotel_rank", "hotel_address", "description", "scores",
                    F.coalesce("top_reviews", empty_reviews).alias("top_reviews"),
                    F.coalesce("similar", empty_similar).alias("similar")))


def hotel_detail(spark: SparkSession, base: str) -> DataFrame:
    """The search page's card of every searchable hotel."""
    inputs = Inputs(spark, base)
    return detail_cards(inputs, inputs.lenient(5), Corpus(inputs, COSINE_SIMILARITY))


def recommended_hotel_detail(spark: SparkSession, base: str) -> DataFrame:
    """The recommendation page's card of every hotel it can recommend.

    Similar hotels come from that page's own catalogue: strictly cleaned, with
    more than five comments. Other hotels have a card without similar ones.
    """
    inputs = Inputs(spark, base)
    return detail_cards(inputs, inputs.strict, Corpus(inputs, COSINE_SIMILARITY, hotels=filter_min_reviews(inputs.strict)))


def load_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stop-list entries exactly as stored (the empty entry included)."""
    return Inputs(spark, base).raw("stopwords").select("word").where(F.col("word").isNotNull()).distinct()


LOAD_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL"
