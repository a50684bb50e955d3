"""Recommendation jobs: ids, ratings, split, ALS fit, holdout scoring and top-k lists.

The rating data comes from complete current reviews of hotels that pass the
strict catalogue cleaning. Each job fits the model at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.scores import EDGE_SPACE, strict_score
from stayscope.operators import recommend
from stayscope.operators.ranking import top_per_group
from stayscope.plans.catalogue import CATALOGUE_CTE, _strict_sql
from stayscope.plans.inputs import Inputs
from stayscope.plans.reviews import CURRENT_CTE, STRICT_IDS_CTE, valid_hotel_reviews
from stayscope.session import materialize, scratch_path

DEFAULT_K = 5
# A group's mean counts for a hotel that it rated more often than this.
MIN_GROUP_RATINGS = 5


def rating_model(spark: SparkSession, base: str) -> tuple[Inputs, recommend.RatingModel]:
    inputs = Inputs(spark, base)
    return inputs, recommend.RatingModel(valid_hotel_reviews(inputs))


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    users, hotels = recommend.id_maps(valid_hotel_reviews(inputs))
    return recommend.id_table(users, hotels)


def build_ratings(spark: SparkSession, base: str) -> DataFrame:
    return rating_model(spark, base)[1].ratings


def split_ratings(spark: SparkSession, base: str) -> DataFrame:
    return rating_model(spark, base)[1].split.select("review_id", "split")


def predict_holdout(spark: SparkSession, base: str) -> DataFrame:
    rm = rating_model(spark, base)[1]
    return recommend.predict(rm.model, rm.test).select("review_id", "user_id", "hotel_idx", "rating",
                                                       "prediction")


def clamp_predictions(spark: SparkSession, base: str) -> DataFrame:
    rm = rating_model(spark, base)[1]
    pred = recommend.predict(rm.model, rm.test)
    return pred.select("review_id", recommend.clamp(F.col("prediction")).alias("prediction"))


def evaluate_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Split sizes, predicted rows and the RMSE of clamped holdout predictions."""
    rm = rating_model(spark, base)[1]
    counts = rm.split.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    pred = recommend.predict(rm.model, rm.test)
    err = recommend.clamp(F.col("prediction")) - F.col("rating")
    scored = pred.agg(F.count("*").alias("predicted_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
    row_counts = counts.first()
    return scored.select(F.lit(row_counts["train_rows"]).cast("long").alias("train_rows"),
                         F.lit(row_counts["test_rows"]).cast("long").alias("test_rows"),
                         "predicted_rows", "rmse")


def tune_recommender(spark: SparkSession, base: str) -> DataFrame:
    """Nine settings of the factor model and each hotel's mean, compared on ratings kept out of the fit."""
    return recommend.compare_settings(rating_model(spark, base)[1].split)


def requested_users(rm: recommend.RatingModel, requests: DataFrame) -> DataFrame:
    """Requests resolved to trained users, with their k (NULL means 5, below 1 dropped)."""
    k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_K))
    resolved = requests.select("request_id", F.col("user_key").alias("pseudo_user_id"), k.alias("k"))
    return resolved.where(F.col("k") >= 1).join(rm.trained_users(), "pseudo_user_id")


def recommend_requests(rm: recommend.RatingModel, requests: DataFrame) -> DataFrame:
    """Top-k hotels for each request: (request_id, rank, hotel_id, rating)."""
    wanted = requested_users(rm, requests)
    max_k = wanted.agg(F.max("k")).first()[0]
    if max_k is None:
        return requests.sparkSession.createDataFrame(
            [], "request_id bigint, rank int, hotel_id bigint, rating double")
    recs = rm.recommend(wanted, int(max_k))
    return (wanted.select("request_id", "user_id", "k").join(recs, "user_id")
            .where(F.col("rank") <= F.col("k"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "hotel_id",
                    F.round(F.col("score").cast("double"), 1).alias("rating")))


def recommend_for_users(spark: SparkSession, base: str) -> DataFrame:
    inputs, rm = rating_model(spark, base)
    return recommend_requests(rm, inputs.raw("rec_requests"))


def recommend_all_users(spark: SparkSession, base: str) -> DataFrame:
    rm = rating_model(spark, base)[1]
    recs = rm.recommend_all(DEFAULT_K)
    return recs.select("pseudo_user_id", F.col("rank").cast("int").alias("rank"), "hotel_id",
                       F.round(F.col("score").cast("double"), 1).alias("rating"))


def user_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Recommended hotels with their catalogue attributes, published as a table."""
    inputs, rm = rating_model(spark, base)
    recs = recommend_requests(rm, inputs.raw("rec_requests"))
    hotels = inputs.catalogue.select("hotel_id", "hotel_name", "hotel_rank", "hotel_address")
    out = (recs.join(hotels, "hotel_id").where(F.col("hotel_name").isNotNull())
           .select("request_id", "rank", "hotel_id", "rating", "hotel_name", "hotel_rank", "hotel_address"))
    path = scratch_path(spark, "recommendations")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def group_favourites(rated: DataFrame, k: int) -> DataFrame:
    """The k best rated hotels of every traveller group, and of all guests (a NULL group)."""
    def means(*group: str) -> DataFrame:
        return (rated.groupBy(*group, "hotel_id").agg(F.avg("score").alias("rating"), F.count("*").alias("n"))
                .where(F.col("n") > MIN_GROUP_RATINGS).drop("n"))

    of_groups = means("traveller_group").where(F.col("traveller_group") != "")
    of_all = means().withColumn("traveller_group", F.lit(None).cast("string"))
    order = [F.round("rating", 6).desc(), F.col("hotel_id").asc()]
    return top_per_group(of_groups.unionByName(of_all), ["traveller_group"], order, k)


def new_guest_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Hotels for requests of guests without any rating: those that their traveller group rates best.

    The group is the longest known one that ends the request's user key. Keys
    that end with none get the hotels that all guests rate best.
    """
    inputs = Inputs(spark, base)

    def plain(text):
        return F.regexp_replace(F.lower(text), EDGE_SPACE, "")

    rated = materialize(valid_hotel_reviews(inputs).select(
        "pseudo_user_id", "hotel_id", plain(F.col("group_name")).alias("traveller_group"),
        strict_score(F.col("score")).alias("score")).where(F.col("score").isNotNull()), "group-ratings")
    requests = inputs.raw("rec_requests").select("request_id", "user_key", F.coalesce("top_k", F.lit(DEFAULT_K)).alias("k"))
    new = requests.where(F.col("k") >= 1).join(rated.select(F.col("pseudo_user_id").alias("user_key")).distinct(), "user_key", "left_anti")
    # Whatever follows a '_' of the key may be a group; the longest known one counts.
    parts = F.split(plain(F.col("user_key")), "_")
    endings = new.select("request_id", F.posexplode(F.transform(
        parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "_"))).alias("at", "traveller_group")).where("at > 0")
    groups = rated.select("traveller_group").where(F.col("traveller_group") != "").distinct()
    of_request = endings.join(groups, "traveller_group").groupBy("request_id").agg(F.min_by("traveller_group", "at").alias("traveller_group"))
    most = new.agg(F.max("k")).first()[0] or 0
    best = group_favourites(rated, most).withColumnRenamed("traveller_group", "of_group")
    wanted = new.join(of_request, "request_id", "left")
    answers = wanted.join(best, F.col("traveller_group").eqNullSafe(F.col("of_group")) & (F.col("rank") <= F.col("k")))
    return answers.join(inputs.catalogue.select("hotel_id", "hotel_name"), "hotel_id").select(
        "request_id", "traveller_group", F.col("rank").cast("int").alias("rank"), "hotel_id", "hotel_name", "rating")


# ---------------------------------------------------------------------------
# DuckDB statements of the deterministic parts.


VALID_CTE = (f"{CATALOGUE_CTE}, {CURRENT_CTE}, {STRICT_IDS_CTE}, valid AS (SELECT * FROM cur WHERE body IS NOT NULL "
             "AND reviewer_name IS NOT NULL AND hotel_id IN (SELECT hotel_id FROM strict_ids)), "
             "users AS (SELECT pseudo_user_id, CAST(row_number() OVER (ORDER BY pseudo_user_id) - 1 AS INTEGER) AS user_id "
             "FROM (SELECT DISTINCT pseudo_user_id FROM valid)), "
             "hotels AS (SELECT hotel_id, CAST(row_number() OVER (ORDER BY hotel_id) - 1 AS INTEGER) AS hotel_idx "
             "FROM (SELECT DISTINCT hotel_id FROM valid))")
ASSIGN_IDS_SQL = (f"WITH {VALID_CTE} SELECT 'user' AS kind, pseudo_user_id AS key, user_id AS id FROM users "
                  "UNION ALL SELECT 'hotel', CAST(hotel_id AS VARCHAR), hotel_idx FROM hotels")
BUILD_RATINGS_SQL = (f"WITH {VALID_CTE} SELECT review_id, user_id, hotel_idx, CAST({_strict_sql('score')} AS FLOAT) "
                     "AS rating FROM valid JOIN users USING (pseudo_user_id) JOIN hotels USING (hotel_id) "
                     f"WHERE {_strict_sql('score')} IS NOT NULL")
_PLAIN = "regexp_replace(lower({}), '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"
NEW_GUEST_RECOMMENDATIONS_SQL = (
    f"WITH {VALID_CTE}, rated AS (SELECT pseudo_user_id, hotel_id, {_PLAIN.format('group_name')} AS g, "
    f"{_strict_sql('score')} AS score FROM valid WHERE {_strict_sql('score')} IS NOT NULL), "
    "groups AS (SELECT DISTINCT g FROM rated WHERE g <> ''), "
    "req AS (SELECT request_id, user_key, coalesce(top_k, 5) AS k FROM rec_requests "
    "WHERE user_key NOT IN (SELECT pseudo_user_id FROM rated)), "
    f"named AS (SELECT request_id, k, arg_max(g, length(g)) AS g FROM req LEFT JOIN groups ON ends_with({_PLAIN.format('user_key')}, '_' || g) "
    "GROUP BY ALL), "
    "means AS (SELECT g, hotel_id, avg(score) AS rating FROM rated WHERE g <> '' GROUP BY ALL HAVING count(*) > 5 "
    "UNION ALL SELECT NULL, hotel_id, avg(score) FROM rated GROUP BY hotel_id HAVING count(*) > 5), "
    "best AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY round(rating, 6) DESC, hotel_id) AS rank FROM means) "
    "SELECT request_id, named.g AS traveller_group, CAST(rank AS INTEGER) AS rank, hotel_id, hotel_name, rating "
    "FROM named JOIN best ON named.g IS NOT DISTINCT FROM best.g AND rank <= k JOIN cat USING (hotel_id)")
