"""Collaborative filtering: rating triples, a reproducible split, ALS and top-k lists.

Ratings are explicit guest scores out of 10. Users are pseudo users (name,
nationality and traveller group), items are hotels; both get dense integer
ids in key order so the ids never depend on partitioning. The factor model is
Spark ML's alternating least squares, fitted once per job.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.scores import strict_score
from stayscope.operators.factors import best_items
from stayscope.operators.ids import dense_ids
from stayscope.session import materialize

SEED = 42
TEST_SHARE = 0.2
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.5
SCORE_MIN = 0.0
SCORE_MAX = 10.0
# Buckets of the hash split; a row is 'test' when its bucket falls below the share.
SPLIT_BUCKETS = 10_000


def id_maps(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user map, hotel map): pseudo_user_id -> user_id and hotel_id -> hotel_idx."""
    users = dense_ids(reviews.select("pseudo_user_id"), "pseudo_user_id", "user_id")
    hotels = dense_ids(reviews.select("hotel_id"), "hotel_id", "hotel_idx")
    return (users.select("pseudo_user_id", F.col("user_id").cast("int").alias("user_id")),
            hotels.select("hotel_id", F.col("hotel_idx").cast("int").alias("hotel_idx")))


def id_table(users: DataFrame, hotels: DataFrame) -> DataFrame:
    """Both maps as one (kind, key, id) table; hotel keys written as decimal integers."""
    return (users.select(F.lit("user").alias("kind"), F.col("pseudo_user_id").alias("key"),
                         F.col("user_id").alias("id"))
            .unionByName(hotels.select(F.lit("hotel").alias("kind"), F.col("hotel_id").cast("string").alias("key"),
                                       F.col("hotel_idx").alias("id"))))


def ratings(reviews: DataFrame, users: DataFrame, hotels: DataFrame) -> DataFrame:
    """One rating per review whose score parses strictly; repeated pairs stay separate.

    The user map can be large and keyed by a skewed value (anonymous
    reviewers share one key); the join is left to adaptive execution, which
    splits a skewed partition. The hotel map is bounded by the catalogue.
    """
    scored = reviews.withColumn("rating", strict_score(F.col("score")).cast("float")).where(F.col("rating").isNotNull())
    return (scored.join(users, "pseudo_user_id").join(hotels, "hotel_id")
            .select("review_id", "user_id", "hotel_idx", "rating"))


def split(rated: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of the review id and the seed.

    The assignment depends only on the review id and the seed, never on
    partitioning or order.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(SPLIT_BUCKETS))
    return rated.withColumn("split", F.when(bucket < int(test_share * SPLIT_BUCKETS), "test").otherwise("train"))


def fit(train: DataFrame, seed: int = SEED, rank: int = RANK, regularisation: float = REG_PARAM) -> ALSModel | None:
    """Explicit-feedback ALS with 10 iterations, cold start dropped; None without ratings."""
    if train.isEmpty():
        return None
    als = ALS(rank=rank, maxIter=MAX_ITER, regParam=regularisation, userCol="user_id", itemCol="hotel_idx",
              ratingCol="rating", coldStartStrategy="drop", implicitPrefs=False, nonnegative=False,
              seed=seed)
    return als.fit(train)


def predict(model: ALSModel | None, test: DataFrame) -> DataFrame:
    """Predictions for test pairs whose user and hotel were trained; others are dropped."""
    if model is None:
        return test.withColumn("prediction", F.lit(None).cast("float")).limit(0)
    return model.transform(test).where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))


def clamp(prediction):
    """Bound a prediction column to the score scale; NULL stays NULL."""
    return (F.when(prediction < SCORE_MIN, F.lit(SCORE_MIN))
            .when(prediction > SCORE_MAX, F.lit(SCORE_MAX))
            .otherwise(prediction.cast("double")))


class RatingModel:
    """Ratings, id maps, split and one fitted model over a set of valid reviews."""

    def __init__(self, valid_reviews: DataFrame, seed: int = SEED):
        # Ids and ratings all read these columns, so the reviews are worked out once.
        rated = materialize(valid_reviews.select("review_id", "pseudo_user_id", "hotel_id", "score"), "rated-reviews")
        self.users, self.hotels = id_maps(rated)
        self.ratings = materialize(ratings(rated, self.users, self.hotels))
        self.split = split(self.ratings, seed)
        self.train = self.split.where(F.col("split") == "train").drop("split")
        self.test = self.split.where(F.col("split") == "test").drop("split")
        self._model = None
        self.seed = seed

    @property
    def model(self) -> ALSModel | None:
        if self._model is None:
            self._model = fit(self.train, self.seed)
        return self._model

    def trained_users(self) -> DataFrame:
        ids = self.train.select("user_id").distinct()
        return self.users.join(ids, "user_id")

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Ranks 1..k for the given trained users (column user_id), with hotel ids.

        Hotels with equal scores rank by id: their indexes ascend with the ids.
        """
        if self.model is None:
            return self.hotels.select("hotel_idx", F.lit(0).alias("user_id"), F.lit(0).alias("rank"),
                                      F.lit(0.0).cast("float").alias("score"), "hotel_id").limit(0)
        wanted = self.model.userFactors.join(users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
        found = best_items(wanted, self.model.itemFactors, k)
        return (found.select(F.col("item").alias("hotel_idx"), F.col("id").alias("user_id"), "rank", "score")
                .join(self.hotels, "hotel_idx"))

    def recommend_all(self, k: int) -> DataFrame:
        return self.recommend(self.users, k).join(self.users, "user_id")


SETTINGS = [(rank, regularisation) for rank in (5, 10, 20) for regularisation in (0.1, 0.5, 1.0)]


def squared_error(predicted: DataFrame) -> float | None:
    """Root mean square error of clamped predictions; None without rows."""
    error = clamp(F.col("prediction")) - F.col("rating")
    return predicted.agg(F.sqrt(F.avg(error * error))).first()[0]


def known_pairs(rated: DataFrame, train: DataFrame) -> DataFrame:
    """Ratings whose user and hotel both occur in ``train``."""
    return (rated.join(train.select("user_id").distinct(), "user_id", "left_semi")
            .join(train.select("hotel_idx").distinct(), "hotel_idx", "left_semi"))


def compare_settings(rated: DataFrame, seed: int = SEED) -> DataFrame:
    """Errors of the factor model under every setting, and of each hotel's mean rating.

    ``rated`` holds ratings with their ``split``. A fifth of the train ratings,
    the same for all settings, stays out of a first fit and chooses the
    setting; the test ratings only judge a second fit on all train ratings.
    """
    train, test = (rated.where(F.col("split") == name).drop("split") for name in ("train", "test"))
    halves = split(train, seed + 1)
    fitted, kept_out = (materialize(halves.where(F.col("split") == name).drop("split"), "ratings") for name in ("train", "test"))
    rounds = [(fitted, materialize(known_pairs(kept_out, fitted), "ratings")), (train, materialize(known_pairs(test, train), "ratings"))]
    scored_rows = rounds[1][1].count()

    def hotel_means(known: DataFrame, judged: DataFrame) -> DataFrame:
        return judged.join(known.groupBy("hotel_idx").agg(F.avg("rating").alias("prediction")), "hotel_idx")

    rows = [(f"{rank}/{regularisation}", rank, regularisation,
             *(squared_error(predict(fit(known, seed, rank, regularisation), judged)) for known, judged in rounds))
            for rank, regularisation in SETTINGS]
    best = min(rows, key=lambda row: (row[3] is None, row[3] or 0.0, row[1], -row[2]))
    rows.append(("hotel_mean", None, None, *(squared_error(hotel_means(*data)) for data in rounds)))
    return rated.sparkSession.createDataFrame(
        [(*row[:4], row is best, row[4], scored_rows) for row in rows],
        "setting string, rank int, regularisation double, validation_rmse double, selected boolean, test_rmse double, scored_rows long")
