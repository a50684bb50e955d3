"""Numbers estimated from texts by a linear model that never saw the row itself."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.session import materialize

FOLDS = 3
FEATURES = 1 << 16
LOWEST, HIGHEST = 0.0, 10.0


def word_model() -> Pipeline:
    """Weighted hashed words of unit length, and a linear regression on them."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES, binary=True),
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
        LinearRegression(labelCol="label", predictionCol="estimate", regParam=0.02, maxIter=40, standardization=False)])


def cross_fitted_scores(rows: DataFrame, key: str, score: str, text: str) -> DataFrame:
    """Add ``text_score``, between 0 and 10, estimated from the words of ``text`` alone.

    Rows fall into folds by a hash of ``key``. Each fold is scored by a model
    of the other folds, so a row's own score never reaches its estimate. Rows
    with a score from 0 to 10 serve for fitting. Where the other folds have
    none, the estimate is the mean score of all other rows, or NULL without any.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    label = F.when(F.col(score).between(LOWEST, HIGHEST), F.col(score))
    prepared = materialize(rows.select(key, score, label.alias("label"), words.alias("words"),
                                       F.pmod(F.xxhash64(key), F.lit(FOLDS)).alias("fold")), "scored-texts")
    usable = prepared.where(F.col("label").isNotNull())
    totals = {r.fold: (r.n, r.total) for r in usable.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("total")).collect()}
    scored = []
    for fold in range(FOLDS):
        part = prepared.where(F.col("fold") == fold)
        if any(other != fold for other in totals):
            model = word_model().fit(usable.where(F.col("fold") != fold))
            estimate = F.least(F.greatest("estimate", F.lit(LOWEST)), F.lit(HIGHEST))
            scored.append(model.transform(part).select(key, score, estimate.alias("text_score")))
        else:
            n, total = totals.get(fold, (0, 0.0))
            others = F.lit(n) - F.col("label").isNotNull().cast("int")
            mean = (F.lit(total) - F.coalesce("label", F.lit(0.0))) / F.nullif(others, F.lit(0))
            scored.append(part.select(key, score, mean.alias("text_score")))
    return reduce(DataFrame.unionByName, scored)
