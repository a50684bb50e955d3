"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

Follow-the-regularised-leader learning keeps one learning rate per feature and
sets the weights of uninformative features to exactly zero, so that the model
stays small enough to send to every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.inputs import id_remainder, id_share, read_text_table

FEATURE_BITS = 20
SAMPLE_ROWS = 16_000
WORDS = re.compile(r"\w+")
BIGRAM, SKIPGRAM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_features(text: str | None) -> np.ndarray:
    """Hashed words, word pairs and pairs with one word between, once each, in a table of 2^20 features."""
    words = WORDS.findall((text or "").lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (hashes[:-1] * BIGRAM) ^ hashes[1:]
    skips = (hashes[:-2] * SKIPGRAM) ^ hashes[2:]
    return np.unique(np.concatenate([hashes, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal logistic regression over sets of present features."""

    def __init__(self, rate: float = 1.0, smoothing: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[features], self.n[features]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        features = np.append(features, 1 << FEATURE_BITS)  # the last feature is always present
        weights = self.weights(features)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        squares = self.n[features]
        self.z[features] += gradient - (np.sqrt(squares + gradient ** 2) - np.sqrt(squares)) / self.rate * weights
        self.n[features] = squares + gradient ** 2


def fit_toxicity(labelled: DataFrame, epochs: int = 6) -> np.ndarray:
    """Weights learned from rows of (``doc_id``, ``text``, ``toxic``), all zero for an empty table.

    The rows are a bounded sample (see ``labelled_sample``), so one task learns
    from them in a fixed order; only non-zero weights come back.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(row.doc_id, text_features(row.text), row.toxic) for batch in batches for row in batch.itertuples()]
        model, order = FollowTheLeader(), np.random.default_rng(0)
        rows.sort(key=lambda row: row[0])
        for _ in range(epochs):
            for index in order.permutation(len(rows)):
                model.learn(*rows[index][1:])
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": used, "weight": weights[used]})

    found = labelled.select("doc_id", "text", "toxic").repartition(1).mapInPandas(learn, "feature long, weight double").toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[found.feature.to_numpy(np.int64)] = found.weight
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of about ``rows`` labelled documents, chosen by a hash of their id.

    The chosen labels are few by construction, so they go to the texts and no
    text is shuffled.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = known.filter(id_share("doc_id") < rows / max(1, known.count()))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_of(text: Column | str, weights: np.ndarray) -> Column:
    """Probability, from 0 to 1, that a text is toxic; a null text scores like an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(weights.astype(np.float32))

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = shared.value
        for texts in batches:
            sums = np.array([weights[text_features(text)].sum() for text in texts]) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, is held out from learning."""
    docs, labels = read_text_table(spark, base, "documents"), read_text_table(spark, base, "labels")
    held_out = id_remainder("doc_id", 5) == 0
    weights = fit_toxicity(labelled_sample(docs, labels.filter(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
