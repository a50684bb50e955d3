"""Cosine similarity over postings, exact for given pairs and approximate for nearest neighbours.

Vectors are L2-normalised postings, so the cosine of two vectors is the sum
of weight products over their shared terms: an equi-join on the term and a
sum per pair. Pairs with no shared term are absent (similarity 0).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.session import materialize

RANK_DIGITS = 6


def cosine(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Similarity of every pair sharing a term: (left_key, right_key, similarity)."""
    lhs = left.select(F.col(left_key).alias("_l"), "term", F.col("weight").alias("_wl"))
    rhs = right.select(F.col(right_key).alias("_r"), "term", F.col("weight").alias("_wr"))
    return (lhs.join(rhs, "term").groupBy(F.col("_l").alias(left_key), F.col("_r").alias(right_key))
            .agg(F.least(F.sum(F.col("_wl") * F.col("_wr")), F.lit(1.0)).alias("similarity")))


def rank_key(similarity: Column) -> Column:
    return F.round(similarity, RANK_DIGITS)


# ---------------------------------------------------------------------------
# Approximate nearest neighbours for catalogues too large for all pairs.

# One item in so many is a pivot, up to a bound that keeps them in one block.
ITEMS_PER_PIVOT = 16
MOST_PIVOTS = 4096
PIVOTS_PER_ITEM = 16


def approx_top_k(postings: DataFrame, items: DataFrame, key: str, item: str, k: int) -> DataFrame:
    """Approximate k most similar other items, each with its exact cosine.

    A bounded sample of items serves as pivots. Every item joins the groups of
    the pivots that it resembles most, and is compared exactly with all members
    of these groups, so its vector is sent once per group and not once per
    candidate. What an average item has in common with a pivot does not count
    as resemblance; otherwise long documents would attract everything. Items
    that find nothing similar in their groups are compared with all others.
    """
    from stayscope.operators.blocks import blocked_top_k, nearest_pivots, numbered_terms, top_k_in_groups, vectors

    rows = vectors(postings, items, key, numbered_terms(postings))
    n_items = rows.count()
    pivots = rows.orderBy(F.xxhash64(key), key).limit(min(MOST_PIVOTS, math.ceil(n_items / ITEMS_PER_PIVOT)))
    means = postings.groupBy("term").agg((F.sum("weight") / max(n_items, 1)).alias("_mean"))
    usual = (postings.join(pivots.select(key), key, "left_semi").join(means, "term")
             .groupBy(key).agg(F.sum(F.col("weight") * F.col("_mean")).alias("usual")))
    pivots = materialize(pivots.join(usual, key, "left").fillna(0.0, ["usual"]), "pivots")
    groups = materialize(nearest_pivots(rows, pivots, key, "pivot", PIVOTS_PER_ITEM), "pivot-groups")
    found = materialize(top_k_in_groups(rows, groups, key, item, "pivot", k), "neighbours")

    shared = postings.join(postings.groupBy("term").count().where("count > 1"), "term", "left_semi")
    alone = materialize(shared.select(key).distinct().join(found.where("similarity > 0"), key, "left_anti"), "alone")
    if alone.isEmpty():
        return found
    return found.join(alone, key, "left_anti").unionByName(blocked_top_k(postings, items, key, item, k, owners=alone))
