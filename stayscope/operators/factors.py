"""The best items for every user of a factor model, ranked in a total order.

The score of an item for a user is the dot product of their factor vectors, so
it is at most the product of the vectors' lengths. Items are taken in blocks,
longest vectors first. A user whose list cannot improve any more is passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.operators.ranking import global_positions
from stayscope.session import materialize

# Items sent to every task at once; more of them take more passes over the users.
ITEM_BLOCK = 100_000
# Scores that a task holds at once.
HELD_SCORES = 4_000_000
LISTS = "id int, features array<float>, items array<int>, scores array<float>"


def length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def dot_products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Scores of all items for all users; equal vectors get equal scores wherever they stand."""
    total = np.zeros((len(users), len(items)))
    for factor in range(items.shape[1]):
        total += users[:, factor, None] * items[None, :, factor]
    return total.astype(np.float32)


def improve_lists(ids: np.ndarray, vectors: np.ndarray, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Update each user's list of at most ``k`` items with a block of items."""
    longest = float(np.sqrt((vectors ** 2).sum(axis=1)).max()) * (1 + 1e-5)
    rows = max(1, HELD_SCORES // len(ids))

    def improve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), rows):
                part = frame.iloc[start:start + rows].reset_index(drop=True)
                users = np.stack(part["features"]).astype(np.float64)
                bound = np.sqrt((users ** 2).sum(axis=1)) * longest
                items, scores = list(part["items"]), list(part["scores"])
                chosen = [row for row, known in enumerate(scores) if len(known) < k or bound[row] >= known[-1]]
                if chosen:
                    found = dot_products(users[chosen], vectors)
                    last = min(k, len(ids)) - 1
                    least = -np.partition(-found, last, axis=1)[:, last]
                    for row, new, bar in zip(chosen, found, least):
                        best = np.flatnonzero(new >= bar)
                        both = np.concatenate([items[row], ids[best]]), np.concatenate([scores[row], new[best]])
                        order = np.lexsort((both[0], -both[1]))[:k]
                        items[row], scores[row] = both[0][order].astype(np.int32), both[1][order].astype(np.float32)
                yield part.assign(items=items, scores=scores)

    return improve


def best_items(users: DataFrame, items: DataFrame, k: int, item_block: int = ITEM_BLOCK) -> DataFrame:
    """(``id``, ``rank``, ``item``, ``score``): the ``k`` items with the highest scores for each user.

    ``users`` and ``items`` hold ``id`` and ``features``. Items of equal score
    rank by id, at the last place too.
    """
    empty = [F.array().cast("array<int>").alias("items"), F.array().cast("array<float>").alias("scores")]
    lists = users.select(F.col("id").cast("int"), F.col("features").cast("array<float>"), *empty)
    placed = global_positions(items.select("id", "features"), [length("features").desc(), F.col("id")], "place")
    blocks = -(-placed.count() // item_block) if k > 0 else 0
    for block in range(blocks):
        held = placed.where(F.floor((F.col("place") - 1) / item_block) == block).toPandas()
        vectors = np.stack(held["features"]).astype(np.float64)
        lists = lists.mapInPandas(improve_lists(held["id"].to_numpy(), vectors, k), LISTS)
        if block < blocks - 1:
            lists = materialize(lists, "item-lists")
    return lists.select("id", F.posexplode(F.arrays_zip("items", "scores"))).select(
        "id", (F.col("pos") + 1).alias("rank"), F.col("col.items").alias("item"), F.col("col.scores").alias("score"))
