import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from stayscope.operators.similarity import approx_top_k
from stayscope.plans import insight
from stayscope.plans.inputs import Inputs


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_reviewers_within_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    named = Inputs(spark, base).hotel_reviews.where(F.col("reviewer_name").isNotNull())
    exact = {r.hotel_id: r.n for r in named.groupBy("hotel_id")
             .agg(F.countDistinct("pseudo_user_id").alias("n")).collect()}
    est = {r.hotel_id: r.guest_estimate for r in insight.approx_distinct_reviewers(spark, base).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[h] - n) / n for h, n in exact.items()]
    assert all(est[h] == n for h, n in exact.items() if n <= 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_score_quantiles_within_rank_bounds(spark, sf01):
    scored = Inputs(spark, sf01).hotel_reviews.where(F.col("score_value").isNotNull())
    values = {}
    for r in scored.select("hotel_id", "score_value").collect():
        values.setdefault(r.hotel_id, []).append(r.score_value)
    got = {r.hotel_id: r for r in insight.approx_score_quantiles(spark, sf01).collect()}
    assert got.keys() == values.keys()
    for h, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[h].scored_count == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[h][col]]
            assert any(abs(r - target) <= slack for r in ranks), (h, col)


def test_level_top_words_exact(spark, sf01):
    inputs = Inputs(spark, sf01)
    from stayscope.plans.reviews import level_polarity
    toks = insight.review_tokens(inputs, level_polarity(inputs.hotel_reviews))
    counts = {}
    for r in toks.select("polarity", "tokens").collect():
        for t in r.tokens:
            counts[(r.polarity, t)] = counts.get((r.polarity, t), 0) + 1
    got = insight.approx_top_words(spark, sf01).collect()
    for pol in ("high", "low"):
        mine = sorted((r for r in got if r.polarity == pol), key=lambda r: r.rank)
        want = sorted(((w, c) for (p, w), c in counts.items() if p == pol), key=lambda x: (-x[1], x[0]))[:100]
        assert [(r.word, r.count_estimate) for r in mine] == want


def test_neighbours_of_a_large_catalogue(spark):
    """Recall and exact similarities on 10,000 made-up hotels, against all pairs in NumPy."""
    rng = np.random.default_rng(5)
    hotels, terms, words, k = 10_000, 3_000, 12, 5
    # Each hotel takes most words from one of 400 places and the rest from anywhere.
    places = rng.integers(0, terms, (400, 25))
    place = rng.integers(0, len(places), hotels)
    vectors = np.zeros((hotels, terms), np.float32)
    for hotel in range(hotels):
        own = rng.choice(places[place[hotel]], words - 4)
        vectors[hotel, np.concatenate([own, rng.integers(0, terms, 4)])] = rng.uniform(0.5, 2, words)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, columns = vectors.nonzero()
    postings = spark.createDataFrame(pd.DataFrame({
        "hotel_id": rows, "term": columns.astype(str), "weight": vectors[rows, columns].astype(float)}))
    found = approx_top_k(postings, postings.select("hotel_id"), "hotel_id", "similar_id", k).toPandas()

    assert len(found) == hotels * k and (found.hotel_id != found.similar_id).all()
    exact = np.einsum("ij,ij->i", vectors[found.hotel_id], vectors[found.similar_id])
    assert np.abs(exact - found.similarity).max() < 1e-5
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -1)
    nearest = np.argpartition(-similarity, k, axis=1)[:, :k]
    wanted = {(hotel, other) for hotel in range(hotels) for other in nearest[hotel]}
    recall = len(wanted & set(zip(found.hotel_id, found.similar_id))) / len(wanted)
    assert recall >= 0.9, recall
