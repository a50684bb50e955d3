from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stayscope.operators.text_regression import cross_fitted_scores
from stayscope.plans import guests as jobs
from stayscope.plans.inputs import Inputs
from stayscope.plans.insight import review_tokens
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_hotels_that_share_guests_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(jobs.also_reviewed_hotels(spark, base), duck(base, jobs.ALSO_REVIEWED_HOTELS_SQL))


def test_guest_with_many_hotels_is_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jobs, "HOTEL_BLOCK", 4)
    stays = spark.createDataFrame([("a", h) for h in range(30)] + [("b", h) for h in (3, 7)], "guest string, hotel_id long")
    got = {(r.hotel_id, r.also_id): r.common_guests for r in jobs.common_guests(stays).collect()}
    assert got == {(x, y): 2 if {x, y} == {3, 7} else 1 for x in range(30) for y in range(30) if x != y}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_score_drivers_match_plain_means(spark, request, folder):
    base = request.getfixturevalue(folder)
    inputs = Inputs(spark, base)
    scored = inputs.hotel_reviews.where(F.col("score_value").isNotNull() & F.col("body").isNotNull())
    hotels, words = defaultdict(list), defaultdict(list)
    for r in scored.select("hotel_id", "score_value").collect():
        hotels[r.hotel_id].append(r.score_value)
    usual = {h: sum(v) / len(v) for h, v in hotels.items()}
    for r in review_tokens(inputs, scored).collect():
        for word in set(r.tokens):
            words[word].append((r.hotel_id, r.score_value))
    got = {r.word: tuple(r)[1:] for r in jobs.score_drivers(spark, base).collect()}
    assert got.keys() == words.keys()
    for word, uses in words.items():
        want = (len(uses), len({h for h, _ in uses}), sum(s for _, s in uses) / len(uses), sum(usual[h] for h, _ in uses) / len(uses))
        assert got[word] == pytest.approx(want)


def test_text_scores_beat_the_mean_on_unseen_reviews(spark, sf01):
    got = jobs.text_scores(spark, sf01).toPandas()
    assert got.review_id.is_unique and got.text_score.between(0, 10).all()
    fit = got[got.score_value.between(0, 10)]
    assert (fit.gap ** 2).mean() ** 0.5 <= 0.9 * fit.score_value.std()


def test_own_score_never_reaches_the_estimate(spark):
    """Made-up texts: estimates stay when the row's own score changes; few or no scores give a mean or NULL."""
    def estimates(data):
        rows = spark.createDataFrame(data, "id long, score double, text string")
        return {r.id: r.text_score for r in cross_fitted_scores(rows, "id", "score", "text").collect()}

    data = [(i, 9.0 if i % 2 else 3.0, "clean quiet room" if i % 2 else "dirty loud room") for i in range(40)]
    before = estimates(data)
    assert before[1] > before[0] + 2
    assert estimates([(0, 10.0, data[0][2])] + data[1:])[0] == pytest.approx(before[0])
    assert estimates([(1, 8.0, "good"), (2, None, "bad"), (3, 99.0, "odd")]) == {1: None, 2: 8.0, 3: 8.0}
    assert estimates([]) == {}
