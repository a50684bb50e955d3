import pytest

from stayscope.plans import insight as jobs
from tests.conftest import assert_same, duck, same_values

CASES = [
    (jobs.aspect_means, jobs.ASPECT_MEANS_SQL),
    (jobs.hotel_vs_all, jobs.HOTEL_VS_ALL_SQL),
    (jobs.count_by_nationality, jobs.COUNT_BY_NATIONALITY_SQL),
    (jobs.count_by_group, jobs.COUNT_BY_GROUP_SQL),
    (jobs.count_by_room_type, jobs.COUNT_BY_ROOM_TYPE_SQL),
    (jobs.count_by_score_level, jobs.COUNT_BY_SCORE_LEVEL_SQL),
    (jobs.count_by_score, jobs.COUNT_BY_SCORE_SQL),
    (jobs.monthly_avg_score, jobs.MONTHLY_AVG_SCORE_SQL),
    (jobs.monthly_review_volume, jobs.MONTHLY_REVIEW_VOLUME_SQL),
    (jobs.segment_monthly_trends, jobs.SEGMENT_MONTHLY_TRENDS_SQL),
    (jobs.top_reviews, jobs.TOP_REVIEWS_SQL),
    (jobs.hotel_scorecard, jobs.HOTEL_SCORECARD_SQL),
    (jobs.hotel_score_drift, jobs.HOTEL_SCORE_DRIFT_SQL),
    (jobs.lookup_hotel, jobs.LOOKUP_HOTEL_SQL),
    (jobs.review_language_mix, jobs.REVIEW_LANGUAGE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_insight_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base, sql))


def test_insight_table_equals_its_parts(spark, sf01):
    table = jobs.hotel_insight(spark, sf01).toPandas()
    by_panel = {p: g for p, g in table.groupby("panel")}
    nat = jobs.count_by_nationality(spark, sf01).toPandas()
    got = sorted(zip(by_panel["nationality"].hotel_id, by_panel["nationality"].label, by_panel["nationality"].value))
    assert got == sorted(zip(nat.hotel_id, nat.value, nat.review_count.astype(float)))
    vol = jobs.monthly_review_volume(spark, sf01).toPandas()
    got = sorted(zip(by_panel["monthly_volume"].hotel_id, by_panel["monthly_volume"].label,
                     by_panel["monthly_volume"].value))
    assert got == sorted(zip(vol.hotel_id, vol.month.astype(str), vol.review_count.astype(float)))
    kw = jobs.level_keywords(spark, sf01).toPandas()
    for pol in ("high", "low"):
        part = by_panel.get(f"keywords_{pol}")
        mine = sorted(zip(part.hotel_id, part.label, part.value)) if part is not None else []
        sub = kw[kw.polarity == pol]
        assert mine == sorted(zip(sub.hotel_id, sub.word, sub["count"].astype(float)))
    score = by_panel["score"]
    assert all(len(lbl.split(".")[1]) == 1 for lbl in score.label)
    assert table[table.panel != "vs_all"].series.isna().all()
    vs = by_panel["vs_all"]
    assert (vs.groupby("hotel_id").size() == 10).all()


def test_pick_insights_follow_resolved_picks(spark, sf01):
    picks = jobs.lookup_hotel(spark, sf01).toPandas()
    rows = jobs.pick_insights(spark, sf01).toPandas()
    assert set(rows.pick_id) <= set(picks.pick_id)
    table = jobs.hotel_insight(spark, sf01).toPandas()
    for p in picks.itertuples():
        mine = rows[rows.pick_id == p.pick_id]
        theirs = table[table.hotel_id == p.hotel_id]
        assert len(mine) == len(theirs)


def test_keyword_trends_follow_words_by_month(spark, sf01):
    """Against counts in plain Python over the tokens of each review."""
    from collections import Counter, defaultdict

    from pyspark.sql import functions as F

    from stayscope.operators.tokens import tokenize_reviews
    from stayscope.plans.inputs import Inputs
    from stayscope.plans.reviews import level_polarity

    inputs = Inputs(spark, sf01)
    tagged = level_polarity(inputs.hotel_reviews).where(F.col("body").isNotNull())
    total, dated = defaultdict(Counter), defaultdict(Counter)
    for r in tokenize_reviews(tagged, "body", inputs.full_lexicon, inputs.stopwords).collect():
        total[r.hotel_id, r.polarity].update(r.tokens)
        if r.review_day:
            for word in r.tokens:
                dated[r.hotel_id, r.polarity, word][r.review_day.year * 12 + r.review_day.month - 1] += 1
    want = set()
    for (hotel, polarity), counts in total.items():
        for rank, (word, _) in enumerate(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10], 1):
            months = dated[hotel, polarity, word]
            want |= {(hotel, polarity, rank, word, m, months[m]) for m in (range(min(months), max(months) + 1) if months else ())}
    got = [(r.hotel_id, r.polarity, r["rank"], r.word, r.month.year * 12 + r.month.month - 1, r["count"])
           for r in jobs.keyword_trends(spark, sf01).collect()]
    assert len(got) == len(want) and set(got) == want


def _top_tokens(reviews, group, k=10):
    """The k most frequent tokens of each group, counted in plain Python."""
    from collections import Counter, defaultdict

    counts = defaultdict(Counter)
    for r in reviews:
        counts[tuple(r[g] for g in group)].update(r.tokens)
    return {(*key, rank, word, n) for key, words in counts.items()
            for rank, (word, n) in enumerate(sorted(words.items(), key=lambda item: (-item[1], item[0]))[:k], 1)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_words_are_counted_per_hotel_and_polarity(spark, request, folder):
    from stayscope.plans.inputs import Inputs
    from stayscope.plans.reviews import HIGH_LEVEL, LOW_LEVEL

    base = request.getfixturevalue(folder)
    inputs = Inputs(spark, base)
    reviews = [r for r in jobs.review_tokens(inputs, inputs.hotel_reviews).collect() if r.tokens]
    got = {(r.hotel_id, r["rank"], r.word, r["count"]) for r in jobs.top_words(spark, base).collect()}
    assert got == _top_tokens(reviews, ["hotel_id"])
    for polarity, level in (("high", HIGH_LEVEL), ("low", LOW_LEVEL)):
        got = {(r.hotel_id, r["rank"], r.word, r["count"])
               for r in jobs.level_keywords(spark, base).collect() if r.polarity == polarity}
        assert got == _top_tokens([r for r in reviews if r.score_level == level], ["hotel_id"])


def test_insight_panels_equal_the_single_breakdowns(spark, odd):
    table = jobs.hotel_insight(spark, odd).toPandas()

    def panel(name):
        part = table[table.panel == name]
        return sorted(zip(part.hotel_id, part.label, part.value.fillna(-1)))

    for name, job in (("nationality", jobs.count_by_nationality), ("group", jobs.count_by_group),
                      ("room_type", jobs.count_by_room_type), ("score_level", jobs.count_by_score_level)):
        want = job(spark, odd).toPandas()
        assert panel(name) == sorted(zip(want.hotel_id, want.value, want.review_count.astype(float)))
    score = jobs.count_by_score(spark, odd).toPandas()
    assert panel("score") == sorted(zip(score.hotel_id, score.score.map("{:.1f}".format), score.review_count.astype(float)))
    means = jobs.monthly_avg_score(spark, odd).toPandas()
    want = sorted(zip(means.hotel_id, means.month.astype(str), means.avg_score.fillna(-1)))
    assert same_values(tuple(panel("monthly_avg")), tuple(want))
