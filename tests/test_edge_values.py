"""Values that real tables rarely hold, with results worked out by hand."""

import os

from pyspark.sql import functions as F

from stayscope.functions.scores import lenient_score, strict_score
from stayscope.functions.text import segment
from stayscope.plans import insight, search
from stayscope.plans.inputs import Inputs


def values(spark, text, column):
    return spark.createDataFrame([(text,)], "text string").select(column).first()[0]


def test_scores_with_unusual_spaces(spark):
    text = F.col("text")
    assert values(spark, "8,5\n", strict_score(text)) is None
    assert values(spark, "8,5", strict_score(text)) == 8.5
    assert values(spark, "\xa08,5\u2003", lenient_score(text)) == 8.5


def test_no_break_space_separates_syllables(spark):
    assert values(spark, "Bãi\xa0đỗ xe\xa0!", segment(F.col("text"), ["bãi đỗ"])) == ["Bãi_đỗ", "xe", "!"]


def test_mean_of_huge_scores(spark, odd):
    catalogue = Inputs(spark, odd).catalogue.withColumn("location", F.lit("1e30"))
    row = insight.aspect_means_of(catalogue).first()
    assert abs(row["location"] / 1e30 - 1) < 1e-9 and 0 < row["service"] < 10


def test_neighbours_of_picks_equal_those_of_all_hotels(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    near = search.similar_hotels(spark, base)
    names = Inputs(spark, base).catalogue.selectExpr("hotel_id AS similar_id", "hotel_name AS similar_name")
    picks = insight.lookup_hotel(spark, base).select("pick_id", "hotel_id")
    key = lambda row: (row.pick_id, row.hotel_id, row.rank, row.similar_id, row.similar_name, round(row.similarity, 9))
    expected = sorted(map(key, picks.join(near, "hotel_id").join(names, "similar_id").collect()))
    assert sorted(map(key, search.pick_similar_hotels(spark, base).collect())) == expected and expected


def test_similarities_stay_within_one(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    assert search.pairwise_similarity(spark, base).where("similarity > 1 OR similarity <= 0").isEmpty()


def test_searched_words_by_hand(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    inputs = Inputs(spark, base)
    searches, hotels = {}, {}
    for row in search.query_tokens(inputs.raw("search_queries"), search.COSINE_SIMILARITY, inputs).collect():
        for word in set(row.tokens):
            searches.setdefault(word, []).append(row.submitted_at)
    for row in search.tokenize_words(spark, base).collect():
        for word in set(row.tokens):
            hotels[word] = hotels.get(word, 0) + 1
    found = {r.word: (r.search_count, r.hotel_count, r.last_searched_at) for r in search.search_term_coverage(spark, base).collect()}
    assert found == {word: (len(times), hotels.get(word, 0), max(times)) for word, times in searches.items()}
