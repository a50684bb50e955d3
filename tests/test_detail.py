import pytest

from stayscope.plans import detail, insight, search
from stayscope.plans.catalogue import lenient_profile, strict_profile
from tests.conftest import assert_same, duck


def test_detail_cards_carry_their_parts(spark, sf01):
    cards = {r.hotel_id: r for r in detail.hotel_detail(spark, sf01).collect()}
    profile = {r.hotel_id: r for r in lenient_profile(spark, sf01).collect()}
    assert cards.keys() == profile.keys()
    similar = search.similar_hotels(spark, sf01).toPandas()
    top = insight.top_reviews(spark, sf01).toPandas()
    for h, card in cards.items():
        assert [s.aspect for s in card.scores] == ["total_score", "location", "cleanliness", "service",
                                                  "facilities", "value_for_money"]
        assert all(s["class"] in ("HIGH", "MEDIUM", "LOW") for s in card.scores)
        assert card.scores[0].score == profile[h].total_score
        assert [r.review_id for r in card.top_reviews] == \
            top[top.hotel_id == h].sort_values("rank").review_id.tolist()
        assert [s.hotel_id for s in card.similar] == \
            similar[similar.hotel_id == h].sort_values("rank").similar_id.tolist()
        assert all(s.hotel_name for s in card.similar)


def test_recommended_cards_compare_hotels_of_their_own_page(spark, sf01):
    profile = {r.hotel_id: r for r in strict_profile(spark, sf01).collect()}
    cards = {r.hotel_id: r for r in detail.recommended_hotel_detail(spark, sf01).collect()}
    assert cards.keys() == profile.keys()
    corpus = {h for h, r in profile.items() if r.comments_count is not None and r.comments_count > 5}
    for h, card in cards.items():
        assert len(card.similar) == (min(5, len(corpus) - 1) if h in corpus else 0)
        assert {s.hotel_id for s in card.similar} <= corpus - {h}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stop_list_as_stored(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(detail.load_stopwords(spark, base), duck(base, detail.LOAD_STOPWORDS_SQL))
