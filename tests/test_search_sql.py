import pytest

from stayscope.plans import search as jobs
from tests.conftest import assert_same, duck

NAMES = ["term_counts", "build_vocabulary", "tfidf_smooth", "vectorize_queries", "query_similarity",
         "pairwise_similarity", "search_smooth", "similar_hotels", "similar_hotels_by_city", "tokenize_words", "remove_stopwords"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cosine_search_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), duck(base, getattr(jobs, name.upper() + "_SQL")))
