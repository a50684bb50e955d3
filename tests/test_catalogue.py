import pytest

from stayscope.plans import catalogue as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.parse_scores_lenient, jobs.PARSE_SCORES_LENIENT_SQL),
    (jobs.parse_scores_strict, jobs.PARSE_SCORES_STRICT_SQL),
    (jobs.drop_unscored, jobs.DROP_UNSCORED_SQL),
    (jobs.require_all_scores, jobs.REQUIRE_ALL_SCORES_SQL),
    (jobs.impute_median, jobs.IMPUTE_MEDIAN_SQL),
    (jobs.classify_scores, jobs.CLASSIFY_SCORES_SQL),
    (jobs.filter_min_reviews, jobs.FILTER_MIN_REVIEWS_SQL),
    (jobs.lenient_profile, jobs.LENIENT_PROFILE_SQL),
    (jobs.strict_profile, jobs.STRICT_PROFILE_SQL),
    (jobs.build_content, jobs.BUILD_CONTENT_SQL),
    (jobs.load_hotel_catalogue, jobs.LOAD_HOTEL_CATALOGUE_SQL),
    (jobs.distinct_hotel_names, jobs.DISTINCT_HOTEL_NAMES_SQL),
    (jobs.duplicate_hotel_names, jobs.DUPLICATE_HOTEL_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_catalogue_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base, sql))
