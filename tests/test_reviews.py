import datetime as dt

import pytest

from stayscope import schemas
from stayscope.plans import reviews as jobs
from stayscope.plans.inputs import Inputs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.load_reviews, jobs.LOAD_REVIEWS_SQL),
    (jobs.parse_review_dates, jobs.PARSE_REVIEW_DATES_SQL),
    (jobs.clean_titles, jobs.CLEAN_TITLES_SQL),
    (jobs.derive_user_key, jobs.DERIVE_USER_KEY_SQL),
    (jobs.complete_reviews, jobs.COMPLETE_REVIEWS_SQL),
    (jobs.keep_valid_hotel_reviews, jobs.KEEP_VALID_HOTEL_REVIEWS_SQL),
    (jobs.filter_by_level, jobs.FILTER_BY_LEVEL_SQL),
    (jobs.distinct_users, jobs.DISTINCT_USERS_SQL),
    (jobs.review_quality_report, jobs.REVIEW_QUALITY_REPORT_SQL),
    (jobs.reviewer_activity, jobs.REVIEWER_ACTIVITY_SQL),
    (jobs.review_history, jobs.REVIEW_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base, sql))


def test_reviews_of_unknown_hotels_are_also_quarantined(spark, odd, tmp_path):
    inputs = Inputs(spark, odd)
    current = jobs.publish_reviews(inputs, str(tmp_path)).toPandas()
    known = {r.hotel_id for r in inputs.catalogue.collect()}
    listed = spark.read.parquet(str(tmp_path / "quarantine")).toPandas()
    want = {r.review_id for r in current.itertuples() if r.hotel_id not in known}
    assert want and sorted(listed.review_id) == sorted(want)


def test_a_restored_text_is_a_third_version(spark):
    """Made-up crawls of one review: edited, restored, and seen again unchanged."""
    def crawl(body, day):
        return (1, 5, "An", None, None, None, "8", None, "t", body, None, dt.datetime(2024, 1, day))

    crawls = spark.createDataFrame([crawl("a", 1), crawl("b", 2), crawl("b", 2), crawl("a", 3), crawl("a", 4)], schemas.HOTEL_COMMENTS)
    got = [(r.version, r.body, r.changed, r.valid_from.day, r.valid_to and r.valid_to.day, r.last_seen_at.day)
           for r in jobs.versions(crawls).orderBy("version").collect()]
    assert got == [(1, "a", [], 1, 2, 1), (2, "b", ["body"], 2, 3, 2), (3, "a", ["body"], 3, None, 4)]
