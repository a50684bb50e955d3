import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.plans import reviews as review_jobs
from stayscope.plans import search, streams
from stayscope.plans.inputs import Inputs
from stayscope.plans.insight import monthly
from stayscope.sources.reviews import RAW_COLUMNS
from stayscope.streaming.reviews import ReviewIngest, table_stream
from stayscope.streaming.search import SearchAnswers
from stayscope.streaming.store import ReviewStore
from stayscope.streaming.volume import MonthlyVolume
from tests.conftest import same_values, rows


def _raw(spark, data):
    return spark.createDataFrame(data, schemas.HOTEL_COMMENTS)


def _row(review_id, body, day):
    # Made-up review rows for the merge rules.
    return (review_id, 1, "An", "VN", "Couple", "Double", "8,0", "Rất tốt", "t", body,
            "1 tháng 1 2024", dt.datetime(2024, 1, day))


def test_store_keeps_latest_crawl_whatever_the_order(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "store"))
    newer = [_row(1, "edited", 20), _row(2, "only", 5)]
    older = [_row(1, "first", 10)]
    store.merge(_raw(spark, newer))
    store.merge(_raw(spark, older))
    store.merge(_raw(spark, newer))
    got = {r.review_id: r.body for r in store.current().collect()}
    assert got == {1: "edited", 2: "only"}
    store.compact()
    store.merge(_raw(spark, [_row(2, "newest", 21)]))
    assert {r.review_id: r.body for r in store.current().collect()} == {1: "edited", 2: "newest"}


def test_stopped_merges_lose_nothing(spark, odd, tmp_path):
    """Stops after part of a month was stored, and before a compacted version was complete."""
    raw = Inputs(spark, odd).raw("hotel_comments").select(*RAW_COLUMNS)
    store = ReviewStore(spark, str(tmp_path / "upsert" / "target"))
    store.merge(raw.where("review_id % 3 = 0"))
    raw.limit(5).write.parquet(f"{store.path}/v1")
    merged = streams.merge_monthly_crawls(spark, raw, str(tmp_path / "upsert"))
    merged.compact()
    want = Inputs(spark, odd).raw("hotel_comments").groupBy("review_id").agg(F.max("crawled_at").alias("crawled_at"))
    cols = ["review_id", "crawled_at"]
    assert rows(merged.current().toPandas(), cols) == rows(want.toPandas(), cols)


def test_stream_without_answerable_query(spark, data_root, tmp_path):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    answers = SearchAnswers(inputs, str(tmp_path / "answers"))
    assert answers.answers().count() == 0
    answers.apply(inputs.raw("search_queries").withColumn("top_k", F.lit(0)), 0)
    assert answers.answers().count() == 0


def _landing(spark, odd, folder, months):
    """Split the review table into one file per crawl month, oldest first."""
    table = pq.read_table(os.path.join(odd, "hotel_comments.parquet"))
    month = pc.strftime(table["crawled_at"], format="%Y-%m")
    names = sorted(set(month.to_pylist()))
    os.makedirs(folder, exist_ok=True)
    for m in names[:months] if months else names:
        part = table.filter(pc.equal(month, m))
        pq.write_table(part, os.path.join(folder, f"{m}.parquet"))
    return len(names)


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    total = _landing(spark, odd, landing, 3)
    inputs = Inputs(spark, odd)
    ingest = ReviewIngest(spark, str(tmp_path / "ingest"), inputs.catalogue)
    ingest.run(table_stream(spark, landing, schemas.HOTEL_COMMENTS, max_files=1)).awaitTermination()
    _landing(spark, odd, landing, total)
    again = ReviewIngest(spark, str(tmp_path / "ingest"), inputs.catalogue)
    again.run(table_stream(spark, landing, schemas.HOTEL_COMMENTS, max_files=2)).awaitTermination()
    got = again.current_reviews()
    want = review_jobs.load_reviews(spark, odd)
    cols = schemas.CURRENT_REVIEW_COLUMNS
    assert same_values(tuple(rows(got.toPandas(), cols)), tuple(rows(want.toPandas(), cols)))
    unknown = want.join(inputs.catalogue, "hotel_id", "left_anti")
    listed = spark.read.parquet(again.quarantine).select("review_id").distinct()
    assert {r.review_id for r in unknown.collect()} <= {r.review_id for r in listed.collect()}


def test_monthly_volume_restarts_without_counting_twice(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    total = _landing(spark, odd, landing, 3)
    inputs = Inputs(spark, odd)
    for files in (1, 2):
        volume = MonthlyVolume(spark, str(tmp_path / "volume"), inputs.catalogue)
        volume.run(table_stream(spark, landing, schemas.HOTEL_COMMENTS, max_files=files)).awaitTermination()
        _landing(spark, odd, landing, total)
    want = monthly(inputs.hotel_reviews).where(F.col("review_count") > 0)
    cols = ["hotel_id", "month", "review_count"]
    assert rows(volume.counts().toPandas(), cols) == rows(want.toPandas(), cols)


def test_monthly_volume_follows_moved_reviews(spark, sf01, tmp_path):
    """Made-up crawls: a later one moves the review, an older one and a copy change nothing."""
    catalogue = spark.createDataFrame([(1,), (2,)], "hotel_id long")
    landing = tmp_path / "landing"
    volume = MonthlyVolume(spark, str(tmp_path / "volume"), catalogue)
    assert volume.counts().count() == 0

    def crawl(hotel, date, day):
        return (7, hotel, *_row(7, "text", day)[2:10], date, dt.datetime(2024, 5, day))

    seen = []
    for batch in ([crawl(1, "1 tháng 1 2024", 10)], [crawl(2, "1 tháng 2 2024", 12)] * 2, [crawl(1, "1 tháng 3 2024", 11)],
                  [crawl(2, None, 13)], [crawl(None, "1 tháng 3 2024", 14)], [crawl(1, "9 tháng 4 2024", 15)]):
        _raw(spark, batch).coalesce(1).write.mode("append").parquet(str(landing))
        volume.run(table_stream(spark, str(landing), schemas.HOTEL_COMMENTS)).awaitTermination()
        seen.append([(r.hotel_id, r.month.month, r.review_count) for r in volume.counts().collect()])
    assert seen == [[(1, 1, 1)], [(2, 2, 1)], [(2, 2, 1)], [], [], [(1, 4, 1)]]


def test_monthly_upsert_is_resumable(spark, odd, tmp_path):
    raw = Inputs(spark, odd).raw("hotel_comments")
    root = str(tmp_path / "upsert")
    first = streams.merge_monthly_crawls(spark, raw, root).current().select(*RAW_COLUMNS)
    second = streams.merge_monthly_crawls(spark, raw, root).current().select(*RAW_COLUMNS)
    want = review_jobs.load_reviews(spark, odd).select(*[c for c in RAW_COLUMNS])
    want = want.withColumn("title", F.col("title"))
    got1 = rows(first.toPandas(), ["review_id", "crawled_at", "score", "body"])
    got2 = rows(second.toPandas(), ["review_id", "crawled_at", "score", "body"])
    exp = rows(want.toPandas(), ["review_id", "crawled_at", "score", "body"])
    assert same_values(tuple(got1), tuple(got2)) and same_values(tuple(got1), tuple(exp))


def test_stream_search_answers_equal_batch_search(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    cols = ["query_id", "method", "rank", "hotel_id", "hotel_name", "similarity"]
    assert same_values(tuple(rows(streams.stream_search_answers(spark, base).toPandas(), cols)),
                 tuple(rows(search.hotel_search(spark, base).toPandas(), cols)))


def test_merge_of_no_crawls_gives_an_empty_table(spark, sf01, tmp_path):
    raw = Inputs(spark, sf01).raw("hotel_comments").limit(0)
    merged = streams.merge_monthly_crawls(spark, raw, str(tmp_path)).current()
    assert merged.count() == 0 and "review_id" in merged.columns
