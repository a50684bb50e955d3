"""Incremental jobs: streamed review ingestion, streamed monthly counts, streamed
search answers, and the month-by-month batch merge of review crawls.

Each job runs its stream until it has caught up with the table (an
available-now trigger) with its checkpoint and outputs in a fresh folder
under the shared checkpoint folder, then returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.plans.inputs import Inputs
from stayscope.session import scratch_path
from stayscope.sources.reviews import RAW_COLUMNS
from stayscope.sources.tables import table_path
from stayscope.streaming.reviews import ReviewIngest, table_stream
from stayscope.streaming.search import SearchAnswers
from stayscope.streaming.store import ReviewStore, done_names, mark_done
from stayscope.streaming.volume import MonthlyVolume

# Every batch has fixed costs, so many small files are taken together up to this size.
BATCH_BYTES = 1 << 30


def stream_review_ingest(spark: SparkSession, base: str) -> DataFrame:
    ingest = ReviewIngest(spark, scratch_path(spark, "review_ingest"), Inputs(spark, base).catalogue)
    stream = table_stream(spark, table_path(base, "hotel_comments"), schemas.HOTEL_COMMENTS, max_bytes=BATCH_BYTES)
    ingest.run(stream).awaitTermination()
    return ingest.current_reviews()


def stream_monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    volume = MonthlyVolume(spark, scratch_path(spark, "monthly_volume"), Inputs(spark, base).catalogue)
    volume.run(table_stream(spark, table_path(base, "hotel_comments"), schemas.HOTEL_COMMENTS, max_bytes=BATCH_BYTES)).awaitTermination()
    return volume.counts()


def stream_search_answers(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    answers = SearchAnswers(inputs, scratch_path(spark, "search_stream"))
    stream = table_stream(spark, table_path(base, "search_queries"), schemas.SEARCH_QUERIES, max_bytes=BATCH_BYTES)
    answers.run(stream).awaitTermination()
    return answers.answers()


def merge_monthly_crawls(spark: SparkSession, raw: DataFrame, root: str) -> ReviewStore:
    """Merge crawls into the store one calendar month (UTC) at a time, oldest first.

    Finished months are recorded as marker files; a rerun skips them, and a
    month merged again after a stop changes nothing. Each month is read by a
    range of crawl times, which the files' own statistics can narrow down.
    """
    store = ReviewStore(spark, f"{root.rstrip('/')}/target")
    manifest = f"{root.rstrip('/')}/_applied"
    rows = raw.select(*RAW_COLUMNS)
    store.merge(rows.limit(0))  # without any crawl, the table is there and empty
    done = done_names(spark, manifest)
    utc = F.to_utc_timestamp("crawled_at", F.current_timezone())
    # One row per calendar month present in the crawl log.
    for month in sorted(r[0] for r in rows.select(F.date_format(utc, "yyyy-MM")).distinct().collect()):
        if month not in done:
            start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
            end = (start + dt.timedelta(days=31)).replace(day=1)
            store.merge(rows.where((F.col("crawled_at") >= F.lit(start)) & (F.col("crawled_at") < F.lit(end))))
            mark_done(spark, manifest, month)
    return store


def upsert_reviews(spark: SparkSession, base: str) -> DataFrame:
    raw = Inputs(spark, base).raw("hotel_comments")
    store = merge_monthly_crawls(spark, raw, scratch_path(spark, "review_upsert"))
    return store.current().select(*RAW_COLUMNS)
