"""Review jobs: current reviews, their parsed fields and review-level filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.plans.catalogue import CATALOGUE_CTE, _lenient_sql, _strict_sql
from stayscope.plans.inputs import Inputs
from stayscope.schemas import SCORES
from stayscope.session import scratch_path
from stayscope.sources import reviews as review_source
from stayscope.sources.reviews import RAW_COLUMNS

# Polarity labels of the keyword panels: the top score level is 'high' and the
# 'satisfied' level is 'low'; other levels are not used.
HIGH_LEVEL = "Trên cả tuyệt vời"
LOW_LEVEL = "Hài Lòng"
USER_LIST_SIZE = 1000


def publish_reviews(inputs: Inputs, root: str) -> DataFrame:
    """Write current reviews to ``root``/current and those of unknown hotels to ``root``/quarantine.

    Returns the published current reviews. Rows with a NULL or uncatalogued
    hotel id stay among them (they are real reviews) and are also listed in
    the quarantine table for follow-up.
    """
    inputs.reviews.write.parquet(f"{root}/current")
    current = inputs.spark.read.parquet(f"{root}/current")
    review_source.quarantined(current, inputs.catalogue).write.parquet(f"{root}/quarantine")
    return current


def load_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Publish current reviews in a fresh folder below the shared checkpoint folder."""
    return publish_reviews(Inputs(spark, base), scratch_path(spark, "reviews"))


def parse_review_dates(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).reviews.select("review_id", "review_day")


def clean_titles(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).reviews.select("review_id", "title")


def derive_user_key(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).reviews.select("review_id", "pseudo_user_id")


def complete_reviews(spark: SparkSession, base: str) -> DataFrame:
    return review_source.complete_reviews(Inputs(spark, base).reviews).select("review_id", "hotel_id")


def valid_hotel_reviews(inputs: Inputs) -> DataFrame:
    """Complete reviews of hotels that passed strict cleaning (a semi join)."""
    complete = review_source.complete_reviews(inputs.reviews)
    return complete.join(inputs.strict.select("hotel_id"), "hotel_id", "left_semi")


def keep_valid_hotel_reviews(spark: SparkSession, base: str) -> DataFrame:
    return valid_hotel_reviews(Inputs(spark, base)).select("review_id", "hotel_id")


def level_polarity(reviews: DataFrame) -> DataFrame:
    """Tag reviews 'high' or 'low' by their exact stored score level; drop the rest."""
    polarity = (F.when(F.col("score_level") == HIGH_LEVEL, F.lit("high"))
                .when(F.col("score_level") == LOW_LEVEL, F.lit("low")))
    return (reviews.where(F.col("score_level").isin(HIGH_LEVEL, LOW_LEVEL))
            .withColumn("polarity", polarity))


def filter_by_level(spark: SparkSession, base: str) -> DataFrame:
    return level_polarity(Inputs(spark, base).reviews).select("review_id", "hotel_id", "polarity")


def distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 distinct pseudo users of complete reviews in sorted order.

    The list size is the feature; the smallest keys come from a global
    top-k (each task keeps its own first 1,000 before the final merge).
    """
    complete = review_source.complete_reviews(Inputs(spark, base).reviews)
    users = complete.select("pseudo_user_id").distinct()
    first = users.orderBy("pseudo_user_id").limit(USER_LIST_SIZE)
    # At most USER_LIST_SIZE rows reach this window.
    return first.select(F.row_number().over(Window.orderBy("pseudo_user_id")).alias("rank"),
                        "pseudo_user_id")


def review_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of the defects of the raw review table, one row per check.

    All counts come from two aggregations: one over the raw rows (repeats,
    superseded crawls) and one over current reviews; the eight results are
    unpivoted into rows. Rows equal in review and crawl time are copies, so
    the first one moves only these two columns.
    """
    inputs = Inputs(spark, base)
    raw = inputs.raw("hotel_comments")
    crawls = raw.where(F.col("review_id").isNotNull()).groupBy("review_id", "crawled_at").agg(F.count("*").alias("_n"))
    raw_checks = (crawls.groupBy("review_id")
                  .agg(F.sum(F.col("_n") - 1).alias("_copies"),
                       F.greatest(F.count("crawled_at") - 1, F.lit(0)).alias("_older"))
                  .agg(F.sum("_copies").alias("repeated_row"), F.sum("_older").alias("superseded_crawl")))
    known = inputs.catalogue.select("hotel_id", F.lit(True).alias("_known"))
    current = inputs.reviews.join(known, "hotel_id", "left")
    current_checks = current.agg(
        F.count(F.when(F.col("hotel_id").isNull(), 1)).alias("null_hotel_id"),
        F.count(F.when(F.col("hotel_id").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown_hotel"),
        F.count(F.when(F.col("score_value").isNull(), 1)).alias("unparsed_score"),
        F.count(F.when(F.col("review_day").isNull(), 1)).alias("unparsed_date"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("missing_body"),
        F.count(F.when(F.col("reviewer_name").isNull(), 1)).alias("missing_reviewer"),
    )

    def long(wide: DataFrame) -> DataFrame:
        return (wide.unpivot([], wide.columns, "check_name", "row_count")
                .select("check_name", F.coalesce(F.col("row_count").cast("long"), F.lit(0)).alias("row_count")))

    return long(raw_checks).unionByName(long(current_checks))


def versions(crawls: DataFrame) -> DataFrame:
    """Every version of every review, with the time it was valid and the columns that changed.

    A crawl that differs from the review's crawl before in any column starts a
    version; copies of a crawl never do. All steps share one shuffle by review.
    """
    stored = [c for c in RAW_COLUMNS if c not in ("review_id", "crawled_at")]
    in_order = Window.partitionBy("review_id").orderBy("crawled_at")
    whole = Window.partitionBy("review_id")
    before = F.lag(F.struct("crawled_at", *stored)).over(in_order)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in sorted(stored)]))
    starts = (crawls.select("review_id", "crawled_at", *stored)
              .withColumns({"_before": before, "_last": F.max("crawled_at").over(whole)})
              .withColumn("changed", F.when(F.col("_before").isNotNull(), changed).otherwise(F.array().cast("array<string>")))
              .where(F.col("_before").isNull() | (F.size("changed") > 0)))
    return starts.select(
        "review_id", F.row_number().over(in_order).alias("version"), F.col("crawled_at").alias("valid_from"),
        F.lead("crawled_at").over(in_order).alias("valid_to"),
        F.coalesce(F.lead("_before.crawled_at").over(in_order), "_last").alias("last_seen_at"), "changed", *stored)


def review_history(spark: SparkSession, base: str) -> DataFrame:
    """Publish the history of all reviews, to see edits and to rebuild reports as of any day."""
    path = scratch_path(spark, "review_history")
    versions(Inputs(spark, base).raw("hotel_comments")).write.parquet(path)
    return spark.read.parquet(path)


def reviewer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per pseudo user: reviews, distinct hotels, mean parsed score, active date range.

    A hot user key (anonymous reviewers share one) is handled by partial
    aggregation; distinct hotels are counted from (user, hotel) pairs that
    are themselves pre-aggregated.
    """
    named = Inputs(spark, base).reviews.where(F.col("reviewer_name").isNotNull())
    per_user = named.groupBy("pseudo_user_id").agg(
        F.count("*").alias("review_count"),
        F.avg("score_value").alias("avg_score"),
        F.min("review_day").alias("first_review_day"),
        F.max("review_day").alias("last_review_day"))
    hotels = (named.where(F.col("hotel_id").isNotNull())
              .select("pseudo_user_id", "hotel_id").distinct()
              .groupBy("pseudo_user_id").agg(F.count("*").alias("hotel_count")))
    return (per_user.join(hotels, "pseudo_user_id", "left")
            .select("pseudo_user_id", "review_count",
                    F.coalesce("hotel_count", F.lit(0)).alias("hotel_count"),
                    "avg_score", "first_review_day", "last_review_day"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_DAY_PATTERN = "([0-9]{1,2})\\s+tháng\\s+([0-9]{1,2})\\s+(?:năm\\s+)?([0-9]{4})"
_DAY_SQL = ("TRY_CAST(regexp_extract(review_date, '" + _DAY_PATTERN + "', 3) || '-' || "
            "regexp_extract(review_date, '" + _DAY_PATTERN + "', 2) || '-' || "
            "regexp_extract(review_date, '" + _DAY_PATTERN + "', 1) AS DATE)")

CURRENT_CTE = (
    "cur AS (SELECT review_id, hotel_id, reviewer_name, nationality, group_name, room_type, score, "
    + _lenient_sql("score") + " AS score_value, score_level, "
    "regexp_replace(title, '[\"“”]', '', 'g') AS title, body, review_date, "
    "CASE WHEN regexp_matches(review_date, '" + _DAY_PATTERN + "') THEN " + _DAY_SQL + " END AS review_day, "
    "concat_ws('_', trim(lower(reviewer_name)), trim(lower(nationality)), trim(lower(group_name))) "
    "AS pseudo_user_id, crawled_at FROM (SELECT *, row_number() OVER (PARTITION BY review_id "
    "ORDER BY crawled_at DESC) AS rn FROM hotel_comments) WHERE rn = 1)")
HOTEL_REVIEWS_CTE = (CATALOGUE_CTE + ", " + CURRENT_CTE
                     + ", hr AS (SELECT * FROM cur WHERE hotel_id IN (SELECT hotel_id FROM cat))")

LOAD_REVIEWS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"
PARSE_REVIEW_DATES_SQL = f"WITH {CURRENT_CTE} SELECT review_id, review_day FROM cur"
CLEAN_TITLES_SQL = f"WITH {CURRENT_CTE} SELECT review_id, title FROM cur"
DERIVE_USER_KEY_SQL = f"WITH {CURRENT_CTE} SELECT review_id, pseudo_user_id FROM cur"
COMPLETE_REVIEWS_SQL = (f"WITH {CURRENT_CTE} SELECT review_id, hotel_id FROM cur "
                        "WHERE body IS NOT NULL AND reviewer_name IS NOT NULL")
STRICT_IDS_CTE = ("strict_ids AS (SELECT hotel_id FROM cat WHERE "
                  + " AND ".join(f"({_strict_sql(c)}) IS NOT NULL" for c in SCORES)
                  + " AND description IS NOT NULL AND description <> '')")
KEEP_VALID_HOTEL_REVIEWS_SQL = (
    f"WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {STRICT_IDS_CTE} SELECT review_id, hotel_id FROM cur "
    "WHERE body IS NOT NULL AND reviewer_name IS NOT NULL AND hotel_id IN (SELECT hotel_id FROM strict_ids)")
FILTER_BY_LEVEL_SQL = (
    f"WITH {CURRENT_CTE} SELECT review_id, hotel_id, CASE WHEN score_level = '{HIGH_LEVEL}' THEN 'high' "
    f"ELSE 'low' END AS polarity FROM cur WHERE score_level IN ('{HIGH_LEVEL}', '{LOW_LEVEL}')")
DISTINCT_USERS_SQL = (
    f"WITH {CURRENT_CTE} SELECT CAST(row_number() OVER (ORDER BY pseudo_user_id) AS INTEGER) AS rank, "
    "pseudo_user_id FROM (SELECT DISTINCT pseudo_user_id FROM cur WHERE body IS NOT NULL AND "
    f"reviewer_name IS NOT NULL) ORDER BY pseudo_user_id LIMIT {USER_LIST_SIZE}")
REVIEW_QUALITY_REPORT_SQL = (
    f"WITH {CATALOGUE_CTE}, {CURRENT_CTE}, "
    "d AS (SELECT DISTINCT * FROM hotel_comments), "
    "l AS (SELECT review_id, max(crawled_at) AS latest FROM hotel_comments GROUP BY review_id) "
    "SELECT 'repeated_row' AS check_name, (SELECT count(*) FROM hotel_comments) - (SELECT count(*) FROM d) AS row_count "
    "UNION ALL SELECT 'superseded_crawl', (SELECT count(*) FROM d JOIN l USING (review_id) WHERE d.crawled_at < l.latest) "
    "UNION ALL SELECT 'null_hotel_id', (SELECT count(*) FROM cur WHERE hotel_id IS NULL) "
    "UNION ALL SELECT 'unknown_hotel', (SELECT count(*) FROM cur WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM cat)) "
    "UNION ALL SELECT 'unparsed_score', (SELECT count(*) FROM cur WHERE score_value IS NULL) "
    "UNION ALL SELECT 'unparsed_date', (SELECT count(*) FROM cur WHERE review_day IS NULL) "
    "UNION ALL SELECT 'missing_body', (SELECT count(*) FROM cur WHERE body IS NULL) "
    "UNION ALL SELECT 'missing_reviewer', (SELECT count(*) FROM cur WHERE reviewer_name IS NULL)")
REVIEWER_ACTIVITY_SQL = (
    f"WITH {CURRENT_CTE} SELECT pseudo_user_id, count(*) AS review_count, count(DISTINCT hotel_id) AS hotel_count, "
    "avg(score_value) AS avg_score, min(review_day) AS first_review_day, max(review_day) AS last_review_day "
    "FROM cur WHERE reviewer_name IS NOT NULL GROUP BY pseudo_user_id")
UPSERT_REVIEWS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) "
    "AS rn FROM hotel_comments) WHERE rn = 1")
_STORED = [c for c in RAW_COLUMNS if c not in ("review_id", "crawled_at")]
REVIEW_HISTORY_SQL = (
    "WITH c AS (SELECT DISTINCT ON (review_id, crawled_at) * FROM hotel_comments), "
    "d AS (SELECT *, row_number() OVER w AS nth, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(_STORED))
    + "], lambda x: x IS NOT NULL) AS diff FROM c WINDOW w AS (PARTITION BY review_id ORDER BY crawled_at)), "
    "v AS (SELECT *, sum(CASE WHEN nth = 1 OR len(diff) > 0 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY review_id ORDER BY crawled_at) AS version FROM d), "
    "s AS (SELECT review_id, version, min(crawled_at) AS valid_from, max(crawled_at) AS last_seen_at FROM v GROUP BY ALL) "
    "SELECT review_id, CAST(version AS INTEGER) AS version, valid_from, lead(valid_from) OVER "
    "(PARTITION BY review_id ORDER BY version) AS valid_to, last_seen_at, "
    "CASE WHEN nth = 1 THEN [] ELSE diff END AS changed, " + ", ".join(_STORED)
    + " FROM s JOIN v USING (review_id, version) WHERE v.crawled_at = s.valid_from")
