"""Catalogue jobs: loading, score parsing, cleaning profiles and content documents.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators import cleaning
from stayscope.plans.inputs import Inputs
from stayscope.schemas import SCORES
from stayscope.sources import catalogue as catalogue_source
from stayscope.sources.tables import read_table
from stayscope.session import scratch_path


def load_hotel_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Read the raw catalogue with declared text scores, drop repeats, publish it.

    The distinct catalogue is written as a Parquet table in the shared
    checkpoint folder and read back, so later jobs start from a table with one
    row per hotel.
    """
    distinct = Inputs(spark, base).catalogue
    out = scratch_path(spark, "hotel_catalogue")
    distinct.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_scores_lenient(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    return cleaning.parse_scores_lenient(cat).select("hotel_id", *SCORES)


def parse_scores_strict(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    return cleaning.parse_scores_strict(cat).select("hotel_id", *SCORES)


def drop_unscored(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    return cleaning.drop_unscored(cleaning.parse_scores_lenient(cat)).select("hotel_id")


def require_all_scores(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    return cleaning.require_all_scores(cleaning.parse_scores_strict(cat)).select("hotel_id")


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    population = (cleaning.drop_unscored(cleaning.parse_scores_lenient(cat))
                  .where(cleaning.has_description()))
    return cleaning.impute_median(population).select("hotel_id", *SCORES)


def classify_scores(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    return (cleaning.classify_scores(cleaning.parse_scores_lenient(cat))
            .select("hotel_id", *cleaning.CLASSES))


def filter_min_reviews(spark: SparkSession, base: str) -> DataFrame:
    cat = Inputs(spark, base).catalogue
    return cleaning.filter_min_reviews(cat, 5).select("hotel_id", "comments_count")


def lenient_profile(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).lenient(5)


def strict_profile(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).strict


def build_content(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.build_content(Inputs(spark, base).lenient(5))


def distinct_hotel_names(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_source.distinct_hotel_names(read_table(spark, base, "hotel_info"))


def duplicate_hotel_names(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_source.duplicate_hotel_names(Inputs(spark, base).catalogue)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

def _lenient_sql(c: str) -> str:
    t = f"regexp_replace(replace({c}, ',', '.'), '^\\s+|\\s+$', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    guard = f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {guard} AND isfinite({v}) THEN {v} END"


def _strict_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]+([.,][0-9]+)?') "
            f"THEN CAST(replace({c}, ',', '.') AS DOUBLE) END")


def _class_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} < 6 THEN 'low' "
            f"WHEN {c} < 8 THEN 'medium' ELSE 'high' END")


_ATTRS = "hotel_id, hotel_name, hotel_rank, hotel_address, description, comments_count"

CATALOGUE_CTE = "cat AS (SELECT DISTINCT * FROM hotel_info)"
LENIENT_CTE = ("lenient AS (SELECT " + _ATTRS + ", "
               + ", ".join(f"{_lenient_sql(c)} AS {c}" for c in SCORES) + " FROM cat)")
STRICT_CTE = ("strict AS (SELECT " + _ATTRS + ", "
              + ", ".join(f"{_strict_sql(c)} AS {c}" for c in SCORES) + " FROM cat)")
POPULATION_CTE = ("population AS (SELECT * FROM lenient WHERE ("
                  + " OR ".join(f"{c} IS NOT NULL" for c in SCORES)
                  + ") AND description IS NOT NULL AND description <> '')")
MEDIANS_CTE = ("medians AS (SELECT " + ", ".join(f"median({c}) AS m_{c}" for c in SCORES)
               + " FROM population)")
IMPUTED_CTE = ("imputed AS (SELECT " + _ATTRS + ", "
               + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in SCORES)
               + " FROM population, medians)")
CLASSES_SQL = ", ".join(f"{_class_sql(c)} AS {c}_class" for c in SCORES)


def lenient_profile_sql(min_reviews: int = 5) -> str:
    """Lenient profile over the raw catalogue, in DuckDB SQL."""
    return ("WITH " + ", ".join([CATALOGUE_CTE, LENIENT_CTE, POPULATION_CTE, MEDIANS_CTE,
                                 IMPUTED_CTE])
            + f" SELECT *, {CLASSES_SQL} FROM imputed WHERE comments_count > {min_reviews}")


PARSE_SCORES_LENIENT_SQL = (f"WITH {CATALOGUE_CTE}, {LENIENT_CTE} SELECT hotel_id, "
                            + ", ".join(SCORES) + " FROM lenient")
PARSE_SCORES_STRICT_SQL = (f"WITH {CATALOGUE_CTE}, {STRICT_CTE} SELECT hotel_id, "
                           + ", ".join(SCORES) + " FROM strict")
DROP_UNSCORED_SQL = (f"WITH {CATALOGUE_CTE}, {LENIENT_CTE} SELECT hotel_id FROM lenient WHERE "
                     + " OR ".join(f"{c} IS NOT NULL" for c in SCORES))
REQUIRE_ALL_SCORES_SQL = (f"WITH {CATALOGUE_CTE}, {STRICT_CTE} SELECT hotel_id FROM strict WHERE "
                          + " AND ".join(f"{c} IS NOT NULL" for c in SCORES))
IMPUTE_MEDIAN_SQL = ("WITH " + ", ".join([CATALOGUE_CTE, LENIENT_CTE, POPULATION_CTE, MEDIANS_CTE,
                                          IMPUTED_CTE])
                     + " SELECT hotel_id, " + ", ".join(SCORES) + " FROM imputed")
CLASSIFY_SCORES_SQL = (f"WITH {CATALOGUE_CTE}, {LENIENT_CTE} SELECT hotel_id, "
                       + ", ".join(f"{_class_sql(c)} AS {c}_class" for c in SCORES) + " FROM lenient")
FILTER_MIN_REVIEWS_SQL = (f"WITH {CATALOGUE_CTE} SELECT hotel_id, comments_count FROM cat "
                          "WHERE comments_count > 5")
LENIENT_PROFILE_SQL = lenient_profile_sql(5)
STRICT_PROFILE_SQL = (f"WITH {CATALOGUE_CTE}, {STRICT_CTE} SELECT *, {CLASSES_SQL} FROM strict WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in SCORES)
                      + " AND description IS NOT NULL AND description <> ''")
BUILD_CONTENT_SQL = (
    "WITH lp AS (" + LENIENT_PROFILE_SQL + "), d AS (SELECT *, nullif(regexp_replace(description, "
    "'^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), '') AS trimmed FROM lp) SELECT hotel_id, concat_ws(' ', trimmed, "
    + ", ".join(f"'{c}_' || {c}_class" for c in SCORES) + ") AS content FROM d")
LOAD_HOTEL_CATALOGUE_SQL = "SELECT DISTINCT * FROM hotel_info"
DISTINCT_HOTEL_NAMES_SQL = ("SELECT CAST(row_number() OVER (ORDER BY hotel_name) AS INTEGER) AS rank, "
                            "hotel_name FROM (SELECT DISTINCT hotel_name FROM hotel_info "
                            "WHERE hotel_name IS NOT NULL)")
DUPLICATE_HOTEL_NAMES_SQL = ("SELECT hotel_name, count(*) AS hotel_count, list(hotel_id ORDER BY hotel_id) "
                             "AS hotel_ids FROM (SELECT DISTINCT hotel_name, hotel_id FROM hotel_info) "
                             "GROUP BY hotel_name HAVING count(*) >= 2")
