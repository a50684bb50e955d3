"""Import of the booking site's own exports: two CSV files and a plain-text stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.sources.tables import HOTEL_CSV_HEADERS, REVIEW_CSV_HEADERS, read_csv, table_path


def with_review_keys(reviews: DataFrame) -> DataFrame:
    """Add ``review_key``, which exported reviews lack: a digest of the whole row and the number of its copy.

    The keys are the same whenever the same rows are imported. Copies are
    counted inside tasks first, so a review repeated very often is no hot group.
    """
    columns = reviews.columns
    counted = reviews.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(F.concat_ws("-", digest, "_copy").alias("review_key"), *columns))


def import_site_exports(spark: SparkSession, hotels: str, reviews: str, stopwords: str, out: str) -> DataFrame:
    """Write the exports as typed tables under the new folder ``out``; returns the reviews with their hotels' names.

    ``hotels`` and ``reviews`` are CSV files (or folders of them) with the
    site's headers, ``stopwords`` has one word per line. Scores and dates stay
    text. Every review record is kept, since exports tell repeats from new
    crawls by nothing.
    """
    read_csv(spark, hotels, "hotel_info", HOTEL_CSV_HEADERS).write.parquet(table_path(out, "hotel_info"))
    with_review_keys(read_csv(spark, reviews, "hotel_comments", REVIEW_CSV_HEADERS)).write.parquet(table_path(out, "hotel_comments"))
    spark.read.text(stopwords).toDF("word").write.parquet(table_path(out, "stopwords"))
    names = spark.read.parquet(table_path(out, "hotel_info")).groupBy("hotel_id").agg(F.min("hotel_name").alias("hotel_name"))
    imported = spark.read.parquet(table_path(out, "hotel_comments"))
    return imported.join(names, "hotel_id", "left").select("review_key", "hotel_id", "hotel_name", *imported.columns[2:])
