"""Streaming review ingestion.

Scraped reviews arrive as a file stream in micro-batches. Each batch is
merged into the current-reviews store (see ``store``); a batch that is replayed after a restart merges to the same result, so the checkpointed
stream plus the idempotent merge give exactly-once results. Rows whose hotel
is NULL or not catalogued are copied to a quarantine folder keyed by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.sources.reviews import RAW_COLUMNS, quarantined, with_review_fields
from stayscope.streaming.store import ReviewStore, is_directory


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None,
                 max_bytes: int | None = None) -> DataFrame:
    """A file stream over a Parquet table (a folder of files, or one file).

    A batch has at most ``max_files`` files or about ``max_bytes`` bytes of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if not is_directory(spark, path):
        # A single file is streamed through a one-file glob of its own name.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


class ReviewIngest:
    """Folders of one ingestion: store, quarantine and stream checkpoint."""

    def __init__(self, spark: SparkSession, root: str, catalogue: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = ReviewStore(spark, f"{self.root}/current")
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.catalogue_ids = catalogue.select("hotel_id").distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = with_review_fields(batch.select(*RAW_COLUMNS)).select(*schemas.CURRENT_REVIEW_COLUMNS)
        (quarantined(rows, self.catalogue_ids).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.quarantine))
        self.store.merge(rows)

    def run(self, stream: DataFrame, available_now: bool = True):
        """Start the ingestion stream; with ``available_now`` it stops when caught up."""
        writer = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current_reviews(self) -> DataFrame:
        return self.store.current().select(*schemas.CURRENT_REVIEW_COLUMNS)
