"""Monthly review counts kept up to date while crawls of reviews stream in.

The latest crawl of every review, with the hotel and month where it counts, is
kept in a narrow table of moves. A newer crawl that moves the review gives two
changes, -1 for the old place and +1 for the new one; an older crawl, or one that
moves nothing, gives none. Counts are the sums of these changes, so reading
them costs as much as the hotels and months that changed, not as much as the
crawls ever seen. A batch is compared with all earlier moves in one aggregation,
so large batches are the cheap ones.

Moves and changes of a batch count once it is marked as done. A batch that is
replayed after a stop starts from the same earlier moves, and one that was done
is not applied again, so no review counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.dates import month_end, review_day
from stayscope.streaming.store import done_names, mark_done

MOVES = "review_id long, latest struct<crawled:timestamp,hotel_id:long,month:date>"
CHANGES = "hotel_id long, month date, change long"


class MonthlyVolume:
    """Reviews per catalogued hotel and month; ``root`` holds moves, changes and the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str, catalogue: DataFrame):
        self.spark = spark
        self.moves = f"{root.rstrip('/')}/moves"
        self.changes = f"{root.rstrip('/')}/changes"
        self.done = f"{root.rstrip('/')}/_done"
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"
        self.catalogue_ids = catalogue.select("hotel_id").distinct()

    def finished(self, folder: str, schema: str) -> DataFrame:
        """Rows of ``folder`` that finished batches wrote."""
        done = done_names(self.spark, self.done)
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, attempt string").parquet(folder).where(F.col("attempt").isin(*done)).drop("attempt")

    def apply(self, crawls: DataFrame, batch_id: int) -> None:
        """Store the batch's moves and its changes per hotel and month, unless an earlier try finished."""
        if any(name.split("-")[0] == str(batch_id) for name in done_names(self.spark, self.done)):
            return
        attempt = f"{batch_id}-{os.urandom(4).hex()}"
        known = self.finished(self.moves, MOVES).select("review_id", "latest", F.col("latest").alias("before"))
        both = crawls.select("review_id", "latest").unionByName(known, allowMissingColumns=True)
        latest = both.groupBy("review_id").agg(F.max("latest").alias("latest"), F.max("before").alias("before"))
        moved = latest.where(F.col("before").isNull() | (F.col("latest.crawled") > F.col("before.crawled")))
        written = f"{self.moves}/attempt={attempt}"
        moved.write.parquet(written)
        places = F.array(F.struct("latest.hotel_id", "latest.month", F.lit(1).alias("change")),
                         F.struct("before.hotel_id", "before.month", F.lit(-1).alias("change")))
        (self.spark.read.parquet(written).select(F.inline(places)).where(F.col("month").isNotNull())
         .groupBy("hotel_id", "month").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
         .write.parquet(f"{self.changes}/attempt={attempt}"))
        mark_done(self.spark, self.done, attempt)

    def run(self, crawls: DataFrame, available_now: bool = True):
        """Start counting a stream of crawls; with ``available_now`` it stops when caught up."""
        # Reviews without hotel or date have no month and count nowhere.
        month = F.when(F.col("hotel_id").isNotNull(), month_end(review_day(F.col("review_date"))))
        narrow = crawls.where(F.col("crawled_at").isNotNull()).select(
            "review_id", F.struct(F.col("crawled_at").alias("crawled"), "hotel_id", month.alias("month")).alias("latest"))
        writer = narrow.writeStream.foreachBatch(self.apply).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def counts(self) -> DataFrame:
        """One row per catalogued hotel and month with a dated current review."""
        changes = self.finished(self.changes, CHANGES).join(self.catalogue_ids, "hotel_id", "left_semi")
        return (changes.groupBy("hotel_id", "month").agg(F.sum("change").alias("review_count"))
                .where(F.col("review_count") > 0))
