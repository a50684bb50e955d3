"""Answer a stream of logged searches against the static catalogue.

Each micro-batch of queries is ranked exactly as the batch search ranks the
whole log (same defaults, corpus per threshold, ties) and written to the
results folder under its batch id with a partition overwrite. A batch that
is replayed after a restart replaces its own answers, so no query is
answered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.plans.inputs import Inputs
from stayscope.plans.search import ANSWERS, SearchIndex, normalized_queries, rank_queries
from stayscope.streaming.store import path_exists


class SearchAnswers:
    def __init__(self, inputs: Inputs, root: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.root = root.rstrip("/")
        self.results = f"{self.root}/results"
        self.checkpoint = f"{self.root}/_checkpoint"
        # The catalogue is static: its tokenized documents are built once for all batches.
        self.index = SearchIndex(inputs)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ranked = rank_queries(self.inputs, normalized_queries(batch), self.index)
        (ranked.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.results))

    def run(self, stream: DataFrame, available_now: bool = True):
        writer = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def answers(self) -> DataFrame:
        """All answers so far; no rows before the first one."""
        if not path_exists(self.spark, self.results):
            return self.spark.createDataFrame([], ANSWERS)
        return self.spark.read.schema(ANSWERS).parquet(self.results).drop("batch_id")
