"""Ranks within groups and over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.session import materialize


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int | None,
                  rank_col: str = "rank") -> DataFrame:
    """1-based row number within each group by ``order``; keep ranks up to ``k``.

    With a literal ``k`` Spark applies the limit inside each task before the
    shuffle (a partial window group limit), so a hot group ships at most
    ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: list[Column], rank_col: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a one-task window.

    Rows are range-partitioned on ``order`` and sorted within partitions; each
    row takes its index inside its partition plus the number of rows in the
    partitions before it. ``order`` must be a total order (break ties with a
    key). The positioned rows are checkpointed once so that the partition
    counts and the rows come from the same evaluation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    positioned = materialize(ranged.withColumns({
        "_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    counts = positioned.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    # One row per partition: the offsets table is bounded by the partition count.
    return (positioned.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + local + 1)
            .drop("_part", "_mid", "_offset"))
