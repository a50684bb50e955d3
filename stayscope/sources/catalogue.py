"""The hotel catalogue: one row per hotel, values exactly as scraped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope import schemas


def load_hotel_catalogue(raw: DataFrame) -> DataFrame:
    """Distinct catalogue rows, one per ``hotel_id``.

    Rows that share a hotel id are exact copies of one scrape, so keeping one
    row per id equals keeping the distinct rows; hashing only the key is
    cheaper than hashing long descriptions. The result is hash-partitioned by
    ``hotel_id``, which later per-hotel aggregations reuse without a shuffle.
    """
    cols = [f.name for f in schemas.HOTEL_INFO.fields]
    return raw.select(*cols).dropDuplicates(["hotel_id"])


def distinct_hotel_names(raw: DataFrame) -> DataFrame:
    """Sorted distinct names as stored, with their 1-based position.

    The ranking is a global sort; ``rank`` is computed from a range-partitioned
    sort so no single task holds every name.
    """
    names = raw.select("hotel_name").where(F.col("hotel_name").isNotNull()).distinct()
    from stayscope.operators.ids import dense_ids
    return (dense_ids(names, "hotel_name", "rank")
            .select((F.col("rank") + 1).cast("int").alias("rank"), "hotel_name"))


def duplicate_hotel_names(catalogue: DataFrame) -> DataFrame:
    """Names carried by two or more distinct hotel ids, with the ids ascending."""
    return (catalogue.select("hotel_name", "hotel_id").distinct()
            .groupBy("hotel_name")
            .agg(F.count("*").alias("hotel_count"),
                 F.sort_array(F.collect_list("hotel_id")).alias("hotel_ids"))
            .where(F.col("hotel_count") >= 2))
