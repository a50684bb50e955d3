"""Readers of the text tables, and what all text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stayscope.sources.tables import table_path


def read_text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ...) stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


def id_remainder(id_column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that never depends on row order."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def id_share(id_column: str) -> Column:
    """A reproducible pseudo-random number in [0, 1) for every id, used to draw bounded samples."""
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
