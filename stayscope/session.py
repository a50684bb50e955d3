"""Spark session settings and the shared checkpoint folder.

The library never creates its own session inside an operator: every public
function takes DataFrames (or a session plus a folder of tables). This module
only offers a builder for command-line use and tests, and a helper that finds
the reliable checkpoint folder that jobs use to cut long lineages.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and the
# session clock is UTC so month buckets never shift with the host zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stayscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, object
    store); it is read from the session and used as is. Only where it is unset
    in a local session, a fresh local folder is created for this run; on a
    cluster, executors could not read each other's files there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="stayscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    token = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{token}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder.

    Used where a plan would otherwise be evaluated twice with results that
    must agree (dense ids), where several branches read the same costly
    intermediate, or where an iterative job must survive lost executors
    without recomputing from the raw tables. One write job; unlike an RDD
    checkpoint the data is not computed a second time to be saved.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
