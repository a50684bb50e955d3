"""A current-reviews table that accepts crawls in any order, any number of times.

Merging a batch only appends its rows. The latest crawl of every review is
picked when the table is read, so the result depends only on the set of rows
ever merged:

* an older crawl never replaces a newer one, whatever the arrival order;
* a batch merged twice, or half-way and then again, changes nothing;
* no merge rewrites or removes what is stored.

``compact`` writes the current rows as a new version of the table beside the
old one, which stays in use until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.reviews import latest_crawl


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def mark_done(spark: SparkSession, folder: str, name: str) -> None:
    """Record ``name`` as finished by creating an empty marker file in ``folder``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def done_names(spark: SparkSession, folder: str) -> set[str]:
    """Names recorded by ``mark_done`` in ``folder``."""
    if not path_exists(spark, folder):
        return set()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(hpath)}


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class ReviewStore:
    """Appended crawls of reviews, read as the latest crawl of every review id.

    Version 0 of the table grows from its first merge. A compacted version
    counts once ``mark_done`` has named it; merges then go on there. Compact
    while no merge runs.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "review_id", order: str = "crawled_at"):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order

    def version(self) -> int:
        return max(map(int, done_names(self.spark, f"{self.path}/_versions")), default=0)

    def table(self) -> str:
        return f"{self.path}/v{self.version()}"

    def merge(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.table())

    def current(self) -> DataFrame:
        """The latest crawl of every review."""
        return latest_crawl(self.spark.read.parquet(self.table()), [self.key], self.order)

    def compact(self) -> None:
        """Store current rows only, as the next version; one that a stop left unfinished is written again."""
        following = self.version() + 1
        self.current().write.mode("overwrite").parquet(f"{self.path}/v{following}")
        mark_done(self.spark, f"{self.path}/_versions", str(following))
