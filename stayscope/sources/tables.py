"""Readers for the raw tables, always with a declared schema.

Tables live as Parquet (one file or a folder of files) named after the table
under a base folder. The raw CSV exports of the booking site are also
readable with the same declared schemas (header, quoted multi-line fields,
doubled quotes); only empty fields become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope import schemas

# Header names of the site's CSV exports that differ from ours by more than case.
HOTEL_CSV_HEADERS = {"Hotel_Description": "description"}
REVIEW_CSV_HEADERS = {
    "Hotel ID": "hotel_id", "Reviewer Name": "reviewer_name", "Nationality": "nationality",
    "Group Name": "group_name", "Room Type": "room_type", "Score": "score",
    "Score Level": "score_level", "Title": "title", "Body": "body", "Review Date": "review_date",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, name: str, header_map: dict | None = None) -> DataFrame:
    """Read a raw CSV export with the declared types of table ``name``.

    Headers are matched by name after ``header_map``, whatever their case and a
    byte order mark; declared columns that the export lacks are left out.
    Values are never type-inferred, so column types do not depend on the file.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
           .option("inferSchema", False).csv(path))
    headers = [c.lstrip("\ufeff").strip() for c in raw.columns]
    renamed = raw.toDF(*[(header_map or {}).get(c, c.lower()) for c in headers])
    # Malformed numbers or times in a scraped export become NULL instead of failing the job.
    return renamed.select(*[renamed[f.name].try_cast(f.dataType).alias(f.name)
                            for f in schemas.TABLES[name].fields if f.name in renamed.columns])
