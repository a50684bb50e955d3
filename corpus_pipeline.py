"""From raw documents to token ids for training.

Each stage gets what the one before it kept. All but the last return the
columns of the documents; in between, results are written to the shared
folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.llm import byte_bpe, decontamination, language_id, near_duplicates, secret_scan
from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach; null and letterless texts go."""
    return language_id.keep_known_languages(docs, language_id.fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, read_text_table(spark, base, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with marks in place of secrets."""
    return secret_scan.redact_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed token ids of each document."""
    return byte_bpe.encode_documents(docs, byte_bpe.load_vocabulary())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_text_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name)
    return docs
