"""Bag of words and TF-IDF as postings tables: (document, term, value) rows.

Every function accepts optional corpus key columns. With keys, each key value
is its own corpus with its own document count and document frequencies (the
search page re-cleans the catalogue per review threshold); without keys the
whole input is one corpus and its document count is a single number.

Two IDF formulas are supported:

* smooth: ``ln((1 + N) / (1 + df)) + 1``; every present term keeps a weight;
* log2: ``log2(N / df)``; a term found in every document weighs 0 and is
  dropped, and a document left with only such terms has no postings.

Weights are L2-normalised per document with a window partitioned by the
document key, which reuses the partitioning of the term-count aggregation
when the document frequencies are broadcast.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def idf_smooth(df: Column, n: Column) -> Column:
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + df)) + F.lit(1.0)


def idf_log2(df: Column, n: Column) -> Column:
    return F.log2(n.cast("double") / df)


IDF = {"smooth": idf_smooth, "log2": idf_log2}


def explode_tokens(df: DataFrame, keys: list[str], tokens: str = "tokens", name: str = "term") -> DataFrame:
    """One row per token occurrence.

    ``explode_outer`` plus a NULL filter on the output: a plain ``explode``
    makes the optimizer infer a non-empty-array filter and push it below the
    tokenizer, which then runs twice.
    """
    return (df.select(*keys, F.explode_outer(tokens).alias(name))
            .where(F.col(name).isNotNull()))


def term_counts(docs: DataFrame, doc: str, tokens: str = "tokens",
                corpus: list[str] | None = None) -> DataFrame:
    """Raw count of each term in each document: (corpus..., doc, term, tf)."""
    keys = list(corpus or []) + [doc]
    return (explode_tokens(docs, keys, tokens)
            .groupBy(*keys, "term").agg(F.count("*").alias("tf")))


def document_frequency(tf: DataFrame, corpus: list[str] | None = None) -> DataFrame:
    """Distinct terms with the number of documents containing them: (corpus..., term, df)."""
    return tf.groupBy(*(corpus or []), "term").agg(F.count("*").alias("df"))


def document_counts(docs: DataFrame, corpus: list[str]) -> DataFrame:
    """Number of documents per corpus key."""
    return docs.groupBy(*corpus).agg(F.count("*").alias("n_docs"))


def with_idf(vocab: DataFrame, n_docs, formula: str, corpus: list[str] | None = None) -> DataFrame:
    """Add ``idf`` to a (corpus..., term, df) table.

    ``n_docs`` is an int for a single corpus, or a (corpus..., n_docs) table.
    """
    idf: Callable[[Column, Column], Column] = IDF[formula]
    if corpus:
        vocab = vocab.join(F.broadcast(n_docs), list(corpus))
        n = F.col("n_docs")
    else:
        n = F.lit(n_docs)
    return vocab.withColumn("idf", idf(F.col("df"), n))


def weigh(tf: DataFrame, vocab: DataFrame, owner: str, corpus: list[str] | None = None) -> DataFrame:
    """L2-normalised ``tf * idf`` postings of ``owner`` (a document or query key).

    Terms missing from ``vocab`` are dropped before normalising; zero raw
    weights are dropped, so an owner whose terms all weigh 0 has no rows.
    """
    keys = list(corpus or [])
    raw = (tf.join(vocab.select(*keys, "term", "idf"), keys + ["term"])
           .select(*keys, owner, "term", (F.col("tf") * F.col("idf")).alias("raw"))
           .where(F.col("raw") != 0))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys, owner)))
    return raw.select(*keys, owner, "term", (F.col("raw") / norm).alias("weight"))


def tfidf(docs: DataFrame, doc: str, formula: str, tokens: str = "tokens",
          corpus: list[str] | None = None, n_docs=None) -> tuple[DataFrame, DataFrame]:
    """Document postings and the vocabulary (with idf) of ``docs``.

    ``n_docs`` defaults to the number of rows of ``docs`` (per corpus key).
    Returns ``(postings, vocabulary)``.
    """
    keys = list(corpus or [])
    tf = term_counts(docs, doc, tokens, keys)
    if n_docs is None:
        n_docs = document_counts(docs, keys) if keys else docs.count()
    vocab = with_idf(document_frequency(tf, keys), n_docs, formula, keys)
    return weigh(tf, vocab, doc, keys), vocab
