"""Ranked search in several nested corpora at once.

A query searches the documents whose ``size`` exceeds its own threshold, with
the document frequencies of just these. Corpora of higher thresholds lie within
those of lower ones, so terms are counted once for all: a term's frequency in
each corpus is a running sum over the thresholds, and a document's counts are
stored once, however many corpora it belongs to.

Documents are dealt into blocks. A task multiplies the queries with a whole
block and passes on only the best documents of each query, so that a word found
everywhere makes no row for each query and document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.operators.blocks import numbered_terms
from stayscope.operators.ranking import top_per_group
from stayscope.operators.similarity import RANK_DIGITS, rank_key

# Every document is sent once for each block of queries, and every query once for each block of documents.
DOC_BLOCK = 8192
QUERY_BLOCK = 65536
TERM_CHUNK = 1024
# Queries of a block that are compared with its documents at once.
QUERIES_AT_ONCE = 2048
# Queries whose best documents are picked at once.
STRIP = 64
FORMULAS = {
    "smooth": lambda n, df: np.log((1 + n) / (1 + df)) + 1,
    "log2": lambda n, df: np.log2(n / df),
}


def idf_by_corpus(n_docs: np.ndarray, formula: str, levels: Column | str, counts: Column | str) -> Column:
    """A term's weight in each corpus, 0 where it does not occur, from its documents at each level.

    A document of level l belongs to the first l corpora.
    """
    @pandas_udf("array<double>")
    def weigh(levels: pd.Series, counts: pd.Series) -> pd.Series:
        found = []
        for at, n in zip(levels, counts):
            df = np.bincount(np.asarray(at), np.asarray(n), len(n_docs) + 1)[:0:-1].cumsum()[::-1]
            found.append(np.where(df > 0, FORMULAS[formula](n_docs, np.maximum(df, 1)), 0.0))
        return pd.Series(found)

    return weigh(levels, counts)


def rank_block(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """The best documents of one block for each query.

    ``block`` holds documents (``doc``, ``level``, ``term``, ``tf``) and, without
    a document, the weights of all its terms.
    """
    vocabulary = block[block["doc"].isna()].sort_values("term")
    postings = block[block["doc"].notna()]
    query_ids, first, of_query = np.unique(queries["query"], return_index=True, return_inverse=True)
    if postings.empty or not len(query_ids):
        return pd.DataFrame({"query": [], "doc": [], "similarity": [], "k": []})
    corpus, k = queries["corpus"].to_numpy()[first], queries["k"].to_numpy()[first]
    doc_ids, first, of_doc = np.unique(postings["doc"].to_numpy(np.int64), return_index=True, return_inverse=True)
    level = postings["level"].to_numpy()[first]
    places = pd.Series(np.arange(len(vocabulary)), vocabulary["term"])

    doc_terms, query_terms = (frame["term"].map(places).to_numpy(float) for frame in (postings, queries))
    tf, weight = postings["tf"].to_numpy(float), queries["weight"].to_numpy(float)
    by = np.argsort(doc_terms, kind="stable")
    of_doc, doc_terms, tf = of_doc[by], doc_terms[by].astype(int), tf[by]
    by = np.argsort(of_query, kind="stable")
    by = by[~np.isnan(query_terms[by])]
    of_query, query_terms, weight = of_query[by], query_terms[by].astype(int), weight[by]

    def term_counts(start: int) -> np.ndarray:
        inside = slice(*np.searchsorted(doc_terms, (start, start + TERM_CHUNK)))
        counts = np.zeros((min(TERM_CHUNK, len(vocabulary) - start), len(doc_ids)))
        counts[doc_terms[inside] - start, of_doc[inside]] = tf[inside]
        return counts

    norms = np.zeros((len(doc_ids), int(level.max())))
    for start in range(0, len(vocabulary), TERM_CHUNK):
        # No document of this block is in a corpus beyond the highest level.
        weights = np.stack(vocabulary["idfs"].iloc[start:start + TERM_CHUNK])[:, :norms.shape[1]]
        norms += np.square(term_counts(start)).T @ weights ** 2
    inverse = np.divide(1, np.sqrt(norms), out=np.zeros_like(norms), where=norms > 0).T
    # Places of the documents in each corpus, infinite for those outside; the last row is an empty corpus.
    inside = np.where(level > np.arange(norms.shape[1] + 1)[:, None], np.arange(len(doc_ids), dtype=float), np.inf)
    most, parts = min(int(k.max()), len(doc_ids)), []
    for first in range(0, len(query_ids), QUERIES_AT_ONCE):
        scores = np.zeros((min(QUERIES_AT_ONCE, len(query_ids) - first), len(doc_ids)))
        here = slice(*np.searchsorted(of_query, (first, first + len(scores))))
        for start in range(0, len(vocabulary), TERM_CHUNK):
            asked = here.start + np.flatnonzero((query_terms[here] >= start) & (query_terms[here] < start + TERM_CHUNK))
            if len(asked):
                counts = term_counts(start)
                # A query has few words, so it adds up just their rows.
                found, at = np.unique(of_query[asked], return_index=True)
                for query, mine in zip(found, np.split(asked, at[1:])):
                    scores[query - first] += weight[mine] @ counts[query_terms[mine] - start]
        for start in range(0, len(scores), STRIP):
            mine = slice(first + start, first + min(start + STRIP, len(scores)))
            similarity = inverse[np.minimum(corpus[mine], norms.shape[1] - 1)]
            similarity *= scores[start:start + STRIP]
            np.minimum(similarity, 1.0, out=similarity)
            # One number orders by rounded similarity, then by id, as ids ascend with their places.
            order = similarity * 10 ** RANK_DIGITS
            np.rint(order, out=order)
            order *= -len(doc_ids)
            order += inside[np.minimum(corpus[mine], norms.shape[1])]
            best = np.argpartition(order, most - 1, axis=1)[:, :most]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(order, best, 1), axis=1), 1)
            row, column = np.nonzero((np.arange(most) < k[mine, None]) & np.isfinite(np.take_along_axis(order, best, 1)))
            parts.append(pd.DataFrame({"query": query_ids[mine][row], "doc": doc_ids[best[row, column]],
                                       "similarity": similarity[row, best[row, column]], "k": k[mine][row]}))
    return pd.concat(parts)


def nested_search(docs: DataFrame, tf: DataFrame, queries: DataFrame, query_tf: DataFrame, thresholds: list[int],
                  formula: str) -> DataFrame:
    """(``query``, ``rank``, ``doc``, ``similarity``): the ``k`` most similar documents of each query.

    ``docs`` holds every ``doc`` with its ``size``, ``tf`` their term counts
    (``doc``, ``term``, ``tf``), ``queries`` each ``query`` with its
    ``threshold``, one of ``thresholds``, and its ``k``, ``query_tf`` their term
    counts. Ranks follow the cosine rounded to six decimals, then the id;
    documents without a common term fill short lists.
    """
    thresholds = sorted(thresholds)
    levels = F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda threshold: threshold < F.col("size")))
    placed = docs.select("doc", levels.alias("level")).where("level > 0")
    at_level = {row["level"]: row["count"] for row in placed.groupBy("level").count().collect()}
    n_docs = np.array([sum(n for level, n in at_level.items() if level > corpus) for corpus in range(len(thresholds))], float)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(n_docs[0] / DOC_BLOCK), min(cores, math.ceil(n_docs[0] / 64)), 1)
    block = F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int").alias("block")

    # From here on terms are numbers, which take less room than words.
    numbers = numbered_terms(tf)
    tf, query_tf = (counts.join(numbers, "term").drop("term").withColumnRenamed("_term", "term") for counts in (tf, query_tf))
    counted = placed.join(tf, "doc")
    vocabulary = (counted.groupBy("term", "level").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("term").agg(F.collect_list(F.struct("level", "n")).alias("found"))
                  .select("term", idf_by_corpus(n_docs, formula, F.col("found.level"), F.col("found.n")).alias("idfs")))
    corpus = (F.array_position(F.array(*map(F.lit, thresholds)), F.col("threshold")) - 1).cast("int")
    asked = queries.select("query", "k", corpus.alias("corpus"))
    idf = F.element_at("idfs", F.col("corpus") + 1)
    raw = (query_tf.join(asked.select("query", "corpus"), "query").join(vocabulary, "term")
           .select("query", "term", idf.alias("idf"), (F.col("tf") * idf).alias("raw")).where("raw != 0"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("query")))
    # A document's weight is its count times the same idf, so both factors go with the query.
    weighed = asked.join(raw.select("query", "term", (F.col("raw") / norm * F.col("idf")).alias("weight")), "query", "left")

    part = F.pmod(F.xxhash64("query"), F.lit(query_blocks := math.ceil(queries.count() / QUERY_BLOCK) or 1)).cast("int")
    left = weighed.select(part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "query", "corpus", "k", "term", "weight")
    of_docs = placed.join(tf, "doc", "left").select(block, "doc", "level", "term", "tf", F.lit(None).cast("array<double>").alias("idfs"))
    terms = counted.select(block, "term").distinct().join(vocabulary, "term")
    of_terms = terms.select("block", F.lit(None).cast("long").alias("doc"), F.lit(None).cast("int").alias("level"), "term", F.lit(None).cast("long").alias("tf"), "idfs")
    right = of_docs.unionByName(of_terms).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    found = (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
             .applyInPandas(rank_block, "query long, doc long, similarity double, k int"))
    most = queries.agg(F.max("k")).first()[0] or 0
    ranked = top_per_group(found, ["query"], [rank_key(F.col("similarity")).desc(), F.col("doc")], int(most))
    return ranked.where("rank <= k").select("query", "rank", "doc", "similarity")
