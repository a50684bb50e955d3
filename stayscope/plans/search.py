"""Search jobs: tokens, TF-IDF corpora, query ranking and hotel-to-hotel similarity.

Two ranking methods exist, as on the application's search page:

* 'Generate Similar': lexicon-segmented tokens and log2 TF-IDF;
* 'Cosine Similarity': word tokens and smoothed TF-IDF.

The corpus is the lenient-cleaned catalogue with more stored comments than a
threshold; each hotel's document is its content (description plus score-class
tags). Every job answers for all queries or hotels in one distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.scores import EDGE_SPACE
from stayscope.functions.text import nfc
from stayscope.operators import blocks, similarity, tfidf, tokens
from stayscope.operators.cleaning import build_content, lenient_base
from stayscope.operators.search_blocks import nested_search
from stayscope.plans.catalogue import BUILD_CONTENT_SQL
from stayscope.plans.inputs import Inputs
from stayscope.plans.insight import lookup_hotel
from stayscope.session import materialize, scratch_path

GENERATE_SIMILAR = "Generate Similar"
COSINE_SIMILARITY = "Cosine Similarity"
DEFAULT_K = 5
DEFAULT_MIN_REVIEWS = 5
QUERY_CHARS = 250
# Distinct review thresholds handled in one pass; more thresholds take more passes.
CORPORA_PER_PASS = 256


class Corpus:
    """Documents, postings and vocabulary of one search method over one catalogue cut."""

    def __init__(self, inputs: Inputs, method: str, min_reviews: int = DEFAULT_MIN_REVIEWS,
                 hotels: DataFrame | None = None):
        """``hotels`` replaces the lenient profile above ``min_reviews`` by another cleaned catalogue."""
        self.inputs = inputs
        self.method = method
        content = build_content(inputs.lenient(min_reviews) if hotels is None else hotels)
        self.content = content
        if method == COSINE_SIMILARITY:
            self.docs = tokens.tokenize_words(content, "content", inputs.stopwords)
            self.formula = "smooth"
        else:
            self.docs = tokens.tokenize_segmented(content, "content", inputs.lexicon,
                                                  inputs.stopwords)
            self.formula = "log2"
        # The tokenized corpus feeds term counts, the document count and the
        # candidate list; it is checkpointed once instead of re-tokenized.
        self.docs = materialize(self.docs.select("hotel_id", "tokens"))
        self.tf = tfidf.term_counts(self.docs, "hotel_id")
        n_docs = self.docs.count()
        self.vocab = tfidf.with_idf(tfidf.document_frequency(self.tf), n_docs, self.formula)
        self.postings = tfidf.weigh(self.tf, self.vocab, "hotel_id")

    def query_tokens(self, queries: DataFrame) -> DataFrame:
        return query_tokens(queries, self.method, self.inputs)

    def query_postings(self, queries: DataFrame) -> DataFrame:
        qtf = tfidf.term_counts(self.query_tokens(queries), "query_id")
        return tfidf.weigh(qtf, self.vocab, "query_id")


def query_text(queries: DataFrame) -> DataFrame:
    """The searched text: the first 250 characters, NULL read as empty."""
    return queries.withColumn("text", F.substring(F.coalesce(F.col("query_text"), F.lit("")), 1, QUERY_CHARS))


def query_tokens(queries: DataFrame, method: str, inputs: Inputs) -> DataFrame:
    texts = query_text(queries)
    if method == COSINE_SIMILARITY:
        return tokens.tokenize_words(texts, "text", inputs.stopwords)
    seg = tokens.tokenize_segmented(texts, "text", inputs.lexicon, inputs.stopwords)
    return seg


def _search(spark: SparkSession, base: str, method: str) -> DataFrame:
    inputs = Inputs(spark, base)
    queries = inputs.raw("search_queries").select(
        "query_id", "query_text", F.lit(method).alias("method"), F.lit(DEFAULT_MIN_REVIEWS).alias("corpus"), F.lit(DEFAULT_K).alias("k"))
    return rank_queries(inputs, queries).drop("method")


def search_log2(spark: SparkSession, base: str) -> DataFrame:
    """Top 5 hotels for every logged query under 'Generate Similar'."""
    return _search(spark, base, GENERATE_SIMILAR)


def search_smooth(spark: SparkSession, base: str) -> DataFrame:
    """Top 5 hotels for every logged query under 'Cosine Similarity'."""
    return _search(spark, base, COSINE_SIMILARITY)


def vectorize_queries(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    corpus = Corpus(inputs, COSINE_SIMILARITY)
    return corpus.query_postings(inputs.raw("search_queries"))


def query_similarity(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    corpus = Corpus(inputs, COSINE_SIMILARITY)
    qpost = corpus.query_postings(inputs.raw("search_queries"))
    return blocks.crossed_pairs(qpost, corpus.postings, "query_id", "hotel_id")


def pairwise_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of corpus hotels with positive cosine, self pairs included."""
    corpus = Corpus(Inputs(spark, base), COSINE_SIMILARITY)
    return blocks.blocked_pairs(corpus.postings, corpus.docs, "hotel_id", "left_id", "right_id")


def similar_hotels_of(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """The k most similar other corpus hotels of every corpus hotel (exact, block products)."""
    return blocks.blocked_top_k(corpus.postings, corpus.docs, "hotel_id", "similar_id", k)


def pick_similar_hotels(spark: SparkSession, base: str) -> DataFrame:
    """The five hotels most similar to each logged pick; neighbours are worked out for picked hotels only."""
    inputs = Inputs(spark, base)
    corpus = Corpus(inputs, COSINE_SIMILARITY)
    picks = lookup_hotel(spark, base).select("pick_id", "hotel_id")
    picked = picks.select("hotel_id").distinct()
    near = blocks.blocked_top_k(corpus.postings, corpus.docs, "hotel_id", "similar_id", DEFAULT_K, owners=picked)
    names = inputs.catalogue.select(F.col("hotel_id").alias("similar_id"), F.col("hotel_name").alias("similar_name"))
    return picks.join(near, "hotel_id").join(names, "similar_id").select(
        "pick_id", "hotel_id", "rank", "similar_id", "similar_name", "similarity")


def search_term_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every searched word: searches that use it, searchable hotels that mention it, and its latest search."""
    inputs = Inputs(spark, base)
    searched = (query_tokens(inputs.raw("search_queries"), COSINE_SIMILARITY, inputs)
                .select("submitted_at", F.explode(F.array_distinct("tokens")).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("search_count"), F.max("submitted_at").alias("last_searched_at")))
    mentioned = (tokenize_words(spark, base).select(F.explode(F.array_distinct("tokens")).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("hotel_count")))
    return searched.join(mentioned, "word", "left").select(
        "word", "search_count", F.coalesce("hotel_count", F.lit(0)).alias("hotel_count"), "last_searched_at")


def similar_hotels_by_city(spark: SparkSession, base: str) -> DataFrame:
    """The five most similar other hotels in each hotel's own city, the last part of its address."""
    inputs = Inputs(spark, base)
    corpus = Corpus(inputs, COSINE_SIMILARITY)
    city = F.regexp_replace(F.substring_index("hotel_address", ",", -1), EDGE_SPACE, "")
    placed = (corpus.docs.select("hotel_id").join(inputs.catalogue.select("hotel_id", city.alias("city")), "hotel_id")
              .where(F.col("city") != "").withColumn("city_key", F.lower(nfc(F.col("city")))))
    near = blocks.top_k_within(corpus.postings, placed, "hotel_id", "similar_id", "city_key", DEFAULT_K)
    return near.join(placed.select("hotel_id", "city"), "hotel_id").select("hotel_id", "city", "rank", "similar_id", "similarity")


def similar_hotels(spark: SparkSession, base: str) -> DataFrame:
    return similar_hotels_of(Corpus(Inputs(spark, base), COSINE_SIMILARITY))


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    return Corpus(Inputs(spark, base), COSINE_SIMILARITY).tf


def build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return Corpus(Inputs(spark, base), COSINE_SIMILARITY).vocab.select("term", "df")


def tfidf_smooth(spark: SparkSession, base: str) -> DataFrame:
    return Corpus(Inputs(spark, base), COSINE_SIMILARITY).postings


def tfidf_log2(spark: SparkSession, base: str) -> DataFrame:
    return Corpus(Inputs(spark, base), GENERATE_SIMILAR).postings


def tokenize_words(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    content = build_content(inputs.lenient(DEFAULT_MIN_REVIEWS))
    return tokens.tokenize_words(content, "content", inputs.stopwords).select("hotel_id", "tokens")


def tokenize_segmented(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    content = build_content(inputs.lenient(DEFAULT_MIN_REVIEWS))
    return tokens.tokenize_segmented(content, "content", inputs.lexicon,
                                     inputs.stopwords).select("hotel_id", "tokens")


def segment_compounds(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    content = build_content(inputs.lenient(DEFAULT_MIN_REVIEWS))
    return tokens.segment_compounds(content, "content", inputs.lexicon).select("hotel_id", "tokens")


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    content = build_content(inputs.lenient(DEFAULT_MIN_REVIEWS))
    split = tokens.split_lower(content, "content")
    return tokens.remove_stopwords(split, "tokens", inputs.stopwords).select("hotel_id", "tokens")


def tokenize_reviews(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    bodies = inputs.reviews.where(F.col("body").isNotNull())
    return tokens.tokenize_reviews(bodies, "body", inputs.lexicon,
                                   inputs.stopwords).select("review_id", "tokens")


# ---------------------------------------------------------------------------
# End-to-end search over the query log: every query with its own method,
# review threshold and k.

def normalized_queries(queries: DataFrame) -> DataFrame:
    """Apply the log's defaults: method, threshold and k default to the page's."""
    return queries.select(
        "query_id", "query_text",
        F.coalesce(F.col("method"), F.lit(GENERATE_SIMILAR)).alias("method"),
        F.coalesce(F.col("min_reviews"), F.lit(DEFAULT_MIN_REVIEWS)).alias("corpus"),
        F.coalesce(F.col("top_k"), F.lit(DEFAULT_K)).alias("k"))


def _corpus_plan(queries: DataFrame) -> list[tuple[str, list[int]]]:
    """Passes over the distinct (method, threshold) corpora in use.

    One small row per distinct threshold of the log is collected; thresholds
    are grouped into passes of at most ``CORPORA_PER_PASS`` so the
    weights of a term in all corpora of a pass fit one row.
    """
    by_method: dict[str, list[int]] = {}
    for row in queries.where(F.col("k") >= 1).select("method", "corpus").distinct().collect():
        by_method.setdefault(row["method"], []).append(row["corpus"])
    return [(method, sorted(found)[start:start + CORPORA_PER_PASS])
            for method, found in sorted(by_method.items()) for start in range(0, len(found), CORPORA_PER_PASS)]


class SearchIndex:
    """Tokenized catalogue documents per method, built once and reused.

    Medians come from the whole lenient population, so the documents do not
    depend on any query's review threshold; every batch of queries (a
    stream's micro-batches included) ranks against the same checkpointed
    documents and only builds the per-threshold weights it needs.
    """

    FORMULA = {COSINE_SIMILARITY: "smooth", GENERATE_SIMILAR: "log2"}

    def __init__(self, inputs: Inputs):
        self.inputs = inputs
        self._docs: dict[str, tuple[DataFrame, DataFrame]] = {}
        self._content: DataFrame | None = None

    def content(self) -> DataFrame:
        """(hotel_id, content, comments_count) of every imputed hotel, shared by both methods."""
        if self._content is None:
            base_hotels = lenient_base(self.inputs.catalogue)
            self._content = materialize(build_content(base_hotels).join(
                base_hotels.select("hotel_id", "comments_count"), "hotel_id"), "content")
        return self._content

    def documents(self, method: str) -> tuple[DataFrame, DataFrame]:
        """Every imputed hotel as (doc, size), its size being its stored comments, and their term counts."""
        if method not in self._docs:
            inputs = self.inputs
            content = self.content()
            if method == COSINE_SIMILARITY:
                docs = tokens.tokenize_words(content, "content", inputs.stopwords)
            else:
                docs = tokens.tokenize_segmented(content, "content", inputs.lexicon,
                                                 inputs.stopwords)
            docs = materialize(docs.select(F.col("hotel_id").alias("doc"), F.col("comments_count").alias("size"), "tokens"))
            self._docs[method] = docs.select("doc", "size"), materialize(tfidf.term_counts(docs, "doc"))
        return self._docs[method]


ANSWERS = "query_id bigint, method string, rank int, hotel_id bigint, hotel_name string, similarity double"


def rank_queries(inputs: Inputs, queries: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """Ranked hotels for normalised queries (see ``normalized_queries``).

    Each threshold's corpus is the set of imputed hotels above it, with its
    own document count and document frequencies. Terms are counted once for
    all of them.
    """
    index = index or SearchIndex(inputs)
    results = []
    for method, thresholds in _corpus_plan(queries):
        if method not in SearchIndex.FORMULA:
            raise ValueError(f"unknown search method {method!r}; known are {', '.join(SearchIndex.FORMULA)}")
        formula = SearchIndex.FORMULA[method]
        docs, tf = index.documents(method)
        mine = queries.where((F.col("method") == method) & (F.col("k") >= 1) & F.col("corpus").isin(thresholds))
        query_tf = tfidf.term_counts(query_tokens(mine, method, inputs), "query_id").withColumnRenamed("query_id", "query")
        asked = mine.select(F.col("query_id").alias("query"), F.col("corpus").alias("threshold"), "k")
        ranked = nested_search(docs, tf, asked, query_tf, thresholds, formula)
        sim = similarity.rank_key(F.col("similarity")) if formula == "smooth" else F.col("similarity")
        results.append(ranked.select(F.col("query").alias("query_id"), F.lit(method).alias("method"), "rank",
                                     F.col("doc").alias("hotel_id"), sim.alias("similarity")))
    if not results:
        return inputs.spark.createDataFrame([], ANSWERS)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    names = inputs.catalogue.select("hotel_id", "hotel_name")
    return out.join(names, "hotel_id").select("query_id", "method", F.col("rank").cast("int").alias("rank"),
                                              "hotel_id", "hotel_name", "similarity")


def hotel_search(spark: SparkSession, base: str) -> DataFrame:
    """Answer the whole query log and publish the ranked results table."""
    inputs = Inputs(spark, base)
    ranked = rank_queries(inputs, normalized_queries(inputs.raw("search_queries")))
    out = scratch_path(spark, "search_results")
    ranked.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def approx_similar_hotels(spark: SparkSession, base: str) -> DataFrame:
    """Approximate five nearest other hotels with exact similarities (see ``approx_top_k``)."""
    corpus = Corpus(Inputs(spark, base), COSINE_SIMILARITY)
    return similarity.approx_top_k(corpus.postings, corpus.docs, "hotel_id", "similar_id", DEFAULT_K)


# ---------------------------------------------------------------------------
# DuckDB statements of the cosine-method results (word tokens need no lexicon).


_WORDS = "regexp_extract_all(lower(nfc_normalize({})), '[\\pL\\pN_]{{2,}}')"
SMOOTH_CTE = (
    "content AS (" + BUILD_CONTENT_SQL + "), "
    "stop AS (SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL), "
    "dtok AS (SELECT hotel_id, unnest(" + _WORDS.format("content") + ") AS term FROM content), "
    "dkept AS (SELECT * FROM dtok WHERE term NOT IN (SELECT word FROM stop)), "
    "tf AS (SELECT hotel_id, term, count(*) AS tf FROM dkept GROUP BY ALL), "
    "n AS (SELECT count(*) AS n FROM content), "
    "vocab AS (SELECT term, count(*) AS df, ln((1 + (SELECT n FROM n)) / (1 + count(*))) + 1 AS idf "
    "FROM tf GROUP BY term), "
    "raw AS (SELECT hotel_id, term, tf * idf AS raw FROM tf JOIN vocab USING (term)), "
    "post AS (SELECT hotel_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY hotel_id)) AS weight FROM raw), "
    "q AS (SELECT query_id, substr(coalesce(query_text, ''), 1, 250) AS text FROM search_queries), "
    "qtok AS (SELECT query_id, unnest(" + _WORDS.format("text") + ") AS term FROM q), "
    "qtf AS (SELECT query_id, term, count(*) AS tf FROM qtok WHERE term NOT IN (SELECT word FROM stop) GROUP BY ALL), "
    "qraw AS (SELECT query_id, term, tf * idf AS raw FROM qtf JOIN vocab USING (term)), "
    "qpost AS (SELECT query_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY query_id)) AS weight FROM qraw), "
    "qsim AS (SELECT query_id, hotel_id, sum(q.weight * d.weight) AS similarity FROM qpost q JOIN post d "
    "USING (term) GROUP BY ALL)")
TERM_COUNTS_SQL = f"WITH {SMOOTH_CTE} SELECT hotel_id, term, tf FROM tf"
BUILD_VOCABULARY_SQL = f"WITH {SMOOTH_CTE} SELECT term, df FROM vocab"
TFIDF_SMOOTH_SQL = f"WITH {SMOOTH_CTE} SELECT hotel_id, term, weight FROM post"
VECTORIZE_QUERIES_SQL = f"WITH {SMOOTH_CTE} SELECT query_id, term, weight FROM qpost"
QUERY_SIMILARITY_SQL = f"WITH {SMOOTH_CTE} SELECT query_id, hotel_id, similarity FROM qsim WHERE similarity > 0"
PAIRWISE_SIMILARITY_SQL = (
    f"WITH {SMOOTH_CTE} SELECT a.hotel_id AS left_id, b.hotel_id AS right_id, sum(a.weight * b.weight) AS similarity "
    "FROM post a JOIN post b USING (term) GROUP BY ALL HAVING sum(a.weight * b.weight) > 0")
SEARCH_SMOOTH_SQL = (
    f"WITH {SMOOTH_CTE}, cand AS (SELECT q.query_id, c.hotel_id, coalesce(s.similarity, 0) AS similarity "
    "FROM q CROSS JOIN content c LEFT JOIN qsim s ON s.query_id = q.query_id AND s.hotel_id = c.hotel_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, hotel_id) AS rank "
    "FROM cand) SELECT query_id, CAST(rank AS INTEGER) AS rank, r.hotel_id, h.hotel_name, round(similarity, 6) "
    "AS similarity FROM r JOIN (SELECT DISTINCT hotel_id, hotel_name FROM hotel_info) h USING (hotel_id) WHERE rank <= 5")
SIMILAR_HOTELS_SQL = (
    f"WITH {SMOOTH_CTE}, pairs AS (SELECT a.hotel_id AS l, b.hotel_id AS r, sum(a.weight * b.weight) AS s "
    "FROM post a JOIN post b USING (term) GROUP BY ALL), "
    "cand AS (SELECT x.hotel_id, y.hotel_id AS similar_id, coalesce(p.s, 0) AS similarity FROM content x "
    "JOIN content y ON x.hotel_id <> y.hotel_id LEFT JOIN pairs p ON p.l = x.hotel_id AND p.r = y.hotel_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY round(similarity, 6) DESC, similar_id) AS rank "
    "FROM cand) SELECT hotel_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity FROM r WHERE rank <= 5")
SIMILAR_HOTELS_BY_CITY_SQL = (
    f"WITH {SMOOTH_CTE}, pairs AS (SELECT a.hotel_id AS l, b.hotel_id AS r, sum(a.weight * b.weight) AS s "
    "FROM post a JOIN post b USING (term) GROUP BY ALL), "
    "city AS (SELECT DISTINCT hotel_id, regexp_replace(regexp_extract(hotel_address, '[^,]*$'), "
    "'^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS city FROM hotel_info WHERE hotel_id IN (SELECT hotel_id FROM content)), "
    "cand AS (SELECT x.hotel_id, x.city, y.hotel_id AS similar_id, coalesce(p.s, 0) AS similarity FROM city x "
    "JOIN city y ON x.hotel_id <> y.hotel_id AND lower(nfc_normalize(x.city)) = lower(nfc_normalize(y.city)) AND x.city <> '' "
    "LEFT JOIN pairs p ON p.l = x.hotel_id AND p.r = y.hotel_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY round(similarity, 6) DESC, similar_id) AS rank "
    "FROM cand) SELECT hotel_id, city, CAST(rank AS INTEGER) AS rank, similar_id, similarity FROM r WHERE rank <= 5")
_STOP_LIST = "(SELECT list(DISTINCT word) AS sl FROM stopwords WHERE word IS NOT NULL) s"
TOKENIZE_WORDS_SQL = (
    "WITH content AS (" + BUILD_CONTENT_SQL + ") SELECT hotel_id, list_filter(" + _WORDS.format("content")
    + ", lambda t: NOT list_contains(s.sl, t)) AS tokens FROM content, " + _STOP_LIST)
REMOVE_STOPWORDS_SQL = (
    "WITH content AS (" + BUILD_CONTENT_SQL + ") SELECT hotel_id, list_filter(list_filter("
    "regexp_split_to_array(lower(content), '\\s+'), lambda x: x <> ''), lambda t: NOT list_contains(s.sl, t)) "
    "AS tokens "
    "FROM content, " + _STOP_LIST)
