import math
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from stayscope.functions.dates import review_day
from stayscope.functions.scores import lenient_score, score_class, strict_score
from stayscope.functions.text import TEXTS_AT_ONCE, lexicon_phrases, nfc, phrase_sizes, pseudo_user, segment
from stayscope.operators import tfidf, tokens
from stayscope.operators.similarity import cosine
from stayscope.plans import catalogue as catalogue_jobs
from stayscope.plans import search
from stayscope.plans.inputs import Inputs
from tests.conftest import same_values


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_score_rules(spark):
    raw = ["8,5", "8.5", "10", " 8,5 ", "-1", "1e1", ".5", "1,234,5", "No information", "8d", "NaN", "", None, "inf"]
    assert one_column(spark, raw, lenient_score) == [8.5, 8.5, 10.0, 8.5, -1.0, 10.0, 0.5] + [None] * 7
    assert one_column(spark, raw, strict_score) == [8.5, 8.5, 10.0] + [None] * 11
    assert one_column(spark, [5.9, 6.0, 7.9, 8.0, None], score_class, "double") == \
        ["low", "medium", "medium", "high", "unknown"]


def test_review_dates_read_as_written(spark):
    got = one_column(spark, ["Đã nhận xét vào 25 tháng 7 năm 2023", "7 tháng 5 2023", "5 tháng 13 2023",
                             "31 tháng 2 2023", "Reviewed July 25, 2023", "unknown", None], review_day)
    assert [str(d) if d else None for d in got] == ["2023-07-25", "2023-05-07", None, None, None, None, None]


def test_pseudo_user(spark):
    df = spark.createDataFrame([(" An ", None, "Couple"), (None, None, None), ("ĐỨC", "Việt Nam ", "x")],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(pseudo_user(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["an_couple", "", "đức_việt nam_x"]


def test_nfc_only_changes_decomposed_text(spark):
    composed = "Khách sạn gần biển"
    decomposed = unicodedata.normalize("NFD", composed)
    assert one_column(spark, [composed, decomposed, None], nfc) == [composed, composed, None]


def test_segmentation_is_leftmost_longest(spark):
    lexicon = ["a b", "a b c", "c d"]
    got = one_column(spark, ["a b c d", "A B c, d", "x a b", "location_high a b"],
                     lambda c: segment(c, lexicon))
    assert got == [["a_b_c", "d"], ["A_B_c", ",", "d"], ["x", "a_b"], ["location_high", "a_b"]]


def test_tokenize_words_and_stopwords(spark):
    df = spark.createDataFrame([(1, "khách sạn ở 5 sao 24h location_high"), (2, "a a b"),
                                (3, unicodedata.normalize("NFD", "Khách Sạn"))], "id long, t string")
    none = []
    got = {r.id: r.tokens for r in tokens.tokenize_words(df, "t", none).collect()}
    assert got[1] == ["khách", "sạn", "sao", "24h", "location_high"]
    assert got[3] == ["khách", "sạn"]
    stop = ["b"]
    split = tokens.split_lower(df.where("id = 2"), "t")
    assert tokens.remove_stopwords(split, "tokens", stop).first().tokens == ["a", "a"]


def test_long_stop_list(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a", "c"]), (2, ["b"]), (3, None)], "id long, tokens array<string>")
    stop = ["b"] + [f"word{i}" for i in range(20_000)]
    got = {r.id: r.tokens for r in tokens.remove_stopwords(df, "tokens", stop).collect()}
    assert got == {1: ["a", "a", "c"], 2: [], 3: None}


def test_word_list_refuses_tables_that_are_no_dictionary(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 2)
    words = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "word string")
    assert tokens.word_list(words, "word") == ["a", "b"]
    with pytest.raises(ValueError):
        tokens.word_list(words.union(spark.createDataFrame([("c",)], "word string")), "word")


DOCS = [(1, "pool beach beach hotel"), (2, "pool city hotel"), (3, "city market hotel")]


def _postings(spark, formula):
    docs = spark.createDataFrame(DOCS, "hotel_id long, text string")
    docs = docs.withColumn("tokens", F.split("text", " "))
    return tfidf.tfidf(docs, "hotel_id", formula)


def test_tfidf_hand_values(spark):
    post, vocab = _postings(spark, "smooth")
    idf = {r.term: r.idf for r in vocab.collect()}
    assert idf["beach"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["pool"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["hotel"] == pytest.approx(1.0)
    left = post.withColumnRenamed("hotel_id", "l")
    right = post.withColumnRenamed("hotel_id", "r")
    sims = {(r.l, r.r): r.similarity for r in cosine(left, right, "l", "r").collect()}
    assert sims[(1, 2)] == pytest.approx(0.340429, abs=1e-6)
    assert sims[(1, 3)] == pytest.approx(0.113199, abs=1e-6)
    assert sims[(2, 3)] == pytest.approx(0.544328, abs=1e-6)
    post2, vocab2 = _postings(spark, "log2")
    idf2 = {r.term: r.idf for r in vocab2.collect()}
    assert idf2["beach"] == pytest.approx(1.584963, abs=1e-6) and idf2["hotel"] == 0
    assert post2.where("term = 'hotel'").count() == 0
    sq = post2.groupBy("hotel_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sq)


# ---------------------------------------------------------------------------
# Brute-force versions over a real folder.

JAVA_SPACE = " \t\n\x0b\f\r"
SYLLABLE = regex.compile(r"[\p{L}\p{N}_]+|\.\.\.|[^ \t\n\x0b\f\r]")
WORD = regex.compile(r"^[\p{L}\p{N}_]+$")


def py_segment(text, lexicon):
    syl = SYLLABLE.findall(unicodedata.normalize("NFC", text))
    out, i = [], 0
    while i < len(syl):
        for n in (4, 3, 2):
            part = syl[i:i + n]
            if len(part) == n and all(WORD.match(p) for p in part) and \
                    " ".join(p.lower() for p in part) in lexicon:
                out.append("_".join(part))
                i += n
                break
        else:
            out.append(syl[i])
            i += 1
    return out


def py_words(text, stop):
    runs = regex.findall(r"[\p{L}\p{N}_]{2,}", unicodedata.normalize("NFC", text).lower())
    return [t for t in runs if t not in stop]


@pytest.fixture(scope="module")
def corpus(spark, sf01):
    inputs = Inputs(spark, sf01)
    content = {r.hotel_id: r.content for r in catalogue_jobs.build_content(spark, sf01).collect()}
    lexicon = {unicodedata.normalize("NFC", p).lower() for p in inputs.lexicon}
    stop = set(inputs.stopwords)
    return inputs, content, lexicon, stop


def test_segmentation_matches_python(spark, sf01, corpus):
    _, content, lexicon, _ = corpus
    got = {r.hotel_id: r.tokens for r in search.segment_compounds(spark, sf01).collect()}
    assert got.keys() == content.keys()
    for h, text in content.items():
        assert got[h] == py_segment(text, lexicon), h


def test_search_smooth_matches_python(spark, sf01, corpus):
    inputs, content, _, stop = corpus
    docs = {h: py_words(t, stop) for h, t in content.items()}
    n = len(docs)
    df = {}
    for toks in docs.values():
        for t in set(toks):
            df[t] = df.get(t, 0) + 1
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}

    def vec(toks):
        raw = {}
        for t in toks:
            if t in idf:
                raw[t] = raw.get(t, 0) + idf[t]
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm else {}

    dvec = {h: vec(t) for h, t in docs.items()}
    queries = inputs.raw("search_queries").toPandas()
    expected = {}
    for q in queries.itertuples():
        text = (q.query_text or "")[:250]
        qv = vec(py_words(text, stop))
        scores = [(round(sum(w * dvec[h].get(t, 0.0) for t, w in qv.items()), 6), h) for h in dvec]
        scores.sort(key=lambda s: (-s[0], s[1]))
        expected[q.query_id] = [h for _, h in scores[:5]]
    got = {}
    for r in search.search_smooth(spark, sf01).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.hotel_id
    assert set(got) == set(expected)
    for qid, hotels in expected.items():
        assert [got[qid][i + 1] for i in range(len(hotels))] == hotels, qid


def test_similar_hotels_match_pairwise(spark, sf01):
    pairs = search.pairwise_similarity(spark, sf01).toPandas()
    sim = {(r.left_id, r.right_id): r.similarity for r in pairs.itertuples()}
    assert all(abs(sim[(a, b)] - sim[(b, a)]) < 1e-9 for a, b in sim)
    assert all(0 < v <= 1 + 1e-9 for v in sim.values())
    ids = sorted(r.hotel_id for r in catalogue_jobs.build_content(spark, sf01).select("hotel_id").collect())
    got = search.similar_hotels(spark, sf01).toPandas()
    for h in ids:
        scores = sorted(((round(sim.get((h, o), 0.0), 6), o) for o in ids if o != h), key=lambda s: (-s[0], s[1]))
        want = [o for _, o in scores[:5]]
        mine = got[got.hotel_id == h].sort_values("rank").similar_id.tolist()
        assert mine == want, h


def test_segmentation_with_a_full_size_lexicon(spark, sf01, corpus):
    inputs, content, small, _ = corpus
    made_up = [f"khách {i} sạn" for i in range(15_000)]
    phrases = [r.phrase for r in inputs.raw("compound_lexicon").collect()] + sorted(small) + made_up
    assert len(set(phrases)) > 50_000
    texts = catalogue_jobs.build_content(spark, sf01)
    got = {r.hotel_id: r.tokens for r in tokens.segment_compounds(texts, "content", phrases).collect()}
    known = {unicodedata.normalize("NFC", p).lower() for p in phrases}
    assert got == {hotel: py_segment(text, known) for hotel, text in content.items()}


REVIEW_DROP = set("!?.,:;()+/\"&%-_[]“”'")


def test_review_tokens_match_python(spark, sf01, corpus):
    inputs, _, lexicon, stop = corpus
    bodies = {r.review_id: r.body for r in inputs.reviews.where("body IS NOT NULL").collect()}
    got = {r.review_id: r.tokens for r in search.tokenize_reviews(spark, sf01).collect()}
    assert got
    for review, found in got.items():
        lowered = unicodedata.normalize("NFC", bodies[review]).lower()
        kept = [regex.sub("[0-9]+", "", t) for t in py_segment(lowered, lexicon)]
        assert found == [t for t in kept if t not in REVIEW_DROP and t not in stop and len(t) > 2], review


SEARCH_DROP = {"", ",", ".", "...", "-", ":", ";", "?", "%", "(", ")", "+", "/", "'", "&"}


def py_segmented_tokens(text, lexicon, stop):
    toks = [regex.sub(r"[0-9]+", "", t) for t in py_segment(text, lexicon)]
    toks = [t.lower() for t in toks if t not in SEARCH_DROP]
    return [t for t in toks if t not in stop]


def test_search_log2_matches_python(spark, sf01, corpus):
    inputs, content, lexicon, stop = corpus
    docs = {h: py_segmented_tokens(t, lexicon, stop) for h, t in content.items()}
    docs = {h: t for h, t in docs.items() if t}
    n = len(docs)
    df = {}
    for toks in docs.values():
        for t in set(toks):
            df[t] = df.get(t, 0) + 1
    idf = {t: math.log2(n / d) for t, d in df.items()}

    def vec(toks):
        raw = {}
        for t in toks:
            if t in idf:
                raw[t] = raw.get(t, 0) + idf[t]
        raw = {t: v for t, v in raw.items() if v != 0}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm else {}

    dvec = {h: vec(t) for h, t in docs.items()}
    expected = {}
    for q in inputs.raw("search_queries").toPandas().itertuples():
        qv = vec(py_segmented_tokens((q.query_text or "")[:250], lexicon, stop))
        scores = sorted(((round(sum(w * dvec[h].get(t, 0.0) for t, w in qv.items()), 6), h) for h in dvec),
                        key=lambda s: (-s[0], s[1]))
        expected[q.query_id] = [h for _, h in scores[:5]]
    got = {}
    for r in search.search_log2(spark, sf01).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.hotel_id
    assert set(got) == set(expected)
    for qid, hotels in expected.items():
        assert [got[qid][i + 1] for i in range(len(hotels))] == hotels, qid


def test_hotel_search_uses_each_query_settings(spark, sf01):
    full = search.hotel_search(spark, sf01).toPandas()
    queries = Inputs(spark, sf01).raw("search_queries").toPandas()
    method = queries.method.fillna("Generate Similar")
    k = queries.top_k.fillna(5)
    plain = queries[(queries.min_reviews.fillna(5) == 5) & (k == 5)]
    for name, job in (("Cosine Similarity", search.search_smooth), ("Generate Similar", search.search_log2)):
        ids = set(plain[method[plain.index] == name].query_id)
        single = job(spark, sf01).toPandas()
        a = full[full.query_id.isin(ids)].sort_values(["query_id", "rank"])
        b = single[single.query_id.isin(ids)].sort_values(["query_id", "rank"])
        assert a.hotel_id.tolist() == b.hotel_id.tolist()
    counts = full.groupby("query_id").size()
    for q in queries.itertuples():
        want_k = 5 if q.top_k != q.top_k or q.top_k is None else int(q.top_k)
        if want_k < 1:
            assert q.query_id not in counts.index
        else:
            assert counts.get(q.query_id, 0) <= want_k


def test_search_passes_do_not_change_answers(spark, sf01, monkeypatch):
    inputs = Inputs(spark, sf01)
    queries = search.normalized_queries(inputs.raw("search_queries"))
    cols = ["query_id", "method", "rank", "hotel_id", "similarity"]
    one = search.rank_queries(inputs, queries).toPandas().sort_values(["query_id", "rank"])
    monkeypatch.setattr(search, "CORPORA_PER_PASS", 2)
    many = search.rank_queries(inputs, queries).toPandas().sort_values(["query_id", "rank"])
    a = [tuple(r) for r in one[cols].values.tolist()]
    b = [tuple(r) for r in many[cols].values.tolist()]
    assert same_values(tuple(a), tuple(b))


def test_segments_of_more_texts_than_are_held_at_once(spark):
    """Only syllables that start a phrase are looked up, and tokens stay with their texts across parts of a batch."""
    phrases = ["sân bay", "sân bay quốc tế", "nhà hàng"]
    assert phrase_sizes(lexicon_phrases(phrases)) == {"sân": [4, 2], "nhà": [2]}
    texts = ["Sân bay quốc tế", None, "sân bay lớn", "Nhà hàng sân"] * TEXTS_AT_ONCE
    got = one_column(spark, texts, lambda c: segment(c, phrases))
    assert got == [["Sân_bay_quốc_tế"], None, ["sân_bay", "lớn"], ["Nhà_hàng", "sân"]] * TEXTS_AT_ONCE
