import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stayscope.operators import search_blocks

IDF = {"smooth": lambda n, df: math.log((1 + n) / (1 + df)) + 1, "log2": lambda n, df: math.log2(n / df)}


def plain_search(docs, queries, formula) -> dict:
    """Build every query's corpus on its own and compare the query with each of its documents."""
    found = {}
    for query, (threshold, k, words) in queries.items():
        corpus = {doc: Counter(text) for doc, (size, text) in docs.items() if size > threshold}
        df = Counter(word for text in corpus.values() for word in text)
        idf = {word: IDF[formula](len(corpus), n) for word, n in df.items()}

        def vector(text):
            raw = {word: n * idf[word] for word, n in text.items() if word in idf}
            norm = math.sqrt(sum(x * x for x in raw.values()))
            return {word: x / norm for word, x in raw.items()} if norm else {}

        asked = vector(Counter(words))
        scores = {doc: sum(x * vector(text).get(word, 0) for word, x in asked.items()) for doc, text in corpus.items()}
        found[query] = [(doc, round(scores[doc], 6)) for doc in sorted(corpus, key=lambda doc: (-round(scores[doc], 6), doc))[:max(k, 0)]]
    return found


@pytest.mark.parametrize("formula", sorted(IDF))
@pytest.mark.parametrize("chunk", [4096, 3])
def test_search_equals_plain_version(spark, monkeypatch, formula, chunk):
    monkeypatch.setattr(search_blocks, "TERM_CHUNK", chunk)
    monkeypatch.setattr(search_blocks, "QUERY_BLOCK", 17 * chunk)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(25)]
    docs = {doc: (draw.choice([0, 3, 7, 7, 50]), [draw.choice(words) for _ in range(draw.randint(0, 12))] + ["hotel"] * (doc % 9 > 0)) for doc in range(200)}
    queries = {query: (draw.choice([-1, 3, 7, 40, 90]), draw.choice([1, 5, 300]), [draw.choice(words + ["hotel", "unknown"]) for _ in range(draw.randint(0, 5))]) for query in range(60)}

    def counts(texts, name):
        rows = [(key, word, n) for key, text in texts.items() for word, n in Counter(text).items()]
        return spark.createDataFrame(rows, f"{name} long, term string, tf long")

    found = search_blocks.nested_search(
        spark.createDataFrame([(doc, size) for doc, (size, _) in docs.items()], "doc long, size int"),
        counts({doc: text for doc, (_, text) in docs.items()}, "doc"),
        spark.createDataFrame([(query, threshold, k) for query, (threshold, k, _) in queries.items()], "query long, threshold int, k int"),
        counts({query: text for query, (_, _, text) in queries.items()}, "query"), [-1, 3, 7, 40, 90], formula)
    lists = {query: [] for query in queries}
    for row in sorted(found.collect(), key=lambda row: row["rank"]):
        lists[row["query"]].append((row["doc"], pytest.approx(row["similarity"], abs=2e-6)))
    expected = plain_search(docs, queries, formula)
    assert {query: [doc for doc, _ in found] for query, found in lists.items()} == {query: [doc for doc, _ in found] for query, found in expected.items()}
    assert lists == expected


def test_ranking_in_strips_and_term_chunks_equals_full_product(monkeypatch):
    monkeypatch.setattr(search_blocks, "STRIP", 3)
    monkeypatch.setattr(search_blocks, "TERM_CHUNK", 4)
    rng = np.random.default_rng(2)
    words = [f"w{n:02}" for n in range(10)]
    tf, asked, idf = rng.integers(0, 3, (7, 10)), rng.integers(0, 2, (8, 10)), rng.uniform(1, 2, 10)
    tf[:, 0] = 1
    docs = pd.DataFrame([(float(d), 1, words[t], float(tf[d, t]), None) for d, t in zip(*tf.nonzero())], columns=["doc", "level", "term", "tf", "idfs"])
    terms = pd.DataFrame({"doc": np.nan, "level": np.nan, "term": words, "tf": np.nan, "idfs": [np.array([x]) for x in idf]})
    queries = pd.DataFrame([(q, 0, 1 + q % 3, words[t], 0.1) for q, t in zip(*asked.nonzero())], columns=["query", "corpus", "k", "term", "weight"])
    found = search_blocks.rank_block(queries, pd.concat([docs, terms], ignore_index=True))
    similarity = 0.1 * asked @ tf.T / np.linalg.norm(tf * idf, axis=1)
    for query in queries["query"].unique():
        best = sorted(range(7), key=lambda d: (-round(similarity[query, d], 6), d))[:1 + query % 3]
        mine = found[found["query"] == query]
        assert mine["doc"].tolist() == best
        assert np.allclose(mine["similarity"], similarity[query, best])


def test_queries_ranked_in_parts_equal_all_at_once(monkeypatch):
    """A large block of queries meets its documents part by part; some queries have no known word."""
    rng = np.random.default_rng(6)
    words, levels = np.arange(12), rng.integers(1, 4, 30)
    tf = rng.integers(0, 3, (30, 12))
    docs = pd.DataFrame([(d, levels[d], t, tf[d, t], None) for d, t in zip(*tf.nonzero())], columns=["doc", "level", "term", "tf", "idfs"])
    terms = pd.DataFrame({"doc": np.nan, "level": np.nan, "term": words, "tf": np.nan, "idfs": [rng.uniform(1, 2, 3) for _ in words]})
    queries = pd.DataFrame([(q, q % 4, 1 + q % 5, t, 0.2) for q in range(40) for t in rng.choice(15, 4, replace=False)],
                           columns=["query", "corpus", "k", "term", "weight"])
    block = pd.concat([docs, terms], ignore_index=True)
    whole = search_blocks.rank_block(queries, block)
    for name, value in {"QUERIES_AT_ONCE": 7, "STRIP": 3, "TERM_CHUNK": 5}.items():
        monkeypatch.setattr(search_blocks, name, value)
    pd.testing.assert_frame_equal(search_blocks.rank_block(queries, block).reset_index(drop=True), whole.reset_index(drop=True))
    assert set(whole["query"]) == {q for q in range(40) if q % 4 < 3}
