"""The whole way from documents to token ids, compared with plain Python on made-up documents."""

import random
import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from stayscope.llm import byte_bpe
from tests.llm.test_text_models import WORDS, sentences

KNOWN = {word for words in WORDS.values() for word in words.split()}
ITEM = "which of these have that from the with and this of the and that"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected(texts):
    """Text of each surviving document: languages, near copies and leaks by comparison of everything, then marks."""
    kept = {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        if sum(word in KNOWN for word in words) * 2 > len(words):
            kept[doc_id] = text
    near = lambda a, b: 4 * len(a & b) >= 3 * len(a | b)
    groups = []
    for doc_id in kept:
        linked = [group for group in groups if any(near(shingles(kept[doc_id]), shingles(kept[other])) for other in group)]
        groups = [group for group in groups if group not in linked] + [sum(linked, []) + [doc_id]]
    first = {min(group) for group in groups}
    return {doc_id: re.sub(r"password = \w+", "[SECRET]", text) for doc_id, text in kept.items()
            if doc_id in first and ITEM not in " ".join(re.findall(r"\w+", text.lower()))}


def made_up():
    """Made-up documents in small languages: clean ones, copies, near copies, leaks, invented credentials and odd rows."""
    draw = random.Random(4)
    texts = dict(enumerate(text for seed, lang in enumerate(WORDS) for text in sentences(lang, 12, seed)))
    clean = list(texts.values())
    texts |= {100: clean[3], 101: clean[3], 102: clean[20] + " die", 103: "und " + clean[20]}
    texts |= {110: f"{clean[1][:60]}\n{ITEM.upper()}?\n{clean[2]}", 111: ITEM}
    texts |= {120: f"{sentences('en', 1, 50)[0]} password = {''.join(draw.choices('abcdef789', k=14))} {sentences('en', 1, 51)[0]}"}
    texts |= {130: None, 131: "", 132: "12 34 !", 133: "καλημέρα σας φίλοι μου πώς είστε", 134: " ".join(sentences("fr", 400, 52))}
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    lang = lambda doc_id: [*WORDS][doc_id // 12] if doc_id < 48 else None
    rows = [(doc_id, text, lang(doc_id), f"site-{doc_id % 5}", len(text or "")) for doc_id, text in made_up().items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "the")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_survivors_and_their_tokens(spark, folder):
    want = expected(made_up())
    assert {100, 101, 102, 103, 110, 111, 130, 131, 132, 133}.isdisjoint(want) and {0, 3, 20, 47, 120, 134} <= want.keys()
    vocabulary = byte_bpe.load_vocabulary()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in corpus_pipeline.run(spark, folder).collect()}
    assert found == {doc_id: library.encode_ordinary(text) for doc_id, text in want.items()}


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
