import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from stayscope.llm import byte_bpe, token_counts

# Made up: characters that the split pattern treats in different ways.
ODD_CHARACTERS = "abc  \n\t\x1c\x85\xa0　'sdrevllm12٣½,.!<|>éß漢字😀é\r\x00the and ing"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def random_texts(count: int, length: int) -> list[str]:
    draw = random.Random(1)
    return ["".join(draw.choice(ODD_CHARACTERS) for _ in range(draw.randint(0, length))) for _ in range(count)]


def test_encoding_equals_library(vocabulary, reference):
    for text in [*random_texts(5000, 40), "x" * 3000, "the " * 2000, "<|endoftext|>"]:
        assert ids(vocabulary.encoder.encode(text)) == reference.encode_ordinary(text)


def test_prefix_table_appends_and_edits(vocabulary):
    draw = random.Random(2)
    for text in random_texts(300, 30):
        data = text.encode()
        table = byte_bpe.PrefixTable(vocabulary)
        for start in range(0, len(data), 3):
            table.append(data[start:start + 3])
        assert table.tokens() == byte_bpe.PrefixTable(vocabulary, data).tokens()
        start = draw.randint(0, len(data))
        stop = draw.randint(start, len(data))
        table.replace(start, stop, b"ing")
        assert table.tokens() == byte_bpe.PrefixTable(vocabulary, data[:start] + b"ing" + data[stop:]).tokens()


def test_documents_round_trip(spark, vocabulary):
    rows = [(1, "Hello  world\n", 9), (1, "Hello  world\n", 9), (2, None, 9), (3, "", 9), (4, "\x00é漢", None), (None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    encoded = byte_bpe.encode_documents(docs, vocabulary)
    found = encoded.select("doc_id", "n_tokens", byte_bpe.decode_tokens("ids", vocabulary).alias("data")).collect()
    assert sorted((row.doc_id or 0, bytes(row.data)) for row in found) == sorted((i or 0, (text or "").encode()) for i, text, _ in rows)
    assert {row.n_tokens for row in found if not row.data} == {0}
    assert byte_bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_token_counts_equal_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    long = " ".join(random_texts(4000, 60))
    texts = [*random_texts(500, 40), long, long.replace(" ", ""), "a<|endoftext|>b " * 9000]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(-1, None, "clash"), (0, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
    with open(path, encoding="utf-8") as file:
        found = token_counts.count_tokens(docs, file.read()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        size = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size, size > 1024)


def test_cut_pieces_join_to_the_text():
    text = " ".join(random_texts(200, 60))
    pieces = token_counts.cut_safely(text, 50)
    assert "".join(pieces) == text and len(pieces) > 10
    assert token_counts.cut_safely("x" * 500, 50) == ["x" * 500]


def test_batches_are_balanced_by_bytes():
    batches = list(token_counts.balanced_batches(["漢字" * 10] * 30 + ["ab" * 10] * 30, limit=300))
    sizes = [sum(len(piece.encode()) for piece in batch) for _, batch in batches]
    assert all(300 <= size < 360 for size in sizes[:-1]) and sum(sizes) == 30 * 60 + 30 * 20
