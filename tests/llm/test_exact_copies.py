import hashlib
import random
import re

import numpy as np

from stayscope.llm import exact_copies


def expected_copies(rows) -> list[tuple]:
    """A plain version: group the texts in a dictionary."""
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = []
    for doc_id, text in rows:
        data = re.sub("[ \t-\r]", "", text or "")
        keep_id = min(groups[data])[3]
        found.append((doc_id, keep_id, len(groups[data]), doc_id == keep_id, hashlib.sha256(data.encode()).hexdigest()))
    return sorted(found, key=str)


def test_copies_equal_plain_grouping(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a b", "ab", "a\x0bb", "a b", "é \U0001f600", "é\U0001f600", "long " * 200_000]
    texts += ["".join(draw.choice("ab \n") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    rows = [(index, text) for index, text in enumerate(texts)] + [(None, "a b"), (None, "alone"), (3, "a b"), (500, "long" * 200_000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, key int").repartition(5)
    for bucket_bytes in (exact_copies.BUCKET_BYTES, 50):
        found = exact_copies.exact_copies(docs, bucket_bytes)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, found.collect()), key=str) == expected_copies(rows)


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_full_buckets_are_split():
    directory = exact_copies.grow_directory(np.array([9, 1, 1, 1, 2, 2, 2, 2.0]), 5)
    # The first half is split down to single ranges where that helps; the second half twice.
    assert directory.tolist() == [0, 1, 2, 2, 3, 3, 4, 4]
    assert exact_copies.grow_directory(np.array([1.0, 1.0]), 5).tolist() == [0]


def test_texts_of_one_key_are_told_apart_by_their_bytes():
    chain = exact_copies.compare_chain([(b"one", 2, 3, 7), (b"two", 1, 3, 1), (b"one", 1, 5, 9), (b"one", 4, 5, None)])
    assert [(group.data, group.n, group.doc_id) for group in chain] == [(b"one", 7, 9), (b"two", 1, 1)]
