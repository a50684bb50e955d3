import os
import random
import re
from collections import Counter

from stayscope.llm import quality_votes

ROWS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "a b c a b c a b c"), (6, "a a a a a"), (7, "a b c d\nx\n\nx\n \nx y\nx"),
    (8, "#*$ %&|<>\x0b x\x0cy"), (9, "é 漢字 😀 é 漢字 😀"), (9, "é 漢字 😀 é 漢字 😀"), (None, "a b c a b c"),
    (10, "w1 w2 w3 " * 3000), (11, "no-break\xa0space is one word"),
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id long, text string, n_words string")
    found = quality_votes.score_quality(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((row.doc_id or 0, *(row[n] for n in names)) for row in found) == sorted((i or 0, *plain_counts(t)) for i, t in ROWS)
    assert not any(row.kept for row in found)
    assert quality_votes.score_quality(docs.limit(0)).count() == 0


def test_votes_find_faults_without_labels():
    """Rules that err at known rates, on made-up texts of which a fifth are bad."""
    draw, patterns = random.Random(1), {}
    for index in range(20_000):
        good = index % 5 > 0
        votes = tuple((1 if good else -1) * (1 if draw.random() >= 0.1 + 0.05 * rule else -1) for rule in range(4))
        patterns[votes] = patterns.get(votes, 0) + 1
    prior, likely = quality_votes.fit_votes(sorted(patterns.items()))
    assert abs(prior - 0.8) < 0.1
    assert all(table[1][0] > 0.6 > 0.5 > table[1][1] for table in likely)


def test_verdict_agrees_with_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scored = quality_votes.document_quality(spark, base).filter("not base_failed")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet")).select("doc_id", "quality").withColumnRenamed("quality", "label")
    seen = {(row.label, row.kept): row["count"] for row in scored.join(labels, "doc_id").groupBy("label", "kept").count().collect()}
    assert seen[1, True] / (seen[1, True] + seen.get((1, False), 0)) > 0.99
    assert seen[0, False] / (seen[0, False] + seen.get((0, True), 0)) > 0.9
