import random
import re
from collections import Counter

from stayscope.llm import spelling_variants


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts: dict[str, int]) -> list[tuple]:
    """Compare all pairs."""
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-counts[other], other) for other in counts if is_near(word, other))
        if near[word] and -near[word][0][0] >= 5 * n:
            form[word] = near[word][0][1]
    found = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.append((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return sorted(found)


def made_up_words(draw: random.Random, size: int) -> dict[str, int]:
    """Words made up from few letters, so that many are near each other."""
    words = {"".join(draw.choice("abé\U0001f600") for _ in range(draw.randint(6, 9))) for _ in range(size)}
    words |= {"a" * length for length in range(6, 14)} | {"prefix" + letter for letter in "abcdefgh"}
    return {word: draw.choice([5, 6, 30, 170, 900]) for word in sorted(words)}


def test_variants_equal_comparison_of_all_pairs(spark):
    counts = made_up_words(random.Random(4), 500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    for list_words in (spelling_variants.LIST_WORDS, 20):
        found = spelling_variants.spelling_variants(words, list_words)
        assert sorted(map(tuple, found.collect())) == expected_variants(counts)


def test_scan_finds_all_near_words():
    draw = random.Random(9)
    for _ in range(300):
        words = sorted({"".join(draw.choice("ab") for _ in range(draw.randint(1, 7))) for _ in range(draw.randint(1, 60))})
        index = spelling_variants.SortedWords(words)
        word = "".join(draw.choice("ab") for _ in range(draw.randint(1, 7)))
        assert index.one_edit_away(word) == [other for other in words if is_near(word, other)]


def test_words_of_documents(spark):
    texts = [None, "", "Zürich-ZÜRICH zÜrich ", "colour " * 30, "color colour's COLOUR", "colours " * 6, "seldom " * 4, "naïveté×Ā " * 5, "longest" * 200_000]
    docs = spark.createDataFrame([(text, "x", 1) for text in texts * 2], "text string, word string, n int")
    counts = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), run) for text in texts * 2 for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    expected = expected_variants({word: n for word, n in counts.items() if len(word) >= 6 and n >= 5})
    found = sorted(map(tuple, spelling_variants.document_spellings(docs).collect()))
    assert found == expected and ("colours", 12, 1, "colour", 64, "colour") in found
    assert spelling_variants.document_spellings(docs.limit(0)).count() == 0
