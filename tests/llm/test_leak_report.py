import random

from stayscope.llm import leak_report
from stayscope.llm.leak_report import HeldItems, leaks_by_source, words_of

WORDS = "red blue green old new cat dog bird ran sat ate big".split()


def holds(text, item):
    """Edit distance of words between the item and every run of the text, by the full table."""
    item, text = words_of(item), words_of(text or "")
    column = list(range(len(item) + 1))
    nearest = column[-1]
    for word in text:
        following = [0]
        for place, expected in enumerate(item, 1):
            following.append(min(column[place] + 1, following[-1] + 1, column[place - 1] + (word != expected)))
        column = following
        nearest = min(nearest, column[-1])
    return bool(item) and nearest <= len(item) // 10


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        place = draw.randrange(len(words) + 1)
        words[place:place + draw.choice([0, 1])] = draw.choice([[], ["other"], [draw.choice(WORDS)]])
    return words


def made_up(seed, documents=60):
    """Made-up items, and texts that quote some of them with edits."""
    draw = random.Random(seed)
    opening = draw.choices(WORDS, k=6)
    items = [" ".join(opening * draw.choice([0, 1]) + draw.choices(WORDS, k=draw.choice([2, 5, 9, 10, 25, 43]))) for _ in range(25)]
    texts = []
    for _ in range(documents):
        quote = edited(draw, draw.choice(items).split(), draw.choice([0, 0, 1, 2, 3, 4, 6]))
        texts.append(" ".join(draw.choices(WORDS, k=draw.randrange(30)) + quote + draw.choices(WORDS, k=draw.randrange(30))))
    return items, texts


def test_held_items_equal_full_table():
    outcomes = set()
    for seed in range(12):
        items, texts = made_up(seed)
        finder = HeldItems(0, [(item, 1) for item in items])
        for text in texts:
            want = [index for index, item in enumerate(items) if holds(text, item)]
            assert [found["item"] for found in finder.find(text)] == want
            outcomes.update((len(items[index].split()) > 9 for index in want))
    assert outcomes == {True, False}


def test_report_of_odd_rows(spark, monkeypatch):
    quote = "The quick (brown) fox; jumps over\tthe lazy dog today"
    docs = [("web", "so: THE QUICK brown fox jumps over the very lazy dog today!"), ("web", None), ("web", ""),
            ("books", "nothing of it"), (None, "café noir"), (None, "café noir"), ("Web", "quick brown fox")]
    # The same item twice counts twice; "..." has no word.
    items = [(quote,), (quote,), ("café",), ("...",), (None,), ("",)]
    want = {("web", 3, 1, 1 / 3, 2), ("books", 1, 0, 0.0, 0), (None, 2, 2, 1.0, 1), ("Web", 1, 0, 0.0, 0)}
    docs, items = spark.createDataFrame(docs, "source string, text string"), spark.createDataFrame(items, "text string")
    assert {tuple(row) for row in leaks_by_source(docs, items).collect()} == want
    assert {tuple(row) for row in leaks_by_source(docs, items, block_chars=20).collect()} == want  # several blocks
    assert leaks_by_source(docs.limit(0), items).collect() == []
    assert {row["leaked_count"] for row in leaks_by_source(docs, items.limit(0)).collect()} == {0}


def test_every_word_has_its_own_character():
    numbers = [0, 1, 0xD7FE, 0xD7FF, 0xD800, leak_report.BLOCK_CHARS // 2]
    characters = [leak_report.word_character(number) for number in numbers]
    assert len(set(characters)) == len(numbers) and leak_report.OTHER_WORD not in characters
    "".join(characters).encode()
