"""Words of a corpus grouped with their misspellings, one edit apart.

Words that differ by one edit agree in their first or in their second half, so
candidates are gathered by halves. Each gathering is a sorted list. A word is
compared with the whole list in one scan that fills a band of the edit-distance
table: neighbours in the list share their first letters and with them the first
rows of the table, and once a shared prefix is more than one edit away, all
words that begin with it are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stayscope.session import materialize

MIN_CHARS = 6
# Whole runs of letters that are long enough.
RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_CHARS},}}")
MIN_COUNT = 5
# A word is a misspelling of a near word that is at least this many times as frequent.
FORM_RATIO = 5
# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000
# Words of one list that a task holds; longer lists are cut, and every word is compared with each part.
LIST_WORDS = 50_000
# Looking words up takes long for its few bytes, so tasks are dealt by words.
TASK_WORDS = 5_000


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``word``, ``n``) of the texts in the first column, summed up as far as memory allows."""
    def send(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    held: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            # Bytes know no case but that of A-Z.
            held.update(RUN.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
            if len(held) > HELD_WORDS:
                yield send(held)
                held = Counter()
    if held:
        yield send(held)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for the words of ``docs`` (``text``) with at least six letters and five occurrences.

    Words are runs of Latin letters with A-Z in lower case.
    """
    runs = docs.select("text").mapInArrow(count_runs, "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


class SortedWords:
    """Sorted distinct words that can be searched for neighbours, one edit apart."""

    def __init__(self, words: list[str]):
        self.words = words
        # First letters that each word has in common with the one before it.
        self.shared = [common(a, b) for a, b in zip(["", *words], words)] + [-1]
        # The next word that has fewer in common with its own neighbour.
        self.onward = [0] * len(words)
        waiting: list[int] = []
        for index, letters in enumerate(self.shared):
            while waiting and self.shared[waiting[-1]] > letters:
                self.onward[waiting.pop()] = index
            waiting.append(index)

    def one_edit_away(self, word: str) -> list[str]:
        """Those that differ from ``word`` by exactly one inserted, deleted or replaced letter.

        A row of the table holds three distances: of the first letters of the
        listed word to one letter of ``word`` less than that, as many, and one
        more. Further off the diagonal all distances exceed one edit.
        """
        found = []
        size, padded = len(word), f"\0{word}\0\0\0"
        words, shared, onward = self.words, self.shared, self.onward
        rows = [(2, 0, 1)]
        index = 0
        while index < len(words):
            other = words[index]
            depth = len(rows) - 1
            less, same, more = rows[depth]
            for letter in other[depth:]:
                if padded[depth] != letter:
                    less += 1
                if less > same + 1:
                    less = same + 1
                if padded[depth + 1] != letter:
                    same += 1
                if same > more + 1:
                    same = more + 1
                if same > less + 1:
                    same = less + 1
                if padded[depth + 2] != letter:
                    more += 1
                if more > same + 1:
                    more = same + 1
                depth += 1
                rows.append((less, same, more))
                if less > 1 and same > 1 and more > 1:
                    break
            else:
                offset = size - len(other)
                if -1 <= offset <= 1 and rows[-1][offset + 1] == 1:
                    found.append(other)
            # Whatever shares a prefix that is too far away, or all of this word, is passed over or goes on from here.
            index += 1
            if less > 1 and same > 1 and more > 1:
                while shared[index] >= depth:
                    index = onward[index]
            del rows[shared[index] + 1:]
        return found


def common(one: str, other: str) -> int:
    """How many first letters two words share."""
    for index, (a, b) in enumerate(zip(one, other)):
        if a != b:
            return index
    return min(len(one), len(other))


def search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each list, from rows (``half``, ``part``, ``sought``, ``spelled``) sorted in this order.

    The listed words of a part come first and are held; the words to look up pass by.
    """
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    left: list[str] = []
    right: list[str] = []
    for (half, _), members in groupby(rows(), key=lambda row: row[:2]):
        words: list[str] = []
        index = None
        for _, _, sought, spelled in members:
            if not sought:
                words.append(spelled)
                continue
            index = index or SortedWords(words)
            # Pairs of different length are found by the shorter word alone.
            near = [other for other in index.one_edit_away(spelled) if len(other) >= len(spelled)]
            longer = [other for other in near if len(other) > len(spelled)]
            found = [spelled] * len(near) + longer, near + [spelled] * len(longer)
            for column, side in zip((left, right), found):
                column += [word[::-1] for word in side] if half[0] == "<" else side
        if len(left) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["word", "near"])
            left, right = [], []
    if left:
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["word", "near"])


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """Every ordered pair (``word``, ``near``) of the distinct words of ``words`` that are one edit apart.

    Words have at least two letters. The half that two words share has half the
    letters of the shorter one, so each word is listed by halves of its own
    length and of one letter less, and looked up by the first of these.
    """
    size = F.char_length("word")
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)))
    sides = F.array(F.struct(F.lit(">").alias("side"), F.col("word").alias("spelled")), F.struct(F.lit("<").alias("side"), F.reverse("word").alias("spelled")))
    half = F.concat("side", F.col("letters").cast("string"), F.lit(":"), F.expr("substring(spelled, 1, cast(letters as int))"))
    listed = (words.select(halves.alias("halves"), F.explode(sides).alias("one")).select("one.*", F.posexplode("halves").alias("number", "letters"))
              .select(half.alias("half"), "spelled", (F.col("number") == 0).alias("own")))
    parts = listed.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / list_words).cast("int").alias("parts"))
    placed = listed.join(parts.hint("merge"), "half")
    held = placed.select("half", F.pmod(F.xxhash64("spelled"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("sought"), "spelled")
    looked_up = placed.filter("own").select("half", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("sought"), "spelled")
    return (held.unionByName(looked_up).repartition(words.count() // TASK_WORDS + 1, "half", "part").sortWithinPartitions("half", "part", "sought", "spelled")
            .mapInArrow(search_lists, "word string, near string").distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for (``word``, ``form``): the last word on the way from form to form.

    Every round doubles the length of the way covered, so there are few rounds.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = materialize(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each row of ``words`` (``word``, ``n``).

    ``n_near`` counts the words one edit away. The most frequent of them, the
    first in code-point order among equals, is the word's ``form`` if it is at
    least five times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` is where forms lead in the end, the word itself without a form.
    Words are distinct and not null.
    """
    counts = words.select("word", "n")
    near = near_words(counts, list_words).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs`` (``text``); null texts have no words, other columns are ignored."""
    return spelling_variants(materialize(count_words(docs), "words"))
