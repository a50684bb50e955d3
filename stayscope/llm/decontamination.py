"""Benchmark items that leaked into documents, found in spite of small edits.

An item may differ from its copy by a fixed share of its characters. Split into
one piece more than that number of edits, at least one piece must survive
unchanged. Items are cut so that every piece holds something rare: a phrase that
many items share then starts no search for each of them. All pieces are searched
at once, and each hit is confirmed by the edit distance of the whole item around
it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.characters import folded
from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize

ERROR_SHARE = 0.06
# Items under so many words match only unchanged and as whole words.
MIN_WORDS = 5
# How common a place is shows in as many characters as lead up to it.
GRAM_CHARS = 8
# Thai, Lao, Burmese, Khmer, Tai, Japanese and Chinese are written without blanks: each character counts as a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u3005-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
UNSPACED_CHAR = re.compile(f"[{UNSPACED}]")
WORD = re.compile(f"[{UNSPACED}]|[^ {UNSPACED}]+")
BLOCK_CHARS = 10_000_000
LEAKS = "array<struct<item_id: long, words: int, distance: int, start: int, end: int>>"


def plain(text: str) -> tuple[str, np.ndarray]:
    """Lower-case letters and digits with single blanks between words, and their places in ``text``."""
    codes, places = folded(text, str.isalnum)
    return np.where(codes > 0, codes, ord(" ")).astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass"), places


def nearest_end(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """(edit distance, end) of the part of ``text`` nearest to ``item``, or None beyond ``budget`` edits.

    Myers' method: one bit per character of the item holds how the distance
    changes down a column of the table, so a whole column takes a few operations.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for index, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << index
    rises, falls, distance, best = full, 0, size, None
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(across | rises) & full, rises & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        vertical = equal | falls
        rises, falls = down | ~(vertical | up) & full, up & vertical
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
    return best


def rarity(texts: list[str]) -> list[np.ndarray]:
    """For each place of each text, one over how often the characters up to it occur in all texts."""
    if not texts:
        return []
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams = np.zeros(len(codes), np.uint64)
    for back in range(GRAM_CHARS):
        grams[back:] = grams[back:] * np.uint64(0x9E3779B97F4A7C15) + codes[:len(codes) - back]
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    return np.split(1 / counts[which], np.cumsum([len(text) for text in texts])[:-1])


def cut(weights: np.ndarray, parts: int) -> list[int]:
    """Places that cut a text into ``parts`` pieces of about equal weight, none under half the mean length."""
    total = np.concatenate([[0], np.cumsum(weights)])
    places = np.searchsorted(total, total[-1] * np.arange(parts + 1) / parts)
    number, least = np.arange(parts + 1), max(1, len(weights) // (2 * parts))
    places = np.maximum.accumulate(places - number * least) + number * least
    places = np.minimum(places, len(weights) - (parts - number) * least)
    places[0], places[-1] = 0, len(weights)
    return places.tolist()


class LeakFinder:
    """Searches a text for all items of one block."""

    def __init__(self, items: list[tuple[int, str]]):
        """Short items keep a blank at either end, if they are written with blanks, so that only whole words match."""
        self.items = []
        for item_id, text in items:
            words = plain(text)[0].strip()
            count = len(WORD.findall(words))
            if count:
                ends = [" " * (count < MIN_WORDS and not UNSPACED_CHAR.match(char)) for char in (words[0], words[-1])]
                self.items.append((item_id, ends[0] + words + ends[1], count))

    @staticmethod
    def budget(item: str, count: int) -> int:
        return int(len(item) * ERROR_SHARE) if count >= MIN_WORDS else 0

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Every piece of every item, with the item's place in the list and the piece's end within the item."""
        found: dict[str, list[tuple[int, int]]] = {}
        for index, weights in enumerate(rarity([words for _, words, _ in self.items])):
            _, words, count = self.items[index]
            cuts = cut(weights, self.budget(words, count) + 1)
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(words[start:end], []).append((index, end))
        automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            automaton.add_word(piece, owners)
        automaton.make_automaton()
        return automaton

    def __reduce__(self):
        return LeakFinder, ([(item_id, words) for item_id, words, _ in self.items],)

    def find(self, text: str | None) -> list[dict]:
        """The best match of each item within its budget, in code points of ``text``."""
        words, places = plain(text or "")
        best: dict[int, tuple[int, int]] = {}
        checked: set[tuple[int, int]] = set()
        if not self.items or not words:
            return []
        for last, owners in self.pieces.iter(words):
            for index, offset in owners:
                _, item, count = self.items[index]
                budget, start = self.budget(item, count), last + 1 - offset
                # Edits before the piece move the start by up to the budget. One check answers for a whole
                # range of starts, and every range that is hit gets its own: a phrase may occur again elsewhere.
                first = start - start % (budget + 1)
                if (index, first) in checked:
                    continue
                checked.add((index, first))
                begin = max(0, first - budget)
                match = nearest_end(item, words[begin:max(0, first + len(item) + 3 * budget)], budget)
                if match:
                    found = match[0], begin + match[1]
                    best[index] = min(found, best.get(index, found))
        leaks = []
        for index, (distance, end) in sorted(best.items()):
            item_id, item, count = self.items[index]
            first, last = max(0, end - len(item)) + item.startswith(" "), end - 1 - item.endswith(" ")
            leaks.append({"item_id": item_id, "words": count, "distance": distance, "start": int(places[first]), "end": int(places[last]) + 1})
        return leaks


def leaks_in(text: Column | str, shared: Broadcast) -> Column:
    """List of leaked items in a text column, by a shared ``LeakFinder``; empty for a null text."""
    @pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.find)

    return find(text)


class ItemBlocks(Sequence):
    """Finders for all items of a benchmark, each collected only when it is asked for."""

    def __init__(self, benchmark: DataFrame, block_chars: int):
        self.items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
        self.count = (self.items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars + 1

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, block: int) -> LeakFinder:
        if not 0 <= block < self.count:
            raise IndexError(block)
        chosen = self.items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(self.count)) == block)
        return LeakFinder([tuple(row) for row in chosen.orderBy("item_id", "text").collect()])

    def share(self, block: int) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self[block])


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> ItemBlocks:
    """Finders for all items of (``item_id``, ``text``), each small enough to send to every executor."""
    return ItemBlocks(benchmark, block_chars)


def search_blocks(blocks: ItemBlocks, report: Callable[[Column], DataFrame]) -> tuple[list[DataFrame], Column]:
    """``report`` of the leaks of each block but the last, and the leaks of the last as a column.

    Each report is written to the shared folder and its block let go before
    the next is collected, so that one block at a time is held. The last one,
    mostly the only one, needs no table in between.
    """
    def written(block: int) -> DataFrame:
        shared = blocks.share(block)
        table = materialize(report(leaks_in("text", shared)), "leaks")
        shared.destroy()
        return table

    return [written(block) for block in range(len(blocks) - 1)], leaks_in("text", blocks.share(len(blocks) - 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, its ``words``, edit ``distance``, ``start`` and ``end``.

    Case, punctuation and white space do not count; of the rest, six characters
    in a hundred may differ. ``start`` is exact up to that many characters.
    Items under five words must occur unchanged and as whole words; a character of a
    script without blanks counts as a word. Null texts and items without letters
    or digits match nothing; an item listed twice is reported once.
    A benchmark beyond one block takes a pass over the documents per block.
    """
    def report(leaks: Column) -> DataFrame:
        return docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))

    written, last = search_blocks(item_blocks(benchmark), report)
    return reduce(DataFrame.union, written, report(last))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text holds no benchmark item of at least ``min_words`` words.

    A very short item, such as a name, also stands in texts that have nothing to do with the benchmark.
    """
    def telling(leaks: Column) -> Column:
        return F.exists(leaks, lambda leak: leak["words"] >= min_words)

    def report(leaks: Column) -> DataFrame:
        found = docs.select("text", leaks.alias("leaks")).filter(telling(F.col("leaks")))
        return found.select(F.sha2(F.col("text").cast("binary"), 256).alias("digest")).distinct()

    written, last = search_blocks(item_blocks(benchmark), report)
    rows = docs.select(F.struct("*").alias("row"), "text")
    if written:
        rows = rows.join(reduce(DataFrame.union, written), F.sha2(F.col("text").cast("binary"), 256) == F.col("digest"), "left_anti")
    return rows.select("row", last.alias("leaks")).filter(~telling(F.col("leaks"))).select("row.*")


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_text_table(spark, base, "documents"), read_text_table(spark, base, "benchmark"))
