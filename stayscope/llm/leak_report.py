"""How much of a benchmark each source of documents holds, to choose sources for training.

Items and documents are compared word by word. Every word of the items gets a
character of its own, and any other word one character for all, so texts become
short strings and edits of words become edits of characters. An item with a
budget of so many edits is cut into one piece more; a piece that stands
unchanged in a document starts a check of the whole item around it.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.decontamination import cut, nearest_end
from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize

WORD = regex.compile(r"[\p{L}\p{Nd}]+")
# One edit is allowed for so many words of an item.
WORDS_PER_EDIT = 10
# A block of items has fewer words than there are characters to name them.
BLOCK_CHARS = 2_000_000
OTHER_WORD = "\0"
HELD = "array<struct<item: long, copies: long>>"


def words_of(text: str) -> list[str]:
    """Runs of letters and decimal digits, composed and in lower case."""
    return WORD.findall(unicodedata.normalize("NFC", text).lower())


def word_character(number: int) -> str:
    """A character for each word number from 0; surrogates are left out, as they don't stand alone."""
    return chr(number + 1 if number + 1 < 0xD800 else number + 0x801)


class HeldItems:
    """Finds which items of one block a text holds."""

    def __init__(self, block: int, items: list[tuple[str, int]]):
        """``items`` are texts with the number of rows that have them."""
        self.block, self.items = block, items

    def __reduce__(self):
        return HeldItems, (self.block, self.items)

    @cached_property
    def characters(self) -> dict[str, str]:
        distinct = dict.fromkeys(word for text, _ in self.items for word in words_of(text))
        return {word: word_character(number) for number, word in enumerate(distinct)}

    @cached_property
    def coded(self) -> list[str]:
        return [self.code(text) for text, _ in self.items]

    @cached_property
    def counted(self) -> list[Counter[str]]:
        return [Counter(item) for item in self.coded]

    def may_hold(self, index: int, words: str, budget: int) -> bool:
        """Each word of the item that is missing takes an edit, which rules most places out at little cost."""
        item = self.counted[index]
        return len(item.keys() - words) <= budget and (item - Counter(words)).total() <= budget

    def code(self, text: str) -> str:
        """One character for each word of ``text``."""
        character = self.characters.get
        return "".join([character(word, OTHER_WORD) for word in words_of(text)])

    @cached_property
    def pieces(self) -> ahocorasick.Automaton | None:
        """Each piece with its items and where it starts in them, or None if no item has a word.

        Pieces have about equal shares of an item's rare words, so that a phrase of many items isn't a piece of each.
        """
        frequency = Counter(character for item in self.coded for character in item)
        found: dict[str, list[tuple[int, int]]] = {}
        for index, item in enumerate(self.coded):
            if item:
                weights = np.array([1 / frequency[character] for character in item])
                cuts = cut(weights, len(item) // WORDS_PER_EDIT + 1)
                for start, end in zip(cuts, cuts[1:]):
                    found.setdefault(item[start:end], []).append((index, start))
        if not found:
            return None
        automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            automaton.add_word(piece, (len(piece), owners))
        automaton.make_automaton()
        return automaton

    def find(self, text: str | None) -> list[dict]:
        """Items that ``text`` holds, each once, with their numbers of rows."""
        words = self.code(text) if text and self.pieces else ""
        held: set[int] = set()
        checked: set[tuple[int, int]] = set()
        for last, (size, owners) in self.pieces.iter(words) if words else ():
            for index, offset in owners:
                if index in held:
                    continue
                item = self.coded[index]
                budget = len(item) // WORDS_PER_EDIT
                if not budget:  # the piece is the item
                    held.add(index)
                    continue
                # Edits before the piece move the start by up to the budget; one check answers for a range of starts.
                start = last + 1 - size - offset
                first = start - start % (budget + 1)
                if (index, first) not in checked:
                    checked.add((index, first))
                    around = words[max(0, first - budget):max(0, first + len(item) + 3 * budget)]
                    if self.may_hold(index, around, budget) and nearest_end(item, around, budget):
                        held.add(index)
        return [{"item": (self.block << 32) + index, "copies": self.items[index][1]} for index in sorted(held)]


def held_items(text: Column | str, shared: Broadcast) -> Column:
    """Items of a shared ``HeldItems`` in a text column; none for a null text."""
    @pandas_udf(HELD)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.find)

    return find(text)


def leaks_by_source(docs: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per ``source`` of ``docs`` (``source``, ``text``) with the share of its documents that hold ``items`` (``text``).

    A document holds an item if some run of its words becomes the item's by at
    most one added, dropped or replaced word in ten; shorter items must occur
    unchanged. Every row of either table counts, repeated ones too; a null
    source is a source, null texts hold nothing and items without words are never
    held. No documents give no rows. Items beyond one block take a pass over the documents each.
    """
    spark = docs.sparkSession
    texts = items.where(F.col("text").isNotNull()).groupBy("text").agg(F.count("*").alias("copies"))
    blocks = (texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars + 1
    found = docs.select("source", "text", F.array().cast(HELD).alias("held"))
    for block in range(blocks):
        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("text")
        shared = spark.sparkContext.broadcast(HeldItems(block, [tuple(row) for row in chosen.collect()]))
        found = found.withColumn("held", F.concat("held", held_items("text", shared)))
        if block < blocks - 1:
            found = materialize(found, "held_items")
            shared.destroy()
    # A document counts once as itself, without an item, and once for each item; sums start inside the tasks.
    itself = F.array(F.struct(F.lit(None).cast("long").alias("item"), F.lit(0).cast("long").alias("copies")))
    per_item = (found.select("source", (F.size("held") > 0).cast("long").alias("leaked"), F.inline(F.concat(itself, "held")))
                .groupBy("source", "item", "copies").agg(F.count("*").alias("documents"), F.sum("leaked").alias("leaked")))
    own = F.col("item").isNull()
    return (per_item.groupBy("source")
            .agg(F.sum(F.when(own, F.col("documents"))).alias("document_count"),
                 F.sum(F.when(own, F.col("leaked"))).alias("leaked_count"),
                 F.sum("copies").alias("item_count"))
            .select("source", "document_count", "leaked_count",
                    (F.col("leaked_count") / F.col("document_count")).alias("leaked_share"), "item_count"))


def benchmark_leak_report(spark: SparkSession, base: str) -> DataFrame:
    """Leaks of both benchmarks in documents and web texts, by source."""
    docs, items = ([read_text_table(spark, base, name) for name in names]
                   for names in (("documents", "web_texts"), ("benchmark", "eval_items")))
    return leaks_by_source(docs[0].select("source", "text").unionAll(docs[1].select("source", "text")),
                           items[0].select("text").unionAll(items[1].select("text")))
