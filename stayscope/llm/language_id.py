"""Language identification with bit-sliced Bloom filters.

One filter per language holds the character n-grams that are common in it. The
filters are stored slot by slot, one bit per language, so a single lookup
returns every language that contains an n-gram. Counting those bits over a
text, less the hits a filter of that density gives by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.characters import folded
from stayscope.llm.inputs import id_remainder, id_share, read_text_table

SIZES = (2, 3, 4)
SAMPLE_DOCS = 2000
MIN_DOC_SHARE = 0.02
SLOTS_PER_GRAM = 12
HASHES = 3
PIECE_CHARS = 1 << 20
UNKNOWN = "und"
MIN_SCORE = 0.4
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def gram_hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` characters."""
    if len(letters) < size:
        return np.zeros(0, np.uint64)
    mixed = np.full(len(letters) - size + 1, size, np.uint64)
    for offset in range(size):
        mixed = (mixed ^ letters[offset:offset + len(mixed)]) * MIXERS[offset]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def text_grams(text: str) -> Iterator[np.ndarray]:
    """N-gram hashes of a whole text, worked out piece by piece."""
    before = np.zeros(0, np.uint64)  # the last letters of the pieces so far
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS]
        letters = folded(piece, str.isalpha)[0].astype(np.uint64)
        if not len(letters):
            letters = np.zeros(1, np.uint64)
        # A piece has a gap at either end, which a word that runs on does not have, and two gaps count as one.
        if start + PIECE_CHARS < len(text) and piece[-1].isalpha():
            letters = letters[:-1]
        if len(before) and (piece[0].isalpha() or not before[-1]):
            letters = letters[1:]
        for size in SIZES:
            yield gram_hashes(np.concatenate([before[max(0, len(before) - size + 1):], letters]), size)
        before = np.concatenate([before, letters])[1 - max(SIZES):]


class LanguageFilters:
    """Bloom filters of all languages, sliced so that one row of bits answers for all of them."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        largest = max([1, *map(len, grams.values())])
        self.slots = 1 << int(largest * SLOTS_PER_GRAM - 1).bit_length()
        self.bits = np.zeros((self.slots, (len(grams) + 7) // 8 or 1), np.uint8)
        for index, hashes in enumerate(grams.values()):
            for slots in self.places(hashes):
                self.bits[slots, index // 8] |= np.uint8(1 << index % 8)
        density = np.unpackbits(self.bits, axis=1, bitorder="little")[:, :len(grams)].mean(axis=0)
        self.by_chance = density ** HASHES

    def places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for index in range(HASHES):
            yield ((hashes + np.uint64(index) * step) & np.uint64(self.slots - 1)).astype(np.int64)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains."""
        first, *others = self.places(hashes)
        found = self.bits[first]
        for slots in others:
            found &= self.bits[slots]
        counts = np.stack([np.bincount(column, minlength=256) for column in found.T])
        each_bit = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        return (counts @ each_bit).ravel()[:len(self.languages)]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Most likely language and the share of n-grams that it explains."""
        total, hits = 0, np.zeros(len(self.languages))
        for hashes in text_grams(text or ""):
            if len(hashes):
                total += len(hashes)
                hits += self.hits(hashes)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        explained = (hits / total - self.by_chance) / (1 - self.by_chance)
        best = int(explained.argmax())
        return self.languages[best], float(min(1.0, max(0.0, explained[best])))


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Learn filters from rows of (``doc_id``, ``text``, ``lang``); rows without text or language are ignored.

    About ``sample_docs`` documents of each language are read, chosen by a hash
    of their id. An n-gram is kept for a language if at least one document in
    fifty has it, which bounds the filters whatever the corpus holds: at most
    fifty times the distinct n-grams of a typical text. Among equally likely
    languages the more frequent one wins, then the first by name.
    """
    known = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    ordered = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not ordered:
        return LanguageFilters({})
    chosen = F.lit(False)
    for lang in ordered:
        chosen |= (F.col("lang") == lang) & (id_share("doc_id") < sample_docs / sizes[lang])

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                each = [np.unique(np.concatenate([*text_grams(text), np.zeros(0, np.uint64)])) for text in texts]
                grams, docs = np.unique(np.concatenate(each), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "docs": docs})

    counted = known.filter(chosen).select("lang", "text").mapInPandas(count_grams, "lang string, gram long, docs long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    least = F.lit(0.0)
    for lang in ordered:
        least = F.when(F.col("lang") == lang, MIN_DOC_SHARE * min(sample_docs, sizes[lang])).otherwise(least)
    common = totals.filter(F.col("docs") >= F.greatest(least, F.lit(1.0))).select("lang", "gram").toPandas()
    return LanguageFilters({lang: common.gram[common.lang == lang].to_numpy(np.int64).view(np.uint64) for lang in ordered})


def language_of(text: Column | str, filters: LanguageFilters) -> Column:
    """Struct (``lang_pred``, ``score``) of a text column; ``und`` and 0 for a text that is null or has no letter."""
    shared = SparkSession.active().sparkContext.broadcast(filters)

    @pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.identify(text) for text in texts], columns=["lang_pred", "score"])

    return identify(text)


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, least_score: float = MIN_SCORE) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text is mostly made of one known language."""
    judged = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), filters).alias("found"))
    return judged.filter((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by id, is held out from learning."""
    docs = read_text_table(spark, base, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    filters = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
