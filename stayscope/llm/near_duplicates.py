"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch divides the hashes of a set into buckets and keeps of each bucket's
smallest hash only the number of leading zeros and a few bits after them. Bands
of such registers bring similar documents together. Documents that share a
band are compared by their sketches, corrected for registers that agree by
chance, and what may reach the bound is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.components import connected_components
from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize

SHINGLE_WORDS = 5
# Two sets of similarity 0.75 share none of the 85 bands about once in 18 million.
BUCKETS, BAND_ROWS, BANDS = 512, 6, 85
MANTISSA_BITS = 10
SIMILAR_PERCENT = 75
STANDARD_ERRORS = 6
BLOCK_SHINGLES = 400_000

LINKS = pa.schema([("hub", pa.int64()), ("i", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.array([pow(0xD6E8FEB86659FD93, i, 1 << 64) for i in range(1, SHINGLE_WORDS + 2)], np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all five-word sequences; one hash of everything if there are fewer words.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(words):
        return hashes
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for offset in range(size):
        total = total + hashes[offset:offset + len(total)] * POWERS[offset]
    return np.unique(mixed(total))


def sketch(shingle_set: np.ndarray) -> np.ndarray:
    """One register per bucket for a set with at least one element.

    Buckets that stay empty are filled by hashing the set again, round by
    round, so that small sets have full sketches too. A register holds round,
    leading zeros and mantissa of the first hash that reached it.
    """
    registers = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    done, rounds = 0, max(1, 6000 // len(shingle_set))
    while True:
        numbers = np.arange(done, done + rounds, dtype=np.uint64)
        hashes = mixed(shingle_set[None, :] + (numbers[:, None] + np.uint64(1)) * GOLDEN)
        # Round above, then the hash without its lowest bits, which choose the bucket.
        values = (numbers[:, None] << np.uint64(44)) | (hashes >> np.uint64(20))
        np.minimum.at(registers, (hashes & np.uint64(BUCKETS - 1)).astype(np.int64).ravel(), values.ravel())
        done += rounds
        if registers.max() < np.iinfo(np.uint64).max:
            break
    rounds_of, hashes = registers >> np.uint64(44), registers & np.uint64((1 << 44) - 1)
    fraction, exponent = np.frexp(hashes.astype(np.float64))
    mantissa = ((fraction * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.uint32)
    zeros = (44 - exponent).astype(np.uint32)
    return (rounds_of.astype(np.uint32) << np.uint32(MANTISSA_BITS + 6)) | (zeros << np.uint32(MANTISSA_BITS)) | mantissa


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A hash of each band of registers."""
    rows = registers[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN
    for column in range(BAND_ROWS):
        total = mixed(total + rows[:, column])
    return total.view(np.int64)


def chance_agreement(size: int, other: int) -> float:
    """How often registers of two different smallest hashes agree, for sets of these sizes."""
    zeros = np.arange(40)

    def likely(elements: int) -> np.ndarray:
        load = max(1.0, elements / BUCKETS)
        return (1 - 0.5 ** (zeros + 1)) ** load - (1 - 0.5 ** zeros) ** load

    return float(likely(size) @ likely(other)) / (1 << MANTISSA_BITS)


def may_be_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Which of ``others`` may reach the similarity bound, by sketch and size.

    The estimate is corrected for chance agreement and gets an allowance of six standard errors.
    """
    bound = SIMILAR_PERCENT / 100
    chance = chance_agreement(size, int(np.median(sizes)))
    estimate = ((others == one).mean(axis=1) - chance) / (1 - chance)
    allowance = STANDARD_ERRORS * np.sqrt(bound * (1 - bound) / np.minimum(BUCKETS, np.minimum(size, sizes)))
    return (estimate >= bound - allowance) & (np.minimum(size, sizes) >= bound * np.maximum(size, sizes))


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets have at least 75 % of their union in common."""
    least = -(-SIMILAR_PERCENT * (len(one) + len(other)) // (100 + SIMILAR_PERCENT))
    if min(len(one), len(other)) < least:
        return False
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1])) >= least


class Members:
    """Documents of one unit of work, joined as links between them are confirmed."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        self.sizes = np.array(list(map(len, sets)))
        self.parent = list(range(len(ids)))

    @cached_property
    def registers(self) -> np.ndarray:
        return np.stack([sketch(found) for found in self.sets])

    def root(self, index: int) -> int:
        while self.parent[index] != index:
            self.parent[index] = index = self.parent[self.parent[index]]
        return index

    def link(self, one: int, others: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Confirmed links of one member, without those that earlier ones imply."""
        for other in others:
            a, b = self.root(one), self.root(int(other))
            if a != b and similar(self.sets[one], self.sets[other]):
                self.parent[a] = b
                yield self.ids[one], self.ids[other]

    def links_between(self, left: Iterable[int], right: np.ndarray) -> Iterator[tuple[int, int]]:
        for one in left:
            others = right[right != one]
            if len(others):
                likely = may_be_similar(self.registers[one], self.registers[others], self.sizes[one], self.sizes[others])
                yield from self.link(one, others[likely])

    def links_within(self, leader: int) -> tuple[list[tuple[int, int]], list[int]]:
        """Links among all members, and the ids that these do not lead to the leader.

        Near copies of the leader are done after one comparison each; only the others are compared with all.
        """
        everyone = np.arange(len(self.ids))
        found = list(self.link(leader, everyone))
        for one in everyone:
            if self.root(one) != self.root(leader):
                found += self.links_between([one], everyone)
        return found, [self.ids[one] for one in everyone if self.root(one) != self.root(leader)]


def describe(text: Column | str) -> Column:
    """Struct of a text's shingle count, set key (128 bits as hex) and band keys."""
    @pandas_udf("n_shingles long, set_key string, bands array<long>")
    def summarise(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text)
            rows.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), band_keys(sketch(found)) if len(found) else []))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    return summarise(text)


def shingle_bytes(text: Column | str) -> Column:
    @pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text).tobytes())

    return pack(text)


def confirm_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each unit of work, from rows sorted by (``hub``, ``i``, ``j``).

    A unit is a block with its hub (``i`` = ``j``), or part i, below zero, of
    what is left of other blocks with all of block j. The first kind also
    reports, with a null ``b``, the documents that are left.
    """
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    for (hub, i, j), members in groupby(rows(), key=lambda row: row[:3]):
        _, _, _, block, ids, packed = zip(*members)
        unit = Members(list(ids), [np.frombuffer(data, np.uint64) for data in packed])
        if i == j:
            links, left = unit.links_within(ids.index(hub))
        else:
            of_block = np.array(block)
            links, left = list(unit.links_between(np.flatnonzero(of_block == i), np.flatnonzero(of_block == j))), []
        found = [*links, *((doc_id, None) for doc_id in left)]
        columns = [hub] * len(found), [i] * len(found), [a for a, _ in found], [b for _, b in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, LINKS)], schema=LINKS)


def hub_members(described: DataFrame) -> DataFrame:
    """(``hub``, ``doc_id``, ``n_shingles``, ``block``, ``blocks``): documents to compare, in blocks of bounded size.

    All documents that share a band have the smallest of them, their hub, in
    common, so each hub's group holds every pair that a band suggests, and a
    document is in few groups. A large group is dealt into ``blocks`` blocks.
    """
    bands = described.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = materialize(bands.join(hubs, "band").groupBy("hub", "doc_id").agg(F.max("n_shingles").alias("n_shingles")), "band-members")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return members.join(blocks, "hub").select("hub", "doc_id", "n_shingles", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"), "blocks")


def confirmed_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between members of each hub's group that connect all similar ones.

    Every block is first compared with the hub, and with itself where that
    leaves something. Of different blocks, only what no link leads to the hub
    must be compared. That is gathered from all blocks of a group before it meets
    each of them, so a group of near copies takes time and space in proportion to its size.
    """
    # Most documents resemble no other, so their texts are sorted out once, before any comparison.
    texts = materialize(texts.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "compared-texts")

    def confirm(units: DataFrame) -> DataFrame:
        # The units grow with the corpus, so the plan must not count on broadcasting them.
        packed = units.hint("merge").join(texts, "doc_id").select("hub", "i", "j", "block", "doc_id", shingle_bytes("text").alias("packed"))
        sorted_units = packed.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j", "doc_id")
        return materialize(sorted_units.mapInArrow(confirm_groups, "hub long, i int, a long, b long"), "links")

    own = members.select("hub", F.col("block").alias("i"), F.col("block").alias("j"), "block", "doc_id")
    leaders = own.filter("doc_id != hub").select("hub", "i", "j", F.lit(-1).alias("block"), F.col("hub").alias("doc_id")).distinct()
    home = members.filter("doc_id = hub").select("hub", F.col("block").alias("i"))
    links = confirm(own.unionByName(leaders.join(home, ["hub", "i"], "left_anti").select(*own.columns)))
    left = links.filter("b is null").select("hub", F.col("a").alias("doc_id")).distinct()
    spread = members.filter("blocks > 1").join(left, ["hub", "doc_id"])
    if not spread.isEmpty():
        parts = spread.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
        part = -1 - F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
        apart = (spread.join(parts, "hub").select("hub", part.alias("i"), "block", "doc_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
                 .filter("block != j").select("hub", "i", "j", F.col("i").alias("block"), "doc_id"))
        others = members.select("hub", F.col("block").alias("j"), "block", "doc_id").join(apart.select("hub", "i", "j").distinct(), ["hub", "j"])
        links = links.unionByName(confirm(apart.unionByName(others.select(*apart.columns))))
    return links.filter("b is not null").select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of five-word shingles have at least
    75 % of their union in common; ``component_id`` is the smallest id that
    links lead to, and only that document is ``kept``. Texts that are null or
    have no word are linked with nothing. Repeated rows of one id share a
    component; a null id is left alone. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    described = materialize(texts.select("doc_id", describe("text").alias("found")).select("doc_id", "found.*"), "sketches")
    # Equal sets are one case from here on, however many documents hold them.
    filled = described.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    links = confirmed_links(hub_members(sets), texts)
    components = connected_components(links)
    of_set = (sets.select("set_key", F.col("doc_id").alias("node")).join(components, "node", "left")
              .select("set_key", F.coalesce("component", "node").alias("component")))
    found = described.join(of_set, "set_key", "left").withColumn(
        "component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, with all columns, less the documents whose group has one with a smaller id.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    copies = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_text_table(spark, base, "documents"))
