"""Exact copies among documents, found through an extendible-hash index on shared files.

Every text has a 64-bit key. A directory, addressed by the first bits of the
key, names the bucket of each text; it doubles as long as a bucket is too full,
and full buckets are split. Each bucket thus covers a range of keys. The tasks
that own the ranges bring texts of one key together, compare them byte by byte,
and write what they find to the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize

# Bytes of distinct text that one bucket is meant to hold.
BUCKET_BYTES = 8_000_000
# The directory has at most 2 ** 20 places. Buckets of a larger corpus grow instead.
MAX_DEPTH = 20
# Places counted for every bucket that is expected, so that buckets can be split where texts are long.
SPARE_BITS = 4
# Distinct text that a task holds back in order to send repeated texts once.
HELD_BYTES = 16_000_000
# A group is frequent if it has more than this share of all documents: there are at most 10,000 of them.
FREQUENT_SHARE = 1e-4

PARTS = pa.schema([("owner", pa.int32()), ("key", pa.int64()), ("packed", pa.binary()), ("n", pa.int64()),
                   ("n_chars", pa.int64()), ("doc_id", pa.int64())])
GROUPS = pa.schema([("key", pa.int64()), ("digest", pa.binary()), ("group_size", pa.int64()), ("keep_id", pa.int64())])


def packed(text: str | None) -> bytes:
    """``text`` in UTF-8 without ASCII white space."""
    return b"".join((text or "").encode("utf-8", "surrogatepass").split())


def key_of(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def describe(text: Column | str) -> Column:
    """Struct of a text's key, digest, length in code points and packed length in bytes."""
    @pandas_udf("key long, digest binary, n_chars long, n_bytes long")
    def summarise(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = packed(text)
            rows.append((key_of(data), hashlib.sha256(data).digest(), len(text or ""), len(data)))
        return pd.DataFrame(rows, columns=["key", "digest", "n_chars", "n_bytes"])

    return summarise(text)


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every place, from the bytes in each of 2 ** n equal ranges of keys.

    Starts with one bucket. While one holds more than ``capacity``, the
    directory doubles and every bucket that is too full is split; the others
    are named by more places. Buckets are numbered in the order of their keys.
    """
    directory = np.zeros(1, np.int32)
    while len(directory) < len(loads):
        held = np.bincount(directory, loads.reshape(len(directory), -1).sum(axis=1))
        full = held[directory] > capacity
        if not full.any():
            break
        starts = np.repeat(np.diff(directory, prepend=-1) > 0, 2)
        starts[1::2] = full
        directory = (np.cumsum(starts) - 1).astype(np.int32)
    return directory


def bucket_directory(texts: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Directory for (``key``, ``n_bytes``); repeated texts take room once."""
    distinct = texts.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = distinct.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, int(total // bucket_bytes).bit_length() + SPARE_BITS)
    place = (F.shiftright("key", 64 - depth) + (1 << depth) // 2).cast("int")
    counted = distinct.groupBy(place.alias("place")).agg(F.sum("n_bytes").alias("n_bytes")).toPandas()
    loads = np.zeros(1 << depth)
    loads[counted["place"]] = counted["n_bytes"]
    return grow_directory(loads, bucket_bytes)


@dataclass
class Group:
    """Equal texts met so far: how many, and the one to keep."""

    data: bytes
    n: int
    n_chars: int
    doc_id: int | None

    def add(self, n: int, n_chars: int, doc_id: int | None) -> None:
        """Longer texts come first, then smaller ids; a missing id comes last."""
        self.n += n
        if (-n_chars, doc_id is None, doc_id or 0) < (-self.n_chars, self.doc_id is None, self.doc_id or 0):
            self.n_chars, self.doc_id = n_chars, doc_id


def texts_by_owner(directory: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (``doc_id``, ``text``) as texts for the owners of their keys, with repeated texts joined."""
    depth = len(directory).bit_length() - 1

    def send(held: dict[bytes, Group]) -> pa.RecordBatch:
        keys = [key_of(data) for data in held]
        owners = [int(directory[(key + (1 << 63)) >> (64 - depth)]) for key in keys]
        rows = zip(owners, keys, held, *zip(*((group.n, group.n_chars, group.doc_id) for group in held.values())))
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PARTS)], schema=PARTS)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Group] = {}
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                data = packed(text)
                if data in held:
                    held[data].add(1, len(text), doc_id)
                    continue
                held[data] = Group(data, 1, len(text), doc_id)
                size += len(data)
                if size > HELD_BYTES:
                    yield send(held)
                    held, size = {}, 0
        if held:
            yield send(held)

    return combine


def compare_chain(rows: Iterable[tuple[bytes, int, int, int | None]]) -> list[Group]:
    """Groups of equal texts among (text, count, code points, id) of one key.

    Different texts rarely share a key; where they do, each has a place in the chain.
    """
    chain: list[Group] = []
    for data, n, n_chars, doc_id in rows:
        for group in chain:
            if group.data == data:
                group.add(n, n_chars, doc_id)
                break
        else:
            chain.append(Group(data, n, n_chars, doc_id))
    return chain


def index_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of one owner's texts, which come sorted by key."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(name) for name in ("key", "packed", "n", "n_chars", "doc_id")]
            for row in range(batch.num_rows):
                yield tuple(column[row].as_py() for column in columns)

    found: list[tuple] = []
    for key, same in groupby(rows(), key=lambda row: row[0]):
        found += [(key, hashlib.sha256(group.data).digest(), group.n, group.doc_id) for group in compare_chain(row[1:] for row in same)]
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found), GROUPS)], schema=GROUPS)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found), GROUPS)], schema=GROUPS)


def build_index(docs: DataFrame, directory: np.ndarray) -> DataFrame:
    """The index: ``key``, ``digest``, ``group_size`` and ``keep_id`` of each distinct text of (``doc_id``, ``text``).

    It lies in the shared folder, one file per bucket, sorted by key.
    """
    sent = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(texts_by_owner(directory), "owner int, key long, packed binary, n long, n_chars long, doc_id long")
    owned = sent.repartitionById(int(directory[-1]) + 1, "owner").sortWithinPartitions("key")
    return materialize(owned.mapInArrow(index_ranges, "key long, digest binary, group_size long, keep_id long"), "text-index")


def exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal if they are the same without ASCII white space; a null
    text counts as empty. Of equal texts the one with the most code points
    stays, then the one with the smallest id; a row without an id stays only if
    no equal text has one. Rows that repeat the id that stays are all kept.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    described = materialize(texts.select("doc_id", describe("text").alias("found")).select("doc_id", "found.key", "found.digest", "found.n_bytes"), "text-keys")
    index = build_index(texts, bucket_directory(described, bucket_bytes))
    copied = index.filter("group_size > 1")
    # Very large groups are few, so their rows stay where they are; all others are brought together by key.
    frequent = copied.filter(F.col("group_size") > FREQUENT_SHARE * described.count())
    identity = ["key", "digest"]
    common = described.join(F.broadcast(frequent), identity)
    others = described.join(F.broadcast(frequent.select(identity)), identity, "left_anti").join(copied.hint("merge"), identity, "left")
    found = common.unionByName(others)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_text_table(spark, base, "documents"))
