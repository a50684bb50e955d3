"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Every prefix of a byte string has exactly one token that can end its encoding.
Storing that last token per prefix gives the whole encoding by walking
backwards, lets a string grow at its end without touching what is stored, and
after an edit keeps everything before it. Texts are first divided by the
vocabulary's split pattern, and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.inputs import read_text_table

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space. Words with the blank before them, and runs of white
# space, are unions of whole parts of the split pattern, and repeat far more often.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

REMEMBERED_CHUNKS = 1 << 19
REMEMBERED_PAIRS = 1 << 18
REMEMBERED_LENGTH = 64


class Vocabulary:
    """Merge ranks of a byte-level BPE vocabulary, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int], halves: dict[int, tuple[int, int]] | None = None):
        self.ranks = ranks
        self.texts = {rank: text for text, rank in ranks.items()}
        self.lengths = {rank: len(text) for text, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves = halves or {}
        self.known_apart = lru_cache(REMEMBERED_PAIRS)(self.stay_apart)
        for text, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if halves is None and len(text) > 1:
                self.halves[rank] = self._last_merge(text, rank)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def _last_merge(self, text: bytes, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``text``."""
        for cut in range(1, len(text)):
            left, right = self.ranks.get(text[:cut], rank), self.ranks.get(text[cut:], rank)
            if left < rank and right < rank and self.stay_apart(left, right, rank):
                return left, right
        raise ValueError(f"no merge of earlier tokens makes {text!r}")

    def stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether encoding the joined bytes of two tokens gives back the same two tokens.

        Merges are undone from the last to the first. At each step the two
        tokens that touch must not have a merge of their own that would have
        come before the merge just undone. ``before`` looks only at merges of a
        lower rank.
        """
        limit = before if before is not None else len(self.ranks) + 256
        while True:
            if self.ranks.get(self.texts[left] + self.texts[right], limit) < limit:
                return False
            if left > right and left in self.halves:
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # Of two equal merges the left one comes first.
                limit, right = right + 1, self.halves[right][0]
            elif left in self.halves:
                limit, left = left, self.halves[left][1]
            else:
                return True

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.texts.__getitem__, ids))

    def decode_packed(self, ids: bytes) -> bytes:
        """Decode ids packed as little-endian unsigned 32-bit integers."""
        return self.decode(np.frombuffer(ids, "<u4").tolist())

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Yields the tokens that end at each byte of a string, the longest first; bytes are written as characters."""
        automaton = ahocorasick.Automaton()
        for text, rank in self.ranks.items():
            automaton.add_word(text.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self)

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.halves)  # without what was remembered


class PrefixTable:
    """The last token of every prefix of a growing and editable byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Grow the string at its end; nothing stored so far changes."""
        start = len(self.data)
        self.data += more
        last, stay_apart, lengths = self.last, self.vocabulary.known_apart, self.vocabulary.lengths
        # Tokens that end in the new bytes may begin before them.
        first = max(0, start - self.vocabulary.longest + 1)
        for end, token in self.vocabulary.endings.iter(self.data[first:].decode("latin-1")):
            end += first
            if end != len(last):  # an old byte, or one whose token is found
                continue
            begin = end + 1 - lengths[token]
            if begin == 0 or stay_apart(last[begin - 1], token):
                last.append(token)
        if len(last) < len(self.data):
            raise ValueError(f"byte {self.data[len(last)]} is not in the vocabulary")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace bytes ``start`` to ``stop``; the prefixes before them are kept."""
        tail = self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new + tail)

    def tokens(self) -> list[int]:
        """The encoding of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.texts[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes texts and remembers the tokens of frequent short chunks, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.split, self.known = vocabulary, regex.compile(pattern), {}

    def chunk(self, chunk: str) -> bytes:
        parts = self.split.findall(chunk)
        if len(parts) > 1:  # a word with its punctuation: the word alone may be known
            packed = b"".join([self.known.get(part) or self.chunk(part) for part in parts])
        else:
            packed = np.array(PrefixTable(self.vocabulary, chunk.encode()).tokens(), "<u4").tobytes()
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_CHUNKS:
                self.known.clear()
            self.known[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, chunk = self.known.get, self.chunk
        return b"".join([known(part) or chunk(part) for part in CHUNKS.findall(text)])


def encode_text(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared.value.encoder
        for texts in batches:
            yield texts.fillna("").map(encoder.encode)

    return encode(text)


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Bytes that packed token ids stand for; null stays null."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield packed.map(shared.value.decode_packed, na_action="ignore")

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, packed token ids (``ids``) and their number (``n_tokens``) of every text.

    Null and empty texts have no tokens. Repeated rows give repeated results;
    other columns of ``docs`` are ignored.
    """
    encoded = docs.select("doc_id", encode_text(F.col("text"), vocabulary).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def load_vocabulary(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Vocabulary:
    return Vocabulary.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def round_trip_digests(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Struct of a text's number of tokens and the SHA-256 of its packed ids and of the bytes they decode to.

    Both are digested where they are made, so neither leaves the Python worker. Null counts as empty.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared.value.encoder

        def of_text(text: str) -> tuple[int, str, str]:
            packed = encoder.encode(text)
            return len(packed) // 4, sha256(packed).hexdigest(), sha256(shared.value.decode_packed(packed)).hexdigest()

        for texts in batches:
            yield pd.DataFrame(map(of_text, texts.fillna("")), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_token_digests(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to compare encoders across systems."""
    digests = round_trip_digests(F.col("text"), load_vocabulary(tokenizer_dir))
    return read_text_table(spark, base, "documents").select("doc_id", digests.alias("found")).select("doc_id", "found.*")
