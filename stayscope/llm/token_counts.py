"""Token counts of whole texts, for budgeting a training run.

Texts are encoded in batches inside Arrow functions that return lengths only.
A batch holds about the same number of bytes whatever the mix of short and
long texts, and a long text is cut into pieces at places where no token can
span the cut, so that one huge text neither fills a worker's memory nor
changes its count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.inputs import read_text_table

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
CONTEXT_TOKENS = 1024

# A byte-level pre-tokenizer never puts white space after a visible character
# into one token, so a blank or line break that follows one is a safe place to cut.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def cut_safely(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut ``text`` into pieces of at least ``size`` characters whose token counts add up to its own.

    A stretch without any white space stays whole, however long it is.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        found = SAFE_CUT.search(text, start + size)
        if not found:
            break
        pieces.append(text[start:found.start()])
        start = found.start()
    pieces.append(text[start:])
    return pieces


def balanced_batches(texts: list[str], limit: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of all texts with the index of their text, in batches of about ``limit`` bytes."""
    owners, batch, held = [], [], 0
    for index, text in enumerate(texts):
        for piece in cut_safely(text):
            owners.append(index)
            batch.append(piece)
            held += len(piece) if piece.isascii() else len(piece.encode("utf-8", "surrogatepass"))
            if held >= limit:
                yield owners, batch
                owners, batch, held = [], [], 0
    if batch:
        yield owners, batch


def batch_lengths(tokenizer, texts: list[str]) -> list[int]:
    """Number of tokens of each text, without added begin or end tokens."""
    lengths = [0] * len(texts)
    for owners, batch in balanced_batches(texts):
        for index, encoded in zip(owners, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            lengths[index] += len(encoded)
    return lengths


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Column of token counts of ``text`` under a serialised tokenizer; null counts as empty.

    ``tokenizer_json`` is the content of a tokenizer file, a few megabytes at
    most, which travels with the function: executors need no file of their own.
    """
    shared = SparkSession.active().sparkContext.broadcast(tokenizer_json)

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            yield pd.Series(batch_lengths(tokenizer, texts.fillna("").tolist()), dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Size of every text of ``docs`` (``doc_id``, ``text``) in bytes and tokens.

    A null text counts as empty: no bytes, no tokens. Repeated rows give
    repeated results; other columns are ignored. ``over_limit`` marks texts
    that do not fit a context of ``limit`` tokens.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the byte-level BPE vocabulary of ``tokenizer_dir``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(read_text_table(spark, base, "documents"), file.read())
