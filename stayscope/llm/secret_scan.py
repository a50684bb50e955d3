"""Secrets in texts, judged by who owns them across the whole corpus.

Patterns find candidates. A value that many owners publish is an example from
some manual; one that a single owner holds looks like a live credential. So
candidates are counted by distinct repositories and owners, and long random
strings that no pattern names are reported too where only few owners have them.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize

# What an assigned secret, a cloud access key and a hexadecimal key look like.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# Keys without a name in front are long runs of these characters.
LONG_RUN = re.compile(r"[A-Za-z0-9_-]{20,}")
MIN_ASSIGNED = 6
MIN_BITS_PER_CHAR = 3.5
MAX_OWNERS = 3

CANDIDATES = "array<struct<start: int, kind: int, end: int, value: long>>"


def looks_random(value: str) -> bool:
    """Letters and digits mixed about as evenly as in a generated key."""
    counts = Counter(value)
    bits = -sum(n / len(value) * log2(n / len(value)) for n in counts.values())
    return bits >= MIN_BITS_PER_CHAR and sum(map(str.isdigit, value)) >= 3 and any(map(str.isalpha, value))


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the value) of every candidate in code points, by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    assigned = [(start, end) for start, _, end, _ in found]
    for run in LONG_RUN.finditer(text):
        offset, named = run.start(), []
        for kind, pattern in ((1, ACCESS_KEY), (2, HEX_KEY)):
            named += [(m.start() + offset, kind, m.end() + offset, m[0]) for m in pattern.finditer(run[0])]
        inside = any(start < run.end() and offset < end for start, end in assigned)
        if not named and not inside and looks_random(run[0]):
            named.append((offset, 3, run.end(), run[0]))
        found += named
    found.sort()
    return [(start, kind, end, xxhash.xxh3_64_intdigest(value) - (1 << 63)) for start, kind, end, value in found]


def candidates_in(text: Column | str) -> Column:
    """Candidates of a text column; a null text has none."""
    @pandas_udf(CANDIDATES)
    def find(texts: pd.Series) -> pd.Series:
        names = ("start", "kind", "end", "value")
        return texts.fillna("").map(lambda text: [dict(zip(names, found)) for found in find_candidates(text)])

    return find(text)


def count_owners(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every value, from rows of (``value``, ``owner``, ``repository``).

    Each step sums up inside tasks before it shuffles, so a value copied into
    a third of the corpus is spread over its repositories first.
    """
    places = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n"))
    by_owner = places.groupBy("value", "owner").agg(F.sum("n").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def text_key(text: Column | str) -> Column:
    """Key that texts share only if they are equal; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def judged_candidates(docs: DataFrame, repository: str, owner: str, max_owners: int) -> tuple[DataFrame, DataFrame]:
    """(``doc_id``, ``key``) of every document, and (``key``, ``spans``) of every distinct text with a secret."""
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    found = materialize(docs.select("doc_id", text_key("text").alias("key"), name(owner).alias("owner"), name(repository).alias("repository"),
                                    candidates_in("text").alias("found")), "secret-candidates")
    each = found.select("key", "owner", "repository", F.inline("found"))
    owners = count_owners(each.select("value", "owner", "repository"))
    judged = (each.select("key", "start", "kind", "end", "value").distinct().join(owners, "value")
              .withColumn("live", F.col("owners") <= max_owners)
              .filter((F.col("kind") < KINDS.index("random")) | F.col("live")))
    spans = judged.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("spans"))
    return found.select("doc_id", "key"), spans


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: start, kind, end, owners, repositories and ``live``.

    ``live`` is true for values of at most ``max_owners`` owners; random
    strings are reported only then. Documents without a candidate, or with a
    null text, have an empty list; a null owner or repository counts as one
    more of its kind. Repeated rows give repeated results; other columns are ignored.
    """
    found, spans = judged_candidates(docs, repository, owner, max_owners)
    return found.join(spans, "key", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """``docs`` with all its rows and columns, and marks in place of the secrets in ``text``.

    ``n_chars``, where there is such a column, follows the new text.
    """
    _, spans = judged_candidates(docs, repository, owner, max_owners)
    rows = docs.select(F.struct("*").alias("row"), text_key("text").alias("key")).join(spans, "key", "left")
    text = redact(F.col("row.text"), F.coalesce("spans", F.array()))
    changed = rows.select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        changed = changed.select(F.col("row").withField("n_chars", F.char_length("row.text").cast(docs.schema["n_chars"].dataType)).alias("row"))
    return changed.select("row.*")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mark that tells live secrets from widely copied examples."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("place"))

    def step(state: Column, span: Column) -> Column:
        mark = F.when(span["live"], "[SECRET]").otherwise("[EXAMPLE SECRET]")
        gap = F.substring(text, state["place"] + 1, span["start"] - state["place"])
        return F.when(span["start"] >= state["place"], F.struct(F.concat(state["done"], gap, mark).alias("done"), span["end"].alias("place"))).otherwise(
            F.struct(state["done"].alias("done"), F.greatest(state["place"], span["end"]).alias("place")))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["place"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, spans, and how many look live."""
    spans = F.col("spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    named = F.filter(spans, lambda s: s["kind"] < KINDS.index("random"))
    return scan_secrets(read_text_table(spark, base, "documents")).select(
        "doc_id", of_kind(0), of_kind(1), of_kind(2), F.sha2(written(named).cast("binary"), 256).alias("base_sha256"),
        written(spans).alias("spans"), F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))
