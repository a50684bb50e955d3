"""Text column expressions: Unicode form, titles, pseudo users and syllables.

Everything here is a JVM expression except two UDFs over Arrow batches:
Unicode NFC composition, which Spark lacks and which only receives the rare
values that it can change, and segmentation against a lexicon.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Letters, digits and '_' form word runs; Java's \w is ASCII-only, so spell it out.
WORD_CHARS = r"\p{L}\p{N}_"
# Syllables: a word run, the ellipsis '...', or any other single non-space character.
SYLLABLE = regex.compile(rf"[{WORD_CHARS}]+|\.\.\.|[^ \t\n\x0b\f\r\p{{Z}}]")
# Quote characters removed from review titles: straight, left and right double quotes.
TITLE_QUOTES = '"“”'


@functools.lru_cache(maxsize=1)
def nfc_sensitive_class() -> str:
    """A short regex class covering every character that NFC composition can change.

    Built from the Unicode database: combining marks (one category test) plus
    the code points that are not NFC on their own or conjoin (singletons such
    as the Ohm sign, Hangul jamo), merged into a few coarse ranges. A false
    positive only sends an already-NFC value through the normaliser.
    """
    points = [cp for cp in range(0x80, 0x110000)
              if not 0xD800 <= cp <= 0xDFFF and not unicodedata.combining(chr(cp))
              and (not unicodedata.is_normalized("NFC", chr(cp)) or 0x1160 <= cp <= 0x11FF)]
    ranges: list[list[int]] = []
    for cp in points:
        if ranges and cp - ranges[-1][1] <= 0x400:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    parts = "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return r"[\p{M}" + parts + "]"


@F.pandas_udf(StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def nfc(text: Column) -> Column:
    """Unicode NFC form of ``text``; values already in NFC never leave the JVM."""
    needs = F.when(text.rlike(nfc_sensitive_class()), text)
    return F.coalesce(_nfc_batch(needs), text)


def clean_title(title: Column) -> Column:
    """Remove straight and curly double quotes wherever they stand."""
    return F.translate(title, TITLE_QUOTES, "")


def pseudo_user(name: Column, nationality: Column, group: Column) -> Column:
    """Pseudo user key: lower-cased, edge-trimmed parts joined by '_', NULL parts skipped."""
    return F.concat_ws("_", *[F.trim(F.lower(c)) for c in (name, nationality, group)])


# Letters that only Vietnamese uses: its own seven, and every vowel with one of the
# five tone marks (grave, acute, tilde, hook above, dot below).
VIETNAMESE_LETTERS = "đăâêôơư" + "".join(
    unicodedata.normalize("NFC", vowel + mark) for vowel in "aăâeêioôơuưy" for mark in "\u0300\u0301\u0303\u0309\u0323")


def text_language(text: Column) -> Column:
    """'vietnamese', 'english', 'other', or NULL for a text that is NULL or has no word.

    Vietnamese has marked letters in at least a fifth of its words; otherwise
    a text is English if at least half of its words are plain a-z.
    """
    words = F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"\p{L}+"), 0)
    marked = F.size(F.filter(words, lambda w: w.rlike(f"[{VIETNAMESE_LETTERS}]")))
    plain = F.size(F.filter(words, lambda w: w.rlike("^[a-z]+$")))
    return (F.when(F.size(words) > 0, F.when(5 * marked >= F.size(words), "vietnamese")
                                       .when(2 * plain >= F.size(words), "english").otherwise("other")))


# Texts whose tokens are held as Python strings at once.
TEXTS_AT_ONCE = 256
_PHRASE_SYLLABLE = regex.compile(r"^[\p{L}\p{N}_]+$")


def lexicon_phrases(phrases: list[str]) -> frozenset[str]:
    """Valid lexicon entries: 2 to 4 word runs separated by one space, in NFC and lower case."""
    out = set()
    for phrase in phrases:
        if phrase is None:
            continue
        parts = unicodedata.normalize("NFC", phrase).lower().split(" ")
        if 2 <= len(parts) <= 4 and all(_PHRASE_SYLLABLE.match(p) for p in parts):
            out.add(" ".join(parts))
    return frozenset(out)


def phrase_sizes(phrases: frozenset[str]) -> dict[str, list[int]]:
    """For each syllable that starts a phrase, the syllable counts of these phrases, longest first."""
    sizes: dict[str, set[int]] = {}
    for phrase in phrases:
        parts = phrase.split(" ")
        sizes.setdefault(parts[0], set()).add(len(parts))
    return {first: sorted(found, reverse=True) for first, found in sizes.items()}


def join_compounds(syllables: list[str], phrases: frozenset[str], sizes: dict[str, list[int]]) -> list[str]:
    """Join the longest phrase that starts at each syllable with '_', from left to right; see ``phrase_sizes``."""
    lowered = [syllable.lower() for syllable in syllables]
    tokens, done = [], 0
    for at, syllable in enumerate(lowered):
        if at < done:
            continue
        if syllable in sizes:
            size = next((n for n in sizes[syllable] if " ".join(lowered[at:at + n]) in phrases), 1)
            tokens.append("_".join(syllables[at:at + size]))
            done = at + size
        else:
            tokens.append(syllables[at])
    return tokens


def segment(text: Column, phrases: list[str]) -> Column:
    """Syllables of ``text`` with multi-syllable lexicon words joined by '_'.

    Original case is kept; white space between the syllables of a matched
    word becomes a single '_'. The time depends on the text alone, not on the
    size of the lexicon. Only the tokens of a few texts are Python objects at
    a time, however many rows a batch has.
    """
    known = lexicon_phrases(phrases)
    sizes = phrase_sizes(known)

    @F.arrow_udf("array<string>")
    def tokens(texts: pa.Array) -> pa.Array:
        parts = [pa.array([None if t is None else join_compounds(SYLLABLE.findall(t), known, sizes)
                           for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()], pa.list_(pa.string()))
                 for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    return tokens(text)


def word_runs(text: Column, min_length: int = 2) -> Column:
    """Maximal runs of letters, digits and '_' at least ``min_length`` long."""
    return F.regexp_extract_all(text, F.lit(rf"[{WORD_CHARS}]{{{min_length},}}"), 0)
