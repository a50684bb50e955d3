"""Tokenizers of the three text paths, and stop-word removal.

* ``tokenize_words``: lower-cased runs of two or more word characters; no
  segmentation (the cosine search method).
* ``tokenize_segmented``: lexicon segmentation, digits stripped, punctuation
  tokens and stop words dropped, lower-cased (the log2 search method).
* ``tokenize_reviews``: lower-cased first, segmented, digits stripped,
  punctuation, stop words and tokens of two characters or fewer dropped
  (review keywords).

All of them work row by row, so tokenizing never shuffles. Word lists (stop
words, the compound lexicon) are dictionaries: they are collected once, within
a checked size, and looked up as hash sets whatever their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.text import WORD_CHARS, nfc, segment, word_runs

# No dictionary is longer; a table beyond this size is not a word list.
MAX_WORDS = 1_000_000

# Tokens dropped by the log2 search tokenizer (after digits are stripped):
# empty, comma, period, ellipsis, hyphen, colon, semicolon, question mark,
# percent, parentheses, plus, slash, apostrophe, ampersand.
SEARCH_PUNCTUATION = ["", ",", ".", "...", "-", ":", ";", "?", "%", "(", ")", "+", "/", "'", "&"]

# Tokens dropped by the review keyword tokenizer.
REVIEW_PUNCTUATION = ["!", "?", ".", ",", ":", ";", "(", ")", "+", "/", '"', "&", "%", "-", "_",
                      "[", "]", "“", "”", "'"]

DIGITS = "0123456789"


def word_list(df: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL entries of ``column``, exactly as stored; raises ValueError beyond ``MAX_WORDS``."""
    words = df.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
    found = sorted(row.word for row in words.limit(MAX_WORDS + 1).collect())
    if len(found) > MAX_WORDS:
        raise ValueError(f"{column} has more than {MAX_WORDS} distinct entries, too many for a word list")
    return found


def without(tokens: Column, words: list[str]) -> Column:
    """Tokens not equal to any of ``words``, order and repeats kept."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def remove_stopwords(df: DataFrame, tokens: str, stop: list[str]) -> DataFrame:
    """Remove tokens equal to a stop-list entry, keeping all repeats of the others."""
    return df.withColumn(tokens, without(F.col(tokens), stop))


def tokenize_words(df: DataFrame, text: str, stop: list[str], out: str = "tokens") -> DataFrame:
    """Word tokens: NFC, lower case, runs of 2+ word characters, stop words removed."""
    tokens = word_runs(F.lower(nfc(F.col(text))), 2)
    return remove_stopwords(df.withColumn(out, tokens), out, stop)


def segment_compounds(df: DataFrame, text: str, lexicon: list[str], out: str = "tokens") -> DataFrame:
    """Syllables of the NFC text with lexicon words joined by '_' (leftmost-longest)."""
    return df.withColumn(out, segment(nfc(F.col(text)), lexicon))


def tokenize_segmented(df: DataFrame, text: str, lexicon: list[str], stop: list[str],
                       out: str = "tokens") -> DataFrame:
    """Log2-method tokens; rows left without tokens are dropped."""
    seg = df.withColumn(out, segment(nfc(F.col(text)), lexicon))
    stripped = F.transform(F.col(out), lambda t: F.translate(t, DIGITS, ""))
    lowered = F.transform(without(stripped, SEARCH_PUNCTUATION), F.lower)
    result = remove_stopwords(seg.withColumn(out, lowered), out, stop)
    return result.where(F.size(out) > 0)


def tokenize_reviews(df: DataFrame, text: str, lexicon: list[str], stop: list[str],
                     out: str = "tokens") -> DataFrame:
    """Review keyword tokens: lower case first, then segment; short tokens dropped."""
    seg = df.withColumn(out, segment(F.lower(nfc(F.col(text))), lexicon))
    stripped = F.transform(F.col(out), lambda t: F.translate(t, DIGITS, ""))
    # One pass over the tokens, which never hold white space.
    dropped = REVIEW_PUNCTUATION + stop
    return seg.withColumn(out, F.filter(stripped, lambda t: (F.length(t) > 2) & ~t.isin(dropped)))


def split_lower(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split on white space, dropping empty pieces."""
    pieces = F.split(F.lower(F.col(text)), r"\s+")
    return df.withColumn(out, F.filter(pieces, lambda t: t != ""))
