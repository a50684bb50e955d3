"""Text quality from weak supervision.

Simple rules look at counts of every text and vote good, vote bad or abstain.
None of them is right all the time, so no single one decides: expectation
maximisation over all documents estimates how each rule votes on good and on
bad text, and the posterior probability of good text replaces a filter that
every rule must pass. All counting runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stayscope.llm.inputs import read_text_table
from stayscope.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, -1, 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once even where ``body`` uses it inside other lambda functions."""
    return F.transform(F.array(value), body)[0]


def count_outside(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in ``words``."""
    def covered(places: Column) -> Column:
        # Sorted window starts: each covers three words, less what the next one covers.
        step = F.transform(places, lambda place, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - place, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        same = lambda window, other: F.coalesce(window["hash"] == other["hash"], F.lit(False))
        twice = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
        return let(F.sort_array(F.transform(twice, lambda w: w["place"])), covered)

    def windows(hashes: Column) -> Column:
        window = lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("place"))
        return let(F.sort_array(F.transform(F.slice(hashes, 1, F.size(hashes) - 2), window)), repeated)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), windows))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules look at; a null text counts as empty."""
    def counts(text: Column) -> Column:
        return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            count_outside(text, SPACE_CHARS).cast("long").alias("word_chars"),
            (F.char_length(text) - count_outside(text, SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"[.!?](?![^\x20\x09-\x0D])")).cast("long").alias("n_stops"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")).cast("long").alias("n_marks"),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]{2}")).cast("long").alias("n_mark_pairs")))

    return let(F.coalesce(text, F.lit("")), counts)


# Each rule looks at one habit of machine-made or broken text: when it votes bad,
# and when it votes good. Between the two a count says little, and it abstains.
RULES = {
    "word_length": ("word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words", "word_chars BETWEEN 3.5 * n_words AND 9 * n_words"),
    "symbols": ("n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    "line_repeats": ("n_dup_lines > 0.05 * n_words", "n_dup_lines = 0"),
    "phrase_repeats": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "sentences": ("n_stops NOT BETWEEN 0.01 * n_words AND 0.6 * n_words", "n_stops BETWEEN 0.03 * n_words AND 0.35 * n_words"),
    "marks": ("n_marks > 0.14 * word_chars", "n_marks < 0.05 * word_chars"),
    "mark_pairs": ("n_mark_pairs > 0.2 * n_words", "n_mark_pairs < 0.05 * n_words"),
    "capitals": ("n_capitals > 0.5 * word_chars", "n_capitals < 0.1 * word_chars"),
}


def vote(rule: tuple[str, str]) -> Column:
    bad, good = rule
    return F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation maximisation over distinct vote patterns and their numbers of documents.

    Returns the share of good text and, per rule, how likely each vote is on
    (good, bad) text. A bad text usually has one fault and passes the other
    rules, so the start takes any bad vote as almost surely right. The smoothing
    keeps every likelihood above zero, so rules that always abstain, one-sided
    corpora and empty tables have defined results.
    """
    rules = len(patterns[0][0]) if patterns else len(RULES)
    good = [0.01 if BAD in votes else 0.99 for votes, _ in patterns]
    for _ in range(rounds):
        total = [1 + sum(n * g for g, (_, n) in zip(good, patterns)), 1 + sum(n * (1 - g) for g, (_, n) in zip(good, patterns))]
        prior = total[0] / sum(total)
        likely = []
        for rule in range(rules):
            seen = {v: [1 / 3, 1 / 3] for v in (GOOD, BAD, ABSTAIN)}
            for g, (votes, n) in zip(good, patterns):
                seen[votes[rule]][0] += n * g
                seen[votes[rule]][1] += n * (1 - g)
            likely.append({v: (a / total[0], b / total[1]) for v, (a, b) in seen.items()})
        good = [1 / (1 + exp(-max(-500.0, min(500.0, log_odds(votes, prior, likely))))) for votes, _ in patterns]
    return prior, likely


def log_odds(votes: tuple[int, ...], prior: float, likely: list[dict[int, tuple[float, float]]]) -> float:
    return log(prior / (1 - prior)) + sum(log(table[v][0] / table[v][1]) for v, table in zip(votes, likely))


def quality_posterior(counts: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> Column:
    """Probability of good text for every row of ``counts``, fitted on all of them.

    Only the distinct vote patterns, at most three to the number of rules,
    reach the driver.
    """
    votes = [vote(rule) for rule in rules.values()]
    patterns = counts.select(F.array(*votes).alias("votes")).groupBy("votes").count().collect()
    prior, likely = fit_votes(sorted((tuple(row["votes"]), row["count"]) for row in patterns))
    odds = F.lit(log(prior / (1 - prior)))
    for cast, table in zip(votes, likely):
        weight = {value: log(good / bad) for value, (good, bad) in table.items()}
        odds += F.when(cast == GOOD, weight[GOOD]).when(cast == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    return 1 / (1 + F.exp(-odds))


def score_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``quality`` (posterior probability) and ``kept`` for every document.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows; those are never kept. Null and empty
    texts have zero counts and fail. Repeated rows give repeated results; other
    columns are ignored.
    """
    counts = materialize(docs.select("doc_id", text_counts(F.col("text")).alias("counts")).select("doc_id", "counts.*"), "quality-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.select("*", failed.alias("base_failed"), quality_posterior(counts).alias("quality"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_quality(read_text_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
