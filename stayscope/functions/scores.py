"""Column expressions for scraped scores.

Scores arrive as text such as ``8,5``, `` 8,5 ``, ``10`` or ``No information``.
Two parsing rules exist because the search and recommendation sides of the
application clean the catalogue differently; both are pure JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent numeral after ',' became '.': optional sign, digits
# with an optional fraction or a fraction alone, optional exponent.
LENIENT_NUMERAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Unsigned digits with one optional '.' or ',' fraction, the whole string untrimmed.
STRICT_NUMERAL = r"\A[0-9]+([.,][0-9]+)?\z"
# White space at either end of a text: ASCII white space and Unicode separators.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Class thresholds: below 6 is low, below 8 is medium, 8 and above is high.
LOW_BELOW = 6.0
HIGH_FROM = 8.0


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def lenient_score(raw: Column) -> Column:
    """Parse a score leniently: ',' is '.', edge white space ignored, junk is NULL.

    Accepts signs, exponents and a bare fraction ('-1', '1e1', '.5'); rejects
    'NaN', 'inf', '8d' and numbers with more than one separator. Non-finite
    results (an overflowing exponent) are NULL as well.
    """
    text = F.regexp_replace(F.translate(raw, ",", "."), EDGE_SPACE, "")
    parsed = F.when(text.rlike(LENIENT_NUMERAL), text.try_cast("double"))
    return _finite(parsed)


def strict_score(raw: Column) -> Column:
    """Parse a score strictly: only unsigned digits with an optional '.' or ',' fraction."""
    return F.when(raw.rlike(STRICT_NUMERAL), F.translate(raw, ",", ".").try_cast("double"))


def score_class(score: Column) -> Column:
    """'low' below 6, 'medium' below 8, 'high' from 8, 'unknown' when NULL."""
    return (F.when(score.isNull(), F.lit("unknown"))
            .when(score < LOW_BELOW, F.lit("low"))
            .when(score < HIGH_FROM, F.lit("medium"))
            .otherwise(F.lit("high")))
