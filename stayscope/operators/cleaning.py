"""Catalogue cleaning: score parsing, filters, median imputation, classes, content.

Two cleaning profiles exist and their order matters:

* lenient (search): lenient scores -> drop unscored -> require a description ->
  impute medians -> classify -> review-count filter. Medians are taken before
  the review-count filter; IDF later comes from the filtered corpus.
* strict (recommendation): strict scores -> require all six -> require a
  description -> classify. No imputation and no review-count filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.scores import EDGE_SPACE, lenient_score, score_class, strict_score
from stayscope.schemas import SCORES

ATTRIBUTES = ["hotel_id", "hotel_name", "hotel_rank", "hotel_address", "description", "comments_count"]
CLASSES = [f"{c}_class" for c in SCORES]
PROFILE_COLUMNS = ATTRIBUTES + SCORES + CLASSES
DEFAULT_MIN_REVIEWS = 5


def parse_scores_lenient(catalogue: DataFrame, columns: list[str] = SCORES) -> DataFrame:
    """Replace each raw score column by its lenient parse (a double or NULL)."""
    return catalogue.withColumns({c: lenient_score(F.col(c)) for c in columns})


def parse_scores_strict(catalogue: DataFrame, columns: list[str] = SCORES) -> DataFrame:
    """Replace each raw score column by its strict parse (a double or NULL)."""
    return catalogue.withColumns({c: strict_score(F.col(c)) for c in columns})


def drop_unscored(parsed: DataFrame, columns: list[str] = SCORES) -> DataFrame:
    """Drop hotels whose scores are all NULL; partly scored hotels stay."""
    return parsed.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns]))


def require_all_scores(parsed: DataFrame, columns: list[str] = SCORES) -> DataFrame:
    """Keep hotels with no NULL score."""
    return parsed.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def has_description(column: str = "description") -> Column:
    """A description is present unless NULL or empty; white space only counts as present."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def column_medians(df: DataFrame, columns: list[str] = SCORES) -> dict:
    """Exact interpolated median of each column over its non-NULL values.

    One global aggregate whose buffers hold value counts (bounded by the
    number of distinct scores, not rows); the single result row is returned
    as plain numbers.
    """
    row = df.agg(*[F.median(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_median(population: DataFrame, columns: list[str] = SCORES,
                  medians: dict | None = None) -> DataFrame:
    """Fill each NULL score with its column's exact median over ``population``."""
    medians = medians if medians is not None else column_medians(population, columns)
    return population.withColumns({
        c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in columns})


def classify_scores(scored: DataFrame, columns: list[str] = SCORES, upper: bool = False) -> DataFrame:
    """Add ``<score>_class`` columns: low, medium, high or unknown."""
    def label(c: str) -> Column:
        value = score_class(F.col(c))
        return F.upper(value) if upper else value
    return scored.withColumns({f"{c}_class": label(c) for c in columns})


def filter_min_reviews(hotels: DataFrame, n: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """Keep hotels whose stored ``comments_count`` is strictly greater than ``n``."""
    return hotels.where(F.col("comments_count") > F.lit(n))


def lenient_base(catalogue: DataFrame) -> DataFrame:
    """Lenient profile before the review-count filter: imputed and classified."""
    parsed = parse_scores_lenient(catalogue)
    population = drop_unscored(parsed).where(has_description())
    return classify_scores(impute_median(population)).select(*PROFILE_COLUMNS)


def lenient_profile(catalogue: DataFrame, min_reviews: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """The search side's cleaned catalogue (see the module notes)."""
    return filter_min_reviews(lenient_base(catalogue), min_reviews)


def strict_profile(catalogue: DataFrame) -> DataFrame:
    """The recommendation side's cleaned catalogue (see the module notes)."""
    parsed = require_all_scores(parse_scores_strict(catalogue)).where(has_description())
    return classify_scores(parsed).select(*PROFILE_COLUMNS)


def build_content(profile: DataFrame) -> DataFrame:
    """Content document per hotel: trimmed description, then six score-class tags.

    An empty trimmed description is left out; inner white space is kept.
    """
    desc = F.nullif(F.regexp_replace(F.col("description"), EDGE_SPACE, ""), F.lit(""))
    tags = [F.concat(F.lit(f"{c}_"), F.lower(F.col(f"{c}_class"))) for c in SCORES]
    return profile.select("hotel_id", F.concat_ws(" ", desc, *tags).alias("content"))
