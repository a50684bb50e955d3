"""Insight jobs: every per-hotel table of the insight page, for all hotels at once.

All breakdowns aggregate current reviews of catalogued hotels with the hotel
id as the leading grouping key. Aggregations combine partially inside each
task, so the hotel that holds a large share of all reviews costs one partial
row per task and value, never a task holding all its reviews; top-k lists
use literal limits that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.functions.dates import month_end
from stayscope.functions.text import VIETNAMESE_LETTERS, text_language
from stayscope.operators import tokens
from stayscope.operators.cleaning import parse_scores_lenient
from stayscope.operators.tfidf import explode_tokens
from stayscope.operators.ranking import global_positions, top_per_group
from stayscope.plans.catalogue import CATALOGUE_CTE, LENIENT_CTE
from stayscope.plans.inputs import Inputs
from stayscope.plans.reviews import HOTEL_REVIEWS_CTE, level_polarity
from stayscope.schemas import ASPECTS
from stayscope.session import materialize, scratch_path

ALL_HOTELS = "All Hotels"
TOP_REVIEWS = 3
TOP_WORDS = 10
TOP_LEVEL_WORDS = 100
# Breakdown panels over stored review attributes: panel name and column.
BREAKDOWNS = [("nationality", "nationality"), ("group", "group_name"),
              ("room_type", "room_type"), ("score_level", "score_level")]


# ---------------------------------------------------------------------------
# Catalogue comparison

def aspect_means_of(catalogue: DataFrame) -> DataFrame:
    """One row: each aspect's mean over all parsed hotels, 2 decimals, ties to even.

    Values are summed as decimals so the rounded mean does not depend on the
    order in which partial sums are combined. A column with a number too large
    for a decimal is summed as doubles.
    """
    def mean(column: str) -> Column:
        exact = F.col(column).try_cast("decimal(30,10)")
        return (F.when(F.count(exact) == F.count(column), F.bround(F.avg(exact), 2).cast("double"))
                .otherwise(F.bround(F.avg(column), 2)).alias(column))

    return parse_scores_lenient(catalogue, ASPECTS).agg(*map(mean, ASPECTS))


def aspect_means(spark: SparkSession, base: str) -> DataFrame:
    return aspect_means_of(Inputs(spark, base).catalogue)


def hotel_vs_all_of(catalogue: DataFrame) -> DataFrame:
    """Ten rows per hotel: its five aspect scores and the five catalogue means."""
    means = aspect_means_of(catalogue).first()
    parsed = parse_scores_lenient(catalogue, ASPECTS)
    own = parsed.select("hotel_id", F.col("hotel_name").alias("series"), *ASPECTS)
    bench = parsed.select("hotel_id", F.lit(ALL_HOTELS).alias("series"),
                          *[F.lit(means[c]).cast("double").alias(c) for c in ASPECTS])
    return (own.unionByName(bench)
            .unpivot(["hotel_id", "series"], ASPECTS, "category", "score")
            .select("hotel_id", "category", "series", "score"))


def hotel_vs_all(spark: SparkSession, base: str) -> DataFrame:
    return hotel_vs_all_of(Inputs(spark, base).catalogue)


# ---------------------------------------------------------------------------
# Breakdowns

def count_by(reviews: DataFrame, column: str, order: list[Column] | None = None,
             value_name: str = "value") -> DataFrame:
    """Reviews per hotel and non-NULL value, ranked by count then value."""
    counts = (reviews.where(F.col(column).isNotNull())
              .groupBy("hotel_id", F.col(column).alias(value_name))
              .agg(F.count("*").alias("review_count")))
    order = order or [F.col("review_count").desc(), F.col(value_name).asc()]
    ranked = top_per_group(counts, ["hotel_id"], order, None)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def count_by_nationality(spark: SparkSession, base: str) -> DataFrame:
    return count_by(Inputs(spark, base).hotel_reviews, "nationality")


def count_by_group(spark: SparkSession, base: str) -> DataFrame:
    return count_by(Inputs(spark, base).hotel_reviews, "group_name")


def count_by_room_type(spark: SparkSession, base: str) -> DataFrame:
    return count_by(Inputs(spark, base).hotel_reviews, "room_type")


def count_by_score_level(spark: SparkSession, base: str) -> DataFrame:
    return count_by(Inputs(spark, base).hotel_reviews, "score_level")


def count_by_score_of(reviews: DataFrame) -> DataFrame:
    return count_by(reviews, "score_value", [F.col("review_count").desc(), F.col("score").desc()],
                    value_name="score")


def count_by_score(spark: SparkSession, base: str) -> DataFrame:
    return count_by_score_of(Inputs(spark, base).hotel_reviews)


# ---------------------------------------------------------------------------
# Monthly series

def fill_months(per_month: DataFrame, series: list[str]) -> DataFrame:
    """Follow each row by copies for the empty months up to the next row of its ``series``.

    ``filled`` tells the copies from the rows themselves. One window over the
    months of a series, whose number is bounded by the calendar. Rows without
    a month pass through.
    """
    following = F.lead("month").over(Window.partitionBy(*series).orderBy("month"))
    gap = F.months_between(F.trunc(following, "month"), F.trunc("month", "month")).cast("int")
    return (per_month.withColumn("_gap", F.coalesce(gap, F.lit(1)))
            .withColumn("_after", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
            .withColumns({"month": F.last_day(F.add_months("month", F.col("_after"))), "filled": F.col("_after") > 0})
            .drop("_gap", "_after"))


def monthly(reviews: DataFrame) -> DataFrame:
    """Per hotel, every month from its first to its last dated review.

    Columns: hotel_id, month (last day), review_count (0 for empty months) and
    avg_score (NULL when the month has no parsed score).
    """
    dated = reviews.where(F.col("review_day").isNotNull()).withColumn("month", month_end(F.col("review_day")))
    per_month = dated.groupBy("hotel_id", "month").agg(
        F.count("*").alias("review_count"), F.avg("score_value").alias("avg_score"))
    return fill_months(per_month, ["hotel_id"]).select(
        "hotel_id", "month", F.when(F.col("filled"), 0).otherwise(F.col("review_count")).alias("review_count"),
        F.when(~F.col("filled"), F.col("avg_score")).alias("avg_score"))


def monthly_avg_score(spark: SparkSession, base: str) -> DataFrame:
    return monthly(Inputs(spark, base).hotel_reviews).select("hotel_id", "month", "avg_score")


def monthly_review_volume(spark: SparkSession, base: str) -> DataFrame:
    return monthly(Inputs(spark, base).hotel_reviews).select("hotel_id", "month", "review_count")


def segment_monthly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue-wide monthly volume and mean score per traveller group."""
    reviews = Inputs(spark, base).hotel_reviews
    dated = reviews.where(F.col("review_day").isNotNull() & F.col("group_name").isNotNull())
    return (dated.groupBy("group_name", month_end(F.col("review_day")).alias("month"))
            .agg(F.count("*").alias("review_count"), F.avg("score_value").alias("avg_score")))


def review_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per hotel and month, the share of review bodies written in Vietnamese and in English."""
    dated = Inputs(spark, base).hotel_reviews.where(F.col("review_day").isNotNull())
    judged = dated.select("hotel_id", month_end(F.col("review_day")).alias("month"), text_language(F.col("body")).alias("language"))

    def share(language: str) -> Column:
        return F.avg((F.col("language") == language).cast("int")).alias(f"{language}_share")

    return (judged.where(F.col("language").isNotNull()).groupBy("hotel_id", "month")
            .agg(F.count("*").alias("review_count"), share("vietnamese"), share("english")))


# ---------------------------------------------------------------------------
# Reviews and words

def top_reviews_of(reviews: DataFrame, k: int = TOP_REVIEWS) -> DataFrame:
    order = [F.col("score_value").desc_nulls_last(), F.col("review_id").asc()]
    ranked = top_per_group(reviews, ["hotel_id"], order, k)
    return ranked.select("hotel_id", F.col("rank").cast("int").alias("rank"), "review_id",
                         F.col("score_value").alias("score"), "title", "body")


def top_reviews(spark: SparkSession, base: str) -> DataFrame:
    return top_reviews_of(Inputs(spark, base).hotel_reviews)


def review_tokens(inputs: Inputs, reviews: DataFrame) -> DataFrame:
    bodies = reviews.where(F.col("body").isNotNull())
    return tokens.tokenize_reviews(bodies, "body", inputs.lexicon, inputs.stopwords)


def word_counts(tokenized: DataFrame, group: list[str]) -> DataFrame:
    return (explode_tokens(tokenized, group, "tokens", "word")
            .groupBy(*group, "word").agg(F.count("*").alias("count")))


def top_words_of(inputs: Inputs, reviews: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    counts = word_counts(review_tokens(inputs, reviews), ["hotel_id"])
    ranked = top_per_group(counts, ["hotel_id"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("hotel_id", F.col("rank").cast("int").alias("rank"), "word", "count")


def top_words(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return top_words_of(inputs, inputs.hotel_reviews)


def level_keywords_of(inputs: Inputs, reviews: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    tagged = level_polarity(reviews)
    counts = word_counts(review_tokens(inputs, tagged), ["hotel_id", "polarity"])
    ranked = top_per_group(counts, ["hotel_id", "polarity"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("hotel_id", "polarity", F.col("rank").cast("int").alias("rank"), "word", "count")


def level_keywords(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return level_keywords_of(inputs, inputs.hotel_reviews)


def keyword_trends(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts of each hotel's ten top words in high-level and in low-level reviews.

    Shows when a complaint started. Words are segmented with the full-size
    lexicon and ranked over all reviews, dated or not; months without the word
    between its first and last one count 0.
    """
    inputs = Inputs(spark, base)
    tagged = level_polarity(inputs.hotel_reviews).where(F.col("body").isNotNull()).select(
        "hotel_id", "polarity", month_end(F.col("review_day")).alias("month"), "body")
    tokenized = tokens.tokenize_reviews(tagged, "body", inputs.full_lexicon, inputs.stopwords)
    per_month = materialize(word_counts(tokenized, ["hotel_id", "polarity", "month"]), "monthly-words")
    keyword = ["hotel_id", "polarity", "word"]
    totals = per_month.groupBy(*keyword).agg(F.sum("count").alias("total"))
    top = top_per_group(totals, keyword[:2], [F.col("total").desc(), F.col("word").asc()], TOP_WORDS)
    dated = per_month.where(F.col("month").isNotNull()).join(top.select(*keyword, "rank"), keyword)
    return fill_months(dated, keyword).select(
        "hotel_id", "polarity", F.col("rank").cast("int").alias("rank"), "word", "month",
        F.when(F.col("filled"), 0).otherwise(F.col("count")).cast("long").alias("count"))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue-wide top 100 words of high-level and of low-level reviews.

    Word counts are combined inside each task before the shuffle, so the
    shuffled volume is bounded by the vocabulary, not by the reviews; the
    counts reported are exact, which is within any error allowance.
    """
    inputs = Inputs(spark, base)
    tagged = level_polarity(inputs.hotel_reviews)
    counts = word_counts(review_tokens(inputs, tagged), ["polarity"])
    ranked = top_per_group(counts, ["polarity"], [F.col("count").desc(), F.col("word").asc()],
                           TOP_LEVEL_WORDS)
    return ranked.select("polarity", F.col("rank").cast("int").alias("rank"), "word",
                         F.col("count").alias("count_estimate"))


# ---------------------------------------------------------------------------
# Sketches

def approx_distinct_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct pseudo users per hotel from mergeable HLL sketches.

    Sketches merge across tasks, so a hot hotel is estimated without moving
    its reviews to one task; small counts stay exact (list mode). Sketches
    ignore empty strings, so every key gets a prefix.
    """
    named = Inputs(spark, base).hotel_reviews.where(F.col("reviewer_name").isNotNull())
    return (named.groupBy("hotel_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "pseudo_user_id"), 14)).alias("guest_estimate")))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """10th, 50th and 90th percentile guest score per hotel from mergeable summaries."""
    scored = Inputs(spark, base).hotel_reviews.where(F.col("score_value").isNotNull())
    q = F.percentile_approx("score_value", [0.1, 0.5, 0.9], 10000)
    return (scored.groupBy("hotel_id").agg(F.count("*").alias("scored_count"), q.alias("_q"))
            .select("hotel_id", "scored_count", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


# ---------------------------------------------------------------------------
# Hotel-level reports

def hotel_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Each hotel's stored rating next to what its current reviews say."""
    inputs = Inputs(spark, base)
    reviews = inputs.hotel_reviews
    stats = reviews.groupBy("hotel_id").agg(
        F.count("*").alias("review_count"),
        F.count("score_value").alias("scored_count"),
        F.avg("score_value").alias("avg_review_score"),
        F.min("review_day").alias("first_review_day"),
        F.max("review_day").alias("last_review_day"),
        F.count_distinct(F.when(F.col("reviewer_name").isNotNull() & (F.col("pseudo_user_id") != ""),
                                F.col("pseudo_user_id"))).alias("guest_count"))
    hotels = parse_scores_lenient(inputs.catalogue, ["total_score"]).select("hotel_id", "hotel_name", "total_score")
    return (hotels.join(stats, "hotel_id", "left")
            .select("hotel_id", "hotel_name", "total_score",
                    F.coalesce("review_count", F.lit(0)).alias("review_count"),
                    F.coalesce("scored_count", F.lit(0)).alias("scored_count"),
                    "avg_review_score", "first_review_day", "last_review_day",
                    F.coalesce("guest_count", F.lit(0)).alias("guest_count")))


def hotel_score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Hotels whose stored total score differs from their guests' mean parsed score."""
    inputs = Inputs(spark, base)
    scored = inputs.hotel_reviews.where(F.col("score_value").isNotNull())
    stats = scored.groupBy("hotel_id").agg(F.avg("score_value").alias("avg_review_score"),
                                           F.count("*").alias("scored_count"))
    hotels = (parse_scores_lenient(inputs.catalogue, ["total_score"])
              .where(F.col("total_score").isNotNull()).select("hotel_id", "total_score"))
    drift = (hotels.join(stats, "hotel_id")
             .withColumn("drift", F.col("total_score") - F.col("avg_review_score")))
    # Drifts equal up to floating-point summation noise are ties, broken by id.
    size = F.round(F.abs(F.col("drift")), 9)
    ranked = global_positions(drift, [size.desc(), F.col("hotel_id").asc()])
    return ranked.select("hotel_id", "total_score", "avg_review_score", "scored_count", "drift",
                         F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# The whole insight page

def review_panels(reviews: DataFrame) -> DataFrame:
    """Every panel that counts reviews, as (hotel_id, panel, label, value), from one aggregation.

    The breakdowns and the months are grouping sets of a single pass over the
    reviews, combined in each task before the shuffle.
    """
    keys = {**dict(BREAKDOWNS), "score": "score", "month": "month"}
    narrow = reviews.select("hotel_id", *[column for _, column in BREAKDOWNS], F.col("score_value").alias("score"),
                            month_end(F.col("review_day")).alias("month"), "score_value")
    counts = (narrow.groupingSets([["hotel_id", column] for column in keys.values()], "hotel_id", *keys.values())
              .agg(F.count("*").cast("double").alias("review_count"), F.avg("score_value").alias("avg_score")))
    # A row has at most the key of its own set; without one it counts reviews that lack the value.
    panel = F.coalesce(*[F.when(F.col(column).isNotNull(), name) for name, column in keys.items()])
    rows = fill_months(counts.withColumn("panel", panel).where(F.col("panel").isNotNull()), ["hotel_id", "panel"])
    label = F.coalesce(*[column for _, column in BREAKDOWNS], F.date_format("month", "yyyy-MM-dd"),
                       F.format_string("%.1f", F.col("score")))
    count = F.when(F.col("filled"), 0.0).otherwise(F.col("review_count"))
    mean = F.when(~F.col("filled"), F.col("avg_score"))

    def value(name: Column, amount: Column) -> Column:
        return F.struct(name.alias("panel"), amount.alias("value"))

    values = (F.when(F.col("month").isNull(), F.array(value(F.col("panel"), count)))
              .otherwise(F.array(value(F.lit("monthly_avg"), mean), value(F.lit("monthly_volume"), count))))
    return rows.select("hotel_id", label.alias("label"), F.inline(values))


def insight_rows(inputs: Inputs, only: DataFrame | None = None) -> DataFrame:
    """Every insight table of every catalogued hotel as (hotel_id, panel, label, series, value).

    ``only`` (a table of hotel ids) restricts the per-hotel work to those
    hotels; catalogue-wide means still come from the whole catalogue.
    """
    reviews = inputs.hotel_reviews
    vs_all = hotel_vs_all_of(inputs.catalogue)
    if only is not None:
        ids = only.select("hotel_id").distinct()
        reviews = reviews.join(ids, "hotel_id", "left_semi")
        vs_all = vs_all.join(ids, "hotel_id", "left_semi")
    # Counts and keywords read this narrow table, so current reviews are worked out once.
    reviews = materialize(reviews.select("hotel_id", *[column for _, column in BREAKDOWNS], "score_value", "review_day", "body"),
                          "insight-reviews")
    words = level_keywords_of(inputs, reviews).select(
        "hotel_id", F.concat(F.lit("keywords_"), "polarity").alias("panel"), F.col("word").alias("label"),
        F.col("count").cast("double").alias("value"))
    compared = vs_all.select("hotel_id", F.lit("vs_all").alias("panel"), F.col("category").alias("label"),
                             F.col("score").alias("value"), "series")
    return (review_panels(reviews).unionByName(words).withColumn("series", F.lit(None).cast("string"))
            .unionByName(compared).select("hotel_id", "panel", "label", "series", "value"))


def hotel_insight(spark: SparkSession, base: str) -> DataFrame:
    """Build and publish the insight table (written once, read back)."""
    rows = insight_rows(Inputs(spark, base))
    out = scratch_path(spark, "hotel_insight")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def resolve_picks(inputs: Inputs, picks: DataFrame) -> DataFrame:
    """Resolve picks by id when given, else by exact name (smallest id wins)."""
    catalogue = inputs.catalogue.select("hotel_id", "hotel_name")
    by_id = (picks.where(F.col("hotel_id").isNotNull()).select("pick_id", "hotel_id")
             .join(catalogue, "hotel_id"))
    first_per_name = catalogue.groupBy("hotel_name").agg(F.min("hotel_id").alias("hotel_id"))
    by_name = (picks.where(F.col("hotel_id").isNull() & F.col("hotel_name").isNotNull())
               .select("pick_id", "hotel_name").join(first_per_name, "hotel_name"))
    return (by_id.select("pick_id", "hotel_id", "hotel_name")
            .unionByName(by_name.select("pick_id", "hotel_id", "hotel_name")))


def lookup_hotel(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return resolve_picks(inputs, inputs.raw("hotel_picks"))


def pick_insights(spark: SparkSession, base: str) -> DataFrame:
    """Insight rows of the hotel each logged pick resolves to.

    Per-hotel tables are computed only for picked hotels: their ids restrict
    the reviews (a semi join) before any aggregation.
    """
    inputs = Inputs(spark, base)
    picks = resolve_picks(inputs, inputs.raw("hotel_picks"))
    rows = insight_rows(inputs, only=picks)
    return (picks.select("pick_id", "hotel_id").join(rows, "hotel_id")
            .select("pick_id", "hotel_id", "panel", "label", "series", "value"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results (those that need no tokenizer).


_MEANS = ", ".join(f"round_even(avg(CAST({c} AS DECIMAL(30,10))), 2)::DOUBLE AS {c}" for c in ASPECTS)
ASPECT_MEANS_SQL = f"WITH {CATALOGUE_CTE}, {LENIENT_CTE} SELECT {_MEANS} FROM lenient"
HOTEL_VS_ALL_SQL = (
    f"WITH {CATALOGUE_CTE}, {LENIENT_CTE}, m AS (SELECT {_MEANS} FROM lenient), "
    "own AS (SELECT hotel_id, hotel_name AS series, " + ", ".join(ASPECTS) + " FROM lenient), "
    "bench AS (SELECT l.hotel_id, 'All Hotels' AS series, " + ", ".join(f"m.{c}" for c in ASPECTS)
    + " FROM lenient l, m), u AS (SELECT * FROM own UNION ALL SELECT * FROM bench) "
    "SELECT hotel_id, category, series, score FROM u UNPIVOT INCLUDE NULLS (score FOR category IN ("
    + ", ".join(ASPECTS) + "))")


def _count_by_sql(column: str) -> str:
    return (f"WITH {HOTEL_REVIEWS_CTE}, c AS (SELECT hotel_id, {column} AS value, count(*) AS review_count "
            f"FROM hr WHERE {column} IS NOT NULL GROUP BY ALL) SELECT *, CAST(row_number() OVER "
            "(PARTITION BY hotel_id ORDER BY review_count DESC, value) AS INTEGER) AS rank FROM c")


COUNT_BY_NATIONALITY_SQL = _count_by_sql("nationality")
COUNT_BY_GROUP_SQL = _count_by_sql("group_name")
COUNT_BY_ROOM_TYPE_SQL = _count_by_sql("room_type")
COUNT_BY_SCORE_LEVEL_SQL = _count_by_sql("score_level")
COUNT_BY_SCORE_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE}, c AS (SELECT hotel_id, score_value AS score, count(*) AS review_count "
    "FROM hr WHERE score_value IS NOT NULL GROUP BY ALL) SELECT *, CAST(row_number() OVER "
    "(PARTITION BY hotel_id ORDER BY review_count DESC, score DESC) AS INTEGER) AS rank FROM c")
MONTHLY_CTE = (
    "dated AS (SELECT hotel_id, last_day(review_day) AS month, score_value FROM hr WHERE review_day IS NOT NULL), "
    "per AS (SELECT hotel_id, month, count(*) AS review_count, avg(score_value) AS avg_score FROM dated GROUP BY ALL), "
    "span AS (SELECT hotel_id, unnest(generate_series(date_trunc('month', min(month)), date_trunc('month', max(month)), "
    "INTERVAL 1 MONTH)) AS start FROM per GROUP BY hotel_id), "
    "cal AS (SELECT hotel_id, last_day(start) AS month FROM span), "
    "mon AS (SELECT cal.hotel_id, cal.month, coalesce(per.review_count, 0) AS review_count, per.avg_score "
    "FROM cal LEFT JOIN per USING (hotel_id, month))")
MONTHLY_AVG_SCORE_SQL = f"WITH {HOTEL_REVIEWS_CTE}, {MONTHLY_CTE} SELECT hotel_id, month, avg_score FROM mon"
MONTHLY_REVIEW_VOLUME_SQL = f"WITH {HOTEL_REVIEWS_CTE}, {MONTHLY_CTE} SELECT hotel_id, month, review_count FROM mon"
SEGMENT_MONTHLY_TRENDS_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE} SELECT group_name, last_day(review_day) AS month, count(*) AS review_count, "
    "avg(score_value) AS avg_score FROM hr WHERE review_day IS NOT NULL AND group_name IS NOT NULL GROUP BY ALL")
REVIEW_LANGUAGE_MIX_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE}, w AS (SELECT hotel_id, last_day(review_day) AS month, "
    "regexp_extract_all(lower(nfc_normalize(body)), '\\pL+') AS words FROM hr WHERE review_day IS NOT NULL AND body IS NOT NULL), "
    "n AS (SELECT hotel_id, month, len(words) AS n, "
    f"len(list_filter(words, lambda x: regexp_matches(x, '[{VIETNAMESE_LETTERS}]'))) AS marked, "
    "len(list_filter(words, lambda x: regexp_full_match(x, '[a-z]+'))) AS plain FROM w WHERE len(words) > 0) "
    "SELECT hotel_id, month, count(*) AS review_count, avg(CASE WHEN 5 * marked >= n THEN 1 ELSE 0 END) AS vietnamese_share, "
    "avg(CASE WHEN 5 * marked < n AND 2 * plain >= n THEN 1 ELSE 0 END) AS english_share FROM n GROUP BY ALL")
TOP_REVIEWS_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE}, r AS (SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY "
    "score_value DESC NULLS LAST, review_id) AS INTEGER) AS rank, review_id, score_value AS score, title, body "
    "FROM hr) SELECT * FROM r WHERE rank <= 3")
HOTEL_SCORECARD_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE}, {LENIENT_CTE}, s AS (SELECT hotel_id, count(*) AS review_count, "
    "count(score_value) AS scored_count, avg(score_value) AS avg_review_score, min(review_day) AS first_review_day, "
    "max(review_day) AS last_review_day, count(DISTINCT CASE WHEN reviewer_name IS NOT NULL AND pseudo_user_id <> '' "
    "THEN pseudo_user_id END) AS guest_count FROM hr GROUP BY hotel_id) "
    "SELECT l.hotel_id, l.hotel_name, l.total_score, coalesce(s.review_count, 0) AS review_count, "
    "coalesce(s.scored_count, 0) AS scored_count, s.avg_review_score, s.first_review_day, s.last_review_day, "
    "coalesce(s.guest_count, 0) AS guest_count FROM lenient l LEFT JOIN s USING (hotel_id)")
HOTEL_SCORE_DRIFT_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE}, {LENIENT_CTE}, s AS (SELECT hotel_id, avg(score_value) AS avg_review_score, "
    "count(*) AS scored_count FROM hr WHERE score_value IS NOT NULL GROUP BY hotel_id), "
    "d AS (SELECT l.hotel_id, l.total_score, s.avg_review_score, s.scored_count, "
    "l.total_score - s.avg_review_score AS drift FROM lenient l JOIN s USING (hotel_id) WHERE l.total_score IS NOT NULL) "
    "SELECT *, CAST(row_number() OVER (ORDER BY round(abs(drift), 9) DESC, hotel_id) AS INTEGER) AS rank FROM d")
LOOKUP_HOTEL_SQL = (
    f"WITH {CATALOGUE_CTE}, n AS (SELECT hotel_name, min(hotel_id) AS hotel_id FROM cat GROUP BY hotel_name) "
    "SELECT p.pick_id, c.hotel_id, c.hotel_name FROM hotel_picks p JOIN cat c ON p.hotel_id = c.hotel_id "
    "UNION ALL SELECT p.pick_id, n.hotel_id, n.hotel_name FROM hotel_picks p JOIN n ON p.hotel_name = n.hotel_name "
    "WHERE p.hotel_id IS NULL")
STREAM_MONTHLY_VOLUME_SQL = (
    f"WITH {HOTEL_REVIEWS_CTE} SELECT hotel_id, last_day(review_day) AS month, count(*) AS review_count "
    "FROM hr WHERE review_day IS NOT NULL GROUP BY ALL")
