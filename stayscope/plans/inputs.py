"""Shared inputs of the jobs: the raw tables of one folder and their cleaned forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.cleaning import lenient_profile, strict_profile
from stayscope.operators.tokens import word_list
from stayscope.sources.catalogue import load_hotel_catalogue
from stayscope.sources.reviews import load_reviews, of_catalogued_hotels
from stayscope.sources.tables import read_table


class Inputs:
    """Lazily built DataFrames over the tables stored under ``base``.

    Nothing is read until a property is used; each property builds a plan
    once per ``Inputs`` so one job reuses the same cleaned catalogue and
    current reviews.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def catalogue(self) -> DataFrame:
        return load_hotel_catalogue(self.raw("hotel_info"))

    @cached_property
    def reviews(self) -> DataFrame:
        return load_reviews(self.raw("hotel_comments"))

    @cached_property
    def hotel_reviews(self) -> DataFrame:
        """Current reviews of catalogued hotels."""
        return of_catalogued_hotels(self.reviews, self.catalogue)

    @cached_property
    def stopwords(self) -> list[str]:
        return word_list(self.raw("stopwords"), "word")

    @cached_property
    def lexicon(self) -> list[str]:
        return word_list(self.raw("compound_words"), "phrase")

    @cached_property
    def full_lexicon(self) -> list[str]:
        """The full-size segmentation lexicon."""
        return word_list(self.raw("compound_lexicon"), "phrase")

    def lenient(self, min_reviews: int = 5) -> DataFrame:
        return lenient_profile(self.catalogue, min_reviews)

    @cached_property
    def strict(self) -> DataFrame:
        return strict_profile(self.catalogue)
