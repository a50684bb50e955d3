"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stayscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    Alternates two steps that keep the components and shorten all paths:
    every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Each step is one grouped minimum and one join, so a
    hub with very many neighbours is summed up inside tasks first. Ends when
    every node points straight at the smallest node of its component.
    """
    forward = edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next")).distinct()
    links = materialize(forward, "links")
    while True:
        both = links.union(links.select(F.col("next").alias("node"), F.col("node").alias("next")))
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        larger = (both.filter(F.col("next") > F.col("node")).join(least, "node")
                  .select(F.col("next").alias("node"), F.col("least").alias("next")))
        large = materialize(larger.distinct(), "links")
        lowest = large.groupBy("node").agg(F.min("next").alias("least"))
        handed = large.join(lowest, "node").filter(F.col("next") != F.col("least")).select(F.col("next").alias("node"), F.col("least").alias("next"))
        small = materialize(lowest.select("node", F.col("least").alias("next")).union(handed).distinct(), "links")
        # Done when each node has one link and no link leads to a node with a link of its own.
        if small.join(small.select(F.col("next").alias("node")).distinct(), "node", "left_semi").isEmpty() and handed.isEmpty():
            roots = small.select(F.col("next").alias("node"), F.col("next").alias("component")).distinct()
            return small.select("node", F.col("next").alias("component")).union(roots)
        links = small
