"""Connected components of a table of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node in ``links`` (long columns ``a`` and ``b``) with the smallest node it is linked to.

    Returns ``node`` and ``component``. Nodes are hung below ever smaller neighbours, first the larger
    ones and then the smaller ones (alternating stars), until every component is a star around its
    smallest node. That takes a number of steps that grows with the logarithm of the longest chain.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_to_smallest(both), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where(F.col("a") != F.col("b")).distinct()
        least = _to_smallest(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        links = smaller.where(F.col("a") != F.col("b")).distinct().checkpoint()
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = tuple(links.agg(F.count(F.lit(1)), mark).first())
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
