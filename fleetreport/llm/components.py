"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least")).withColumn("least", F.least("least", "node"))
    return (both.where(F.col("parent") > F.col("node")).join(least, "node")
            .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (links.join(least, "node").where(F.col("parent") != F.col("least"))
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.unionByName(least.withColumnRenamed("least", "parent")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, parent`` for every linked node that is not the smallest of its component; ``parent`` is the smallest.

    ``links`` holds ``node, parent`` pairs in any order; loops and nulls are ignored.  Large-star and small-star
    steps alternate until nothing changes, about the logarithm of the longest path in number.  Every
    step keeps the number of links, so a hub with many neighbours never turns into all of their pairs.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 2**40)).first())
    links = stored(links.where(F.col("node") != F.col("parent"))
                   .select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent"))
                   .distinct(), "links")
    before = state(links)
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        after = state(links)
        if after == before:
            return links
        before = after
