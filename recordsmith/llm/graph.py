"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import settled


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first())


def component_roots(links: DataFrame, one: str, other: str) -> DataFrame:
    """Links -> (`node`, `root`) for every node that is not the smallest of its component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    the smallest node it knows, then its smaller neighbours too. What remains links each
    node to the smallest one it can reach, in a number of rounds that grows with the
    logarithm of the longest chain. Minima are taken per partition before the shuffle, and
    a node with very many links only makes one side of a join large, which Spark splits.
    Links with a missing end and links of a node to itself say nothing and are ignored.
    """
    links = settled(links.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"),
                                 F.col(one).isNotNull().alias("a"), F.col(other).isNotNull().alias("b"))
                    .where(F.col("a") & F.col("b") & (F.col("low") != F.col("high")))
                    .select("low", "high").distinct())
    before = _mark(links)
    while before[0]:
        ends = links.select(F.col("low").alias("node"), F.col("high").alias("near")).union(
            links.select("high", "low"))
        nearest = ends.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (links.join(nearest, links["low"] == nearest["node"])
                 .select(F.col("m").alias("low"), "high").distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(smallest, "high").where(F.col("low") != F.col("m"))
                 .select(F.col("m").alias("low"), F.col("low").alias("high")))
        links = settled(small.union(smallest.select("m", "high")).distinct())
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
