"""Connected components of a graph given as links, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that a link joins to another one.

    ``component`` is the smallest node that links lead to. Each round links every
    node's larger neighbours, then its smaller ones, to the smallest neighbour, until
    each component is a star around its smallest node; the rounds grow with the
    logarithm of the number of nodes. Nulls and links of a node to itself are ignored.
    """
    big, small = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    pairs = stored(links.where(F.col(a) != F.col(b)).select(big, small).distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        pairs = stored(larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())
        ends = pairs.select(F.explode(F.array(
            F.struct(F.col("u").alias("node"), F.lit(1).alias("links")),
            F.struct(F.col("v").alias("node"), F.lit(0).alias("links")))).alias("e")).select("e.*")
        # In a star, a node has one link to the smallest, which has none itself.
        if ends.groupBy("node").agg(F.sum("links").alias("n"), F.min("links").alias("least")).where(
                "n > 1 OR n > least").isEmpty():
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
