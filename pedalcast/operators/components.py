"""Connected components of a graph of any size, as joins and aggregations of its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); the component is the smallest id that can be reached.

    Links are rewired step by step to the smallest neighbour known, first from larger neighbours, then from smaller
    ones, until each id points straight at its component. That takes about as many steps as the logarithm of the
    longest chain. A neighbour of many ids costs one row for each of them, never a group in memory; each step is
    checkpointed. Nulls and links of an id with itself are left out.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    links, state = links.distinct().checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
