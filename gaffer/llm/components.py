"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.staging import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest id reachable from every linked id, as rows ``(id, component_id)``.

    ``links`` is undirected and may repeat pairs.  Ids without a link, and links
    with a null end, give no row.  Every step hangs neighbours onto the smallest
    one (first those above a node, then those below), which halves distances, so
    a chain of n ids takes about log(n) rounds.  Minima are partial aggregates:
    an id with very many links does not gather them in one task.  Merge joins keep
    the minima, of which there are as many as ids, out of the driver's memory.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = staged(edges.where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lows = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        above = both.where("v > u").join(lows.hint("merge"), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        # Links from every node to the smallest of those below it.
        above = above.unionByName(lows.where("low < u").select("u", F.col("low").alias("v"))).distinct()
        lows = above.groupBy("u").agg(F.min("v").alias("low"))
        below = above.join(lows.hint("merge"), "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = staged(below.unionByName(lows.select("u", F.col("low").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every node but a component's smallest now has one link, to the smallest.
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
