"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.sources.store import stage_table


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node of an undirected graph; the root is the component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    step is a grouped minimum and a join, so a node with very many neighbours is
    combined before the shuffle and its join partition can be split. Nodes are never
    broadcast: a link table is small in files, where most roots repeat, and not in memory. The number of
    rounds grows with the logarithm of the longest chain. Null ends and links from
    a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = stage_table(edges, "components"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        outward = both.join(least.hint("merge"), "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(least.hint("merge"), "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage_table(inward.unionByName(least.withColumnRenamed("m", "v")).distinct(), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
