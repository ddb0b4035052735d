"""Connected components of a link table by alternating stars, entirely in joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.llm.staging import staged


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it reaches.

    Links are undirected pairs of long ids; repeated links and links of a node to itself are harmless. Returns `node`
    and `component` for each node that has a link to another one. Each pass hangs all neighbours of a node below the
    smallest one, first the larger neighbours, then the smaller ones. The number of edges never grows, and chains
    shorten by half or better.
    """
    edges = staged(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "components"
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        chained = hung.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(chained.union(least.select("a", "low")).distinct(), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
