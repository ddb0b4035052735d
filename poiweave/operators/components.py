"""Connected components of a link table, in joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.session import written


def connected_groups(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it reaches: ``node`` and ``component``.

    ``links`` has two columns of long ids in any order; repeats and links of a node to itself are harmless.  Each round
    gives a node the smallest label among its neighbours' and then follows labels to their own labels, so that long chains
    take few rounds.  It ends with the first round that changes nothing.
    """
    a, b = links.columns
    both = written(links.select(F.col(a).alias("node"), F.col(b).alias("other")).union(links.select(b, a)).where("node <> other").distinct(), "links")
    labels = written(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")), "links")
    while True:
        beside = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("seen")), "other")
        nearer = beside.groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(nearer, "node").select("node", F.col("component").alias("old"), F.least("component", "seen").alias("low"))
        # The label is a node too, and its own label may be lower still.
        onward = lower.select(F.col("node").alias("low"), F.col("low").alias("next"))
        moved = written(lower.join(onward, "low").select("node", "old", F.least("low", "next").alias("component")), "links")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
