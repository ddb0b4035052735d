"""Class graphs and coded criteria.

A class graph is an edge table ``(child, parent)`` in which a class may
have several parents.  Descendants of a root are found level by level: only
classes not seen before go on to the next level, so each class is expanded
once however many paths lead to it, and a cycle ends by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.functions.text import layer_slug
from poiweave.session import written


def class_descendants(edges: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """Descendants of ``root``: class, depth, path (root first), parents, labels (locale map).

    Each class comes once, with its shortest path from the root (ties to the smaller path text) and all of its parents
    inside the subtree.  There is one short job per level of the graph.
    """
    spark = edges.sparkSession
    edges = written(edges.select("child", "parent").distinct(), "class_graph")
    level = spark.createDataFrame([(root, 0, [root])], "class STRING, depth INT, path ARRAY<STRING>")
    seen = level
    while True:
        reached = edges.join(level, edges["parent"] == level["class"]).select(
            F.col("child").alias("class"), (F.col("depth") + 1).alias("depth"), F.concat("path", F.array("child")).alias("path"))
        first = reached.groupBy("class").agg(F.min("depth").alias("depth"), F.min_by("path", F.array_join("path", "/")).alias("path"))
        level = written(first.join(seen, "class", "left_anti"), "class_graph")
        if level.isEmpty():
            break
        seen = seen.unionByName(level)
    inside = edges.join(seen.select(F.col("class").alias("parent")), "parent").groupBy(F.col("child").alias("class")).agg(
        F.array_sort(F.collect_set("parent")).alias("parents"))
    return seen.where("depth > 0").join(inside, "class").join(labels, "class", "left").select(
        "class", "depth", "path", "parents", "labels")


def group_criteria(codes: DataFrame, thesaurus: DataFrame) -> DataFrame:
    """Coded labels of each record grouped by parent code into slugged native keys.

    ``codes`` has ``id``, ``n`` (order) and ``code``; ``thesaurus`` has
    ``code`` and ``label``.  A code not starting with ``0`` loses its first
    segment.  Criteria (five or more segments) group under their first
    four segments, simple labels under their first three; the key is the
    slug of the group's parent label and the group's label.  Returns id,
    key and the labels of the group in code order.
    """
    segs = F.split(F.col("code"), r"\.")
    norm = F.when(F.col("code").startswith("0"), F.col("code")).otherwise(
        F.array_join(F.slice(segs, 2, F.size(segs)), "."))
    c = codes.withColumn("code", norm).withColumn("_segs", F.split("code", r"\."))
    depth = F.when(F.size("_segs") >= 5, F.lit(4)).otherwise(F.lit(3))
    c = c.withColumn("group", F.array_join(F.slice("_segs", 1, depth), ".")).withColumn(
        "parent", F.array_join(F.slice("_segs", 1, depth - 1), "."))
    lab = thesaurus.select("code", "label")
    j = c.join(lab, "code").join(lab.select(F.col("code").alias("group"), F.col("label").alias("group_label")),
                                 "group").join(
        lab.select(F.col("code").alias("parent"), F.col("label").alias("parent_label")), "parent", "left")
    key = F.regexp_replace(layer_slug(F.concat_ws(" ", "parent_label", "group_label")), "-", "_")
    return j.groupBy("id", key.alias("key")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "label"))), lambda x: x["label"]).alias("labels"))
