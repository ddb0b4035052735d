"""Dissolving features: one feature per layer and attribute group.

The geometry is the union of all members.  Attributes survive only when every
member has them with the same JSON value; refs survive only in a group of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.operators.overlay import union_geometries


def group_key(group_by: list[Column]) -> Column:
    return F.to_json(F.array(*[c.cast("string") for c in group_by])) if group_by else F.lit("[]")


def dissolve(features: DataFrame, group_by: list[Column] | None = None) -> DataFrame:
    """Features dissolved per layer and the values of ``group_by``.

    Returns layer, group, id (smallest), updated_at (latest), source (of the smallest id that has one), members, tags and
    natives equal in every member, refs (groups of one only) and geometries: the union as at most one area, one line and
    one point geometry, null if no member has a geometry.
    """
    f = features.withColumn("group", group_key(group_by or []))
    env = f.groupBy("layer", "group").agg(
        F.min("id").alias("id"), F.max("updated_at").alias("updated_at"),
        F.min_by("source", F.when(F.col("source").isNotNull(), F.col("id"))).alias("source"),
        F.count(F.lit(1)).alias("members"), F.first("refs", ignorenulls=True).alias("refs"))

    def common(bag: str) -> DataFrame:
        kv = f.select("layer", "group", F.explode(bag).alias("k", "v")).select(
            "layer", "group", "k", "v", F.to_json("v").alias("vj"))
        per_key = kv.groupBy("layer", "group", "k").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("vj").alias("nv"), F.first("v").alias("v"))
        return per_key.join(env.select("layer", "group", "members"), ["layer", "group"]).where(
            (F.col("n") == F.col("members")) & (F.col("nv") == 1)).groupBy("layer", "group").agg(
            F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias(bag))

    empty = F.create_map().cast("map<string,variant>")
    shapes = union_geometries(f, ["layer", "group"])
    return env.join(common("tags"), ["layer", "group"], "left").join(common("natives"), ["layer", "group"], "left") \
        .join(shapes, ["layer", "group"], "left").select("layer", "group", "id", "updated_at", "source", "members",
                F.coalesce("tags", empty).alias("tags"), F.coalesce("natives", empty).alias("natives"),
                F.when(F.col("members") == 1, F.col("refs")).alias("refs"), "geometries")
