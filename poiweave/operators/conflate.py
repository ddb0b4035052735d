"""Conflation: features of several inputs that share a key become one feature.

The first input (then the first row within it) wins per top-level attribute
of each bag, and for the envelope (layer, id, updated_at, geometry, refs).
Rather than collecting every member of a key into one row, attributes are
exploded to ``(key, bag, attribute)`` rows and reduced with ``min_by`` on
``(src_rank, seq)``: partial aggregation folds a hot key on the map side,
so a key that holds a third of all rows never lands whole in one task.
Keyless rows skip the shuffle entirely and are appended when kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.model import FEATURE_COLUMNS

ENVELOPE = ["layer", "id", "updated_at", "source", "geometry", "refs"]


def ranked(inputs: list[DataFrame], seq: Column | None = None) -> DataFrame:
    """Union feature inputs with ``src_rank`` (input position) and ``seq`` (row order within it)."""
    parts = []
    for rank, df in enumerate(inputs):
        s = seq if seq is not None else F.monotonically_increasing_id()
        parts.append(df.select(*FEATURE_COLUMNS, F.lit(rank).alias("src_rank"), s.alias("seq")))
    return reduce(DataFrame.unionByName, parts)


def conflate_features(features: DataFrame, key: Column, keep_keyless: bool = True) -> DataFrame:
    """Merge ranked features (``src_rank``, ``seq``) that share ``key``; first wins per attribute.

    Returns feature rows plus ``conflation_key`` and ``members`` (how many
    input rows were merged; 1 for keyless rows).
    """
    f = features.withColumn("conflation_key", key)
    keyed = f.where(F.col("conflation_key").isNotNull())
    order = F.struct("src_rank", "seq")
    envelope = keyed.groupBy("conflation_key").agg(
        F.min_by(F.struct(*ENVELOPE), order).alias("e"), F.count(F.lit(1)).alias("members"))
    attrs = keyed.select("conflation_key", "src_rank", "seq", F.lit("tags").alias("bag"),
                         F.explode("tags").alias("k", "v")).unionByName(
        keyed.select("conflation_key", "src_rank", "seq", F.lit("natives").alias("bag"),
                     F.explode("natives").alias("k", "v")))
    first = attrs.groupBy("conflation_key", "bag", "k").agg(F.min_by("v", order).alias("v"))
    bags = first.groupBy("conflation_key").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("bag") == "tags", F.struct("k", "v")))).alias("tags"),
        F.map_from_entries(F.collect_list(F.when(F.col("bag") == "natives", F.struct("k", "v")))).alias("natives"))
    merged = envelope.join(bags, "conflation_key", "left").select(
        *[F.col(f"e.{c}").alias(c) for c in ["layer", "id", "updated_at", "source", "geometry"]],
        F.coalesce("tags", F.create_map().cast("map<string,variant>")).alias("tags"),
        F.coalesce("natives", F.create_map().cast("map<string,variant>")).alias("natives"),
        F.col("e.refs").alias("refs"), "conflation_key", "members")
    if not keep_keyless:
        return merged
    keyless = f.where(F.col("conflation_key").isNull()).select(
        *FEATURE_COLUMNS, "conflation_key", F.lit(1).cast("bigint").alias("members"))
    return merged.unionByName(keyless)
