"""Enrichment joins: travel zones per threshold and spreadsheet-like records.

Travel zones come precomputed as a table ``(id, threshold, geometry)``
(``threshold`` in seconds), so expanding features is an equi-join on the
feature id: one output feature per zone, no routing inside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiweave.model import FEATURE_COLUMNS, bag, vtexts

# The two colours zones alternate between, by threshold rank.
ZONE_COLOURS = ["#3f88c5", "#e94f37"]


def expand_isochrones(features: DataFrame, zones: DataFrame, labelled: bool = True) -> DataFrame:
    """One feature per zone of each feature: the zone as geometry, the threshold as a native.

    Features without geometry are dropped.  ``labelled`` suffixes the id
    with ``,<threshold>``, names and describes the zone in whole minutes
    (French and English), alternates two colours by threshold rank and
    replaces the natives; otherwise the id and natives are kept and the
    threshold is added to them.
    """
    z = zones.select("id", F.col("threshold").cast("bigint").alias("threshold"),
                     F.col("geometry").alias("zone"),
                     (F.dense_rank().over(Window.partitionBy("id").orderBy("threshold")) - 1).alias("rank"))
    j = features.where(F.col("geometry").isNotNull()).join(z, "id")
    minutes = F.floor(F.col("threshold") / 60).cast("string")
    threshold_native = F.create_map(F.lit("isochrones_thresolds"), F.col("threshold").cast("variant"))
    if labelled:
        colours = F.array(*[F.lit(c) for c in ZONE_COLOURS])
        labels = bag({
            "name": vtexts(F.create_map(F.lit("fr-FR"), F.concat(minutes, F.lit(" minutes")),
                                        F.lit("en-US"), F.concat(minutes, F.lit(" minutes")))),
            "description": vtexts(F.create_map(
                F.lit("fr-FR"), F.concat(F.lit("Zone accessible en "), minutes, F.lit(" minutes")),
                F.lit("en-US"), F.concat(F.lit("Area reachable in "), minutes, F.lit(" minutes")))),
            "colour": F.get(colours, F.col("rank") % 2).cast("variant"),
        })
        out = j.withColumn("id", F.concat(F.col("id"), F.lit(","), F.col("threshold").cast("string"))) \
            .withColumn("tags", _replace_keys(F.col("tags"), labels)).withColumn("natives", threshold_native)
    else:
        out = j.withColumn("natives", F.map_concat(
            F.map_filter("natives", lambda k, v: k != "isochrones_thresolds"), threshold_native))
    return out.withColumn("geometry", F.col("zone")).select(*FEATURE_COLUMNS, "threshold")


def _replace_keys(old, new):
    """``new`` over ``old``: keys of ``new`` win, other keys of ``old`` stay."""
    return F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(new, k)), new)
