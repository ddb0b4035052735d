"""Conflation of published layers and the generic attribute operators applied to real features.

The OSM job and the syndication export describe some of the same places.
Without a shared identifier the conflation key is derived: the slug of the
French name and the postcode.  Rows lacking either stay keyless and pass
through unmerged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions.text import layer_slug
from poiweave.operators.attributes import derive_attributes, project_natives, route_layers
from poiweave.operators.conflate import conflate_features, ranked
from poiweave.plans import osm, syndication
from poiweave.plans.published import published_features, registry_key
from poiweave.session import run_dir, work_dir
from poiweave.sources.layers import published_manifest, read_layers, write_catalog, write_layers
from poiweave.sources.tables import read_table


def tag_text(tags: Column, key: str, path: str = "$") -> Column:
    return F.try_variant_get(tags[key], path, "string")


def name_postcode_key(tags: Column) -> Column:
    """``<slug of the French name>|<postcode>``, null when either is missing."""
    name = tag_text(tags, "name", "$['fr-FR']")
    postcode = tag_text(tags, "addr", "$.postcode")
    return F.when(name.isNotNull() & postcode.isNotNull(), F.concat_ws("|", layer_slug(name), postcode))


def _inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    osm_feats, _ = osm.osm_poi_features(spark, root)
    synd, _, _ = syndication.map_records(read_table(spark, root, "tour_records"))
    return [osm_feats, synd]


def conflate_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """OSM features and syndication features merged on name and postcode; OSM wins per attribute.

    Both inputs are checkpointed into the shared folder first: their bags
    are large expressions, and cutting the lineage keeps the optimizer from
    copying them into the key and filter of the merge.
    """
    work_dir(spark)
    inputs = [df.checkpoint(eager=True) for df in _inputs(spark, root)]
    merged = conflate_features(ranked(inputs), name_postcode_key(F.col("tags")))
    return merged.select("layer", "id", "conflation_key", "members", F.size("tags").alias("n_tags"),
                         F.to_json("tags").alias("tags_json"))


def conflate_published_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish both jobs, read their layers back, merge shared places and republish the merged layers.

    Returns the number of published features and of merged places per layer.
    """
    base = out_dir or run_dir(spark, "published")
    osm.osm_poi_layers(spark, root, out_dir=base)
    syndication.syndication_layers(spark, root, out_dir=base)
    first = read_layers(spark, f"{base}/osm")
    second = read_layers(spark, f"{base}/syndication")
    # Places of different layers stay apart, even with the same name and postcode.
    key = name_postcode_key(F.col("tags"))
    merged = conflate_features(ranked([first, second]), F.when(key.isNotNull(), F.concat_ws("|", "layer", key)))
    layers = merged.select("layer").distinct().select(
        "layer", F.create_map(F.lit("fr-FR"), F.col("layer")).alias("name"),
        F.lit(None).cast("string").alias("attribution"), F.lit(False).alias("internal"))
    out = f"{base}/conflated"
    write_layers(merged.drop("conflation_key", "members"), layers, out)
    write_catalog(layers, f"{out}/catalog")
    merged.where(F.col("members") > 1).groupBy("layer").agg(F.count(F.lit(1)).alias("merged")) \
        .write.mode("overwrite").parquet(f"{out}/merged_counts")
    counts = published_manifest(spark, out).select("layer", "n_features")
    merged_counts = spark.read.parquet(f"{out}/merged_counts")
    return counts.join(merged_counts, "layer", "left").select(
        "layer", "n_features", F.coalesce("merged", F.lit(0)).alias("merged"))


def derive_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """Published features with derived attributes: a copied reference, a computed flag, and natives taken from the tags."""
    d = derive_attributes(
        published_features(spark, root),
        tags={"ref:source": "ref", "has_phone": F.when(F.col("tags")["phone"].isNotNull(), F.lit("yes"))},
        natives={"layer_label": F.col("layer").cast("variant"), "registry": registry_key(F.col("tags")).cast("variant")},
        exclude={"tags": ["cuisine"]},
    )
    return d.select("layer", "id", F.to_json("tags").alias("tags_json"), F.to_json("natives").alias("natives_json"))


def route_layer_rows(spark: SparkSession, root: str) -> DataFrame:
    """OSM features re-layered by an expression over their properties: a layer per wheelchair value."""
    feats, _ = osm.osm_poi_features(spark, root)
    wheelchair = tag_text(F.col("tags"), "wheelchair")
    routed = route_layers(feats, F.concat(F.col("layer"), F.lit("/"), F.coalesce(wheelchair, F.lit("unknown"))))
    return routed.select("layer", "id")


def project_native_rows(spark: SparkSession, root: str) -> DataFrame:
    """Provider fields of the export picked into natives: by name, renamed, split and nested."""
    raw = read_table(spark, root, "tour_records")
    p = project_natives(raw.withColumn("_address", F.struct("AD1", "CP", "COMMUNE")), {
        "ObjectTypeName": "ObjectTypeName",
        "type_code": F.col("TYPE"),
        "emails": F.split(F.col("MAIL"), "#"),
        "postcode": F.col("_address.CP"),
    })
    return p.select(F.col("SyndicObjectID").alias("id"), F.to_json("natives").alias("natives_json"))
