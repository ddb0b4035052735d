"""GeoJSON in and out.

A FeatureCollection is one JSON value, so each file is parsed whole by one
task (many files spread over many tasks); line-delimited GeoJSON (one
Feature per line) splits freely and is the format to prefer for large
layers.  Properties ``id``, ``updated_at`` and ``source`` fill the feature
envelope and every property is kept in ``natives``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.model import to_features

EPOCH = "1970-01-01"


def _features_of(docs: DataFrame, layer: str) -> DataFrame:
    """``docs`` has one ``feature`` VARIANT per row (and ``path``, ``pos``)."""
    f = F.col("feature")
    props = F.try_variant_get(f, "$.properties", "map<string,variant>")
    pid = F.coalesce(F.try_variant_get(f, "$.properties.id", "string"), F.try_variant_get(f, "$.id", "string"))
    staged = docs.select("path", "pos", f.alias("feature"), props.alias("props"), pid.alias("_id"))
    return to_features(
        staged, layer=F.lit(layer), id=F.col("_id"),
        updated_at=F.coalesce(F.try_variant_get(F.col("feature"), "$.properties.updated_at", "string"), F.lit(EPOCH)),
        geometry=G.from_geojson(F.try_variant_get(F.col("feature"), "$.geometry", "variant")),
        natives=F.map_filter(F.coalesce(F.col("props"), F.create_map().cast("map<string,variant>")),
                             lambda k, v: v.isNotNull() & ~F.is_variant_null(v)),
        source=F.try_variant_get(F.col("feature"), "$.properties.source", "string"),
    )


def read_feature_collections(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Features of every GeoJSON FeatureCollection file under ``path``."""
    files = spark.read.option("wholetext", True).text(path).select(
        F.input_file_name().alias("path"), F.try_parse_json("value").alias("doc"))
    docs = files.select("path", F.posexplode(F.try_variant_get("doc", "$.features", "array<variant>"))
                        .alias("pos", "feature"))
    return _features_of(docs, layer)


def read_feature_lines(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Features of line-delimited GeoJSON files (one Feature per line)."""
    lines = spark.read.text(path).select(F.input_file_name().alias("path"), F.lit(0).alias("pos"),
                                         F.try_parse_json("value").alias("feature"))
    return _features_of(lines.where(F.col("feature").isNotNull()), layer)


def feature_json(features: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per feature (``value``), with id, date, source, tags and natives as properties."""
    props = F.to_json(F.map_concat(
        F.create_map(F.lit("id"), F.col("id").cast("variant"), F.lit("updated_at"), F.col("updated_at").cast("variant"),
                     F.lit("source"), F.col("source").cast("variant")),
        F.map_filter(F.coalesce("natives", F.create_map().cast("map<string,variant>")),
                     lambda k, v: ~k.isin("id", "updated_at", "source")),
    ))
    text = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(G.geojson(F.col("geometry")), F.lit("null")),
                    F.lit(',"properties":'), props, F.lit("}"))
    return features.select("layer", text.alias("value"))
