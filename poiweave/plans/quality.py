"""Checks of published features against the merged catalog, and the publishing pass every job ends with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.operators import catalog as C
from poiweave.operators.attributes import drop_expired, trim_attributes
from poiweave.operators.quality import dangling_refs, geometry_status
from poiweave.operators.validate import check_attributes, drop_invalid_values
from poiweave.plans import osm
from poiweave.session import run_dir, work_dir, written
from poiweave.sources.layers import published_data, write_catalog, write_layers
from poiweave.sources.tables import read_table


def _osm_features(spark: SparkSession, root: str) -> DataFrame:
    """The OSM job's features, checkpointed so later stages plan against a plain scan."""
    work_dir(spark)
    feats, _ = osm.osm_poi_features(spark, root)
    return feats.checkpoint(eager=True)


def attribute_findings(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Findings of both bags."""
    return check_attributes(features, rules).unionByName(check_attributes(features, rules, "natives"))


def check_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the OSM job's features against the rules declared in the catalog sidecars."""
    rules = C.schema_rules(read_table(spark, root, "layer_sidecars"))
    return attribute_findings(_osm_features(spark, root), rules)


def finalize(features: DataFrame, sidecars: DataFrame, out: str, as_of: str, strict: bool = True) -> DataFrame:
    """The publishing pass: expiry, trimming, geometry and attribute checks, ref integrity, catalog, write.

    Features whose end date is before ``as_of`` are dropped; missing,
    null-island and malformed geometries are rejected.  Values outside their
    enum are removed and the feature stays; in ``strict`` mode a feature with
    another attribute error is rejected too (warnings never reject).  Writes the
    layers, the merged catalog, the findings and the dangling refs; returns
    counts per layer and status.
    """
    spark = features.sparkSession
    end = F.try_variant_get(F.col("tags")["end_date"], "$", "string")
    live = drop_expired(features.withColumn("_end", end), as_of, "_end").drop("_end")
    trimmed = trim_attributes(live)
    status = geometry_status(F.col("geometry"))
    # Checks, repairs, rejects and layers all read these rows: they are worked out once.
    geo = written(trimmed.withColumn("_geo", status), "trimmed")
    rules = written(C.schema_rules(sidecars), "rules")
    findings = attribute_findings(geo.where(F.col("_geo") == "ok").drop("_geo"), rules)
    findings.write.mode("overwrite").parquet(f"{out}/findings")
    findings = spark.read.parquet(f"{out}/findings")
    repaired = (F.col("problem") == "not_in_enum") & F.regexp(F.col("path"), F.lit(r"^[^.]+([.]\[\])?$"))
    errors = findings.where((F.col("severity") == "error") & ~F.coalesce(repaired, F.lit(False))) \
        .select("layer", "id").distinct()
    refused_geo = geo.where(F.col("_geo") != "ok").select(
        "layer", "id", F.concat(F.col("_geo"), F.lit("_geometry")).alias("reason"))
    kept = drop_invalid_values(geo.where(F.col("_geo") == "ok").drop("_geo"), findings)
    kept = drop_invalid_values(kept, findings, "natives")
    if strict:
        refused_attr = kept.join(errors, ["layer", "id"], "left_semi").select("layer", "id",
                                                                             F.lit("invalid_attributes").alias("reason"))
        kept = kept.join(errors, ["layer", "id"], "left_anti")
        refused = refused_geo.unionByName(refused_attr)
    else:
        refused = refused_geo
    merged = C.merge_catalogs(sidecars)
    declared = kept.select("layer").distinct().join(merged, "layer", "left").select(
        "layer", F.coalesce("name", F.create_map(F.lit("fr-FR"), F.col("layer"))).alias("name"),
        "attribution", F.coalesce("internal", F.lit(False)).alias("internal"))
    manifest = write_layers(kept, declared, out)
    refused.write.mode("overwrite").parquet(f"{out}/rejects")
    write_catalog(declared, f"{out}/catalog", rules=C.merge_rules(rules))
    published = published_data(spark, out)
    dangling_refs(published.select("id"), published.where(F.col("refs").isNotNull()).select("id", "refs")) \
        .write.mode("overwrite").parquet(f"{out}/dangling_refs")
    back = spark.read.parquet(f"{out}/rejects").groupBy("layer", F.col("reason").alias("status")).agg(
        F.count(F.lit(1)).alias("rows"))
    return manifest.select("layer", F.lit("published").alias("status"), F.col("n_features").alias("rows")) \
        .unionByName(back)


def finalize_features(spark: SparkSession, root: str, out_dir: str | None = None, as_of: str = "2025-06-01",
                      strict: bool = True) -> DataFrame:
    """The publishing pass over the OSM job's features and the portal's treks, checked against the sidecars."""
    from poiweave.plans import feeds
    from poiweave.functions import geometry as G
    from poiweave.model import bag, to_features, vtexts

    out = f"{out_dir or run_dir(spark, 'published')}/final"
    t = feeds.treks(feeds._records_of(spark, root, F.col("feed") == feeds.TREK_FEED))
    t = feeds.attach_tracks(t.withColumn("geometry", G.point(F.col("lon"), F.col("lat"))),
                            feeds.landed_tracks(spark, root))
    treks = to_features(t, layer=F.concat(F.lit("treks/"), F.col("layer")), id=F.col("id"),
                        updated_at=F.col("updated_at"), geometry=F.col("geometry"), source=F.lit(feeds.TREK_FEED),
                        tags=bag({"name": vtexts(F.create_map(F.lit("fr-FR"), F.col("name")))}))
    feats = _osm_features(spark, root).unionByName(treks)
    return finalize(feats, read_table(spark, root, "layer_sidecars"), out, as_of, strict)
