"""Tourism-object feeds landed as API pages, mapped to features.

Both feeds go through the landing rule of :mod:`poiweave.sources.feed_pages`
(earliest fetch of a page, first occurrence of a record), then a mapper
reads the record variants with typed paths.  Rows that cannot be mapped
(an unknown period type, no coordinates) go to the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.functions.schedules import (
    CLOSURES_TYPE,
    CODED_PERIODS_TYPE,
    PERIODS_TYPE,
    hours_from_codes,
    hours_from_periods,
)
from poiweave.model import bag, rejects, to_features, vlist, vnum, vtext, vtexts
from poiweave.plans.feeds import _records_of, contacts, flatten_hierarchy_rows, localized, pivot_awards, vget
from poiweave.session import run_dir, written
from poiweave.sources.layers import write_catalog, write_layers

EVENT_TYPE = "FETE_ET_MANIFESTATION"
CLOSED_STATE = "FERME_TEMPORAIREMENT"
ESTABLISHMENT_CONTACT = "04.03.13"
EVENT_CLASS = "02.01.03"


def _admitted(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return df.withColumn("reason", reason)


# ---------------------------------------------------------------- typed periods

def _apidae(spark: SparkSession, root: str) -> DataFrame:
    recs = _records_of(spark, root, F.col("feed").startswith("apidae/"))
    r = F.col("record")
    return recs.withColumn("_hours", hours_from_periods(
        vget(r, "$.ouverture.periodesOuvertures", PERIODS_TYPE),
        vget(r, "$.ouverture.fermeturesExceptionnelles", CLOSURES_TYPE)))


def hours_from_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """Opening schedule of each tourism object from its typed periods; ``known`` is false for unknown period types."""
    a = _apidae(spark, root)
    return a.select("feed", vget("record", "$.id").alias("id"), "_hours.start_date", "_hours.end_date",
                    "_hours.opening_hours", "_hours.known")


def apidae_feature_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(features, rejects) of the tourism-object selections; temporarily closed objects are dropped.

    One layer per selection.  Only events carry start and end dates.
    """
    a = _apidae(spark, root)
    r = F.col("record")
    a = a.where(F.coalesce(vget(r, "$.state"), F.lit("")) != CLOSED_STATE)
    a = a.withColumn("_lon", vget(r, "$.localisation.geolocalisation.geoJson.coordinates[0]", "double")) \
        .withColumn("_lat", vget(r, "$.localisation.geolocalisation.geoJson.coordinates[1]", "double")) \
        .withColumn("_contacts", contacts(r))
    a = _admitted(a, [
        ("missing_geometry", F.col("_lon").isNull() | F.col("_lat").isNull()),
        ("null_island_geometry", (F.col("_lon") == 0) & (F.col("_lat") == 0)),
        ("mapping_error", ~F.col("_hours.known")),
    ])
    layer = F.concat(F.lit("apidae-"), F.regexp_extract(F.col("feed"), "^apidae/(.*)$", 1))
    is_event = vget(r, "$.type") == EVENT_TYPE
    addr = "$.localisation.adresse"
    street = F.concat_ws(", ", *[vget(r, f"{addr}.adresse{i}") for i in (1, 2, 3)])
    level = F.regexp_extract(F.coalesce(vget(r, "$.informationsHebergementLocatif.classement.libelleFr"),
                                        F.lit("")), r"^([0-9]+)\s", 1)
    ok = a.where(F.col("reason").isNull())
    c = F.col
    tags = bag({
        "name": vtexts(localized(vget(r, "$.nom", "variant"))),
        "description": vtexts(localized(vget(r, "$.presentation.descriptifCourt", "variant"), br=True)),
        "phone": vlist(F.coalesce(c("_contacts.phone"), F.array().cast("array<string>"))),
        "email": vlist(F.coalesce(c("_contacts.email"), F.array().cast("array<string>"))),
        "website": vlist(F.coalesce(c("_contacts.website"), F.array().cast("array<string>"))),
        "facebook": vtext(c("_contacts.facebook")),
        "addr": vtexts(F.create_map(F.lit("street"), F.nullif(street, F.lit("")),
                                    F.lit("postcode"), vget(r, f"{addr}.codePostal"),
                                    F.lit("city"), vget(r, f"{addr}.commune.nom"))),
        "opening_hours": vtext(c("_hours.opening_hours")),
        "start_date": vtext(F.when(is_event, c("_hours.start_date"))),
        "end_date": vtext(F.when(is_event, c("_hours.end_date"))),
        "capacity:persons": vnum(F.nullif(
            vget(r, "$.informationsHebergementLocatif.capacite.capaciteHebergement", "bigint"), F.lit(0))),
        "capacity:rooms": vnum(F.nullif(
            vget(r, "$.informationsHebergementLocatif.capacite.nombreChambres", "bigint"), F.lit(0))),
        "stars": vtext(F.nullif(level, F.lit(""))),
    })
    # An event without dates carries no tags.
    tags = F.when(is_event & c("_hours.start_date").isNull(), F.create_map().cast("map<string,variant>")) \
        .otherwise(tags)
    feats = to_features(ok, layer=layer, id=vget(r, "$.id"), updated_at=vget(r, "$.gestion.dateModification"),
                        geometry=G.point(c("_lon"), c("_lat")), tags=tags, source=c("feed"))
    refused = rejects(a.where(c("reason").isNotNull()), layer=layer, id=vget(r, "$.id"), stage="map",
                      reason=c("reason"))
    return feats, refused


def apidae_features(spark: SparkSession, root: str) -> DataFrame:
    """Tourism objects of the selections as features (bags as JSON text)."""
    feats, _ = apidae_feature_parts(spark, root)
    return feats.select("layer", "id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                        F.to_json("tags").alias("tags_json"))


# ---------------------------------------------------------------- coded periods

def _playlists(spark: SparkSession, root: str) -> DataFrame:
    recs = _records_of(spark, root, F.col("feed").startswith("tourism-system/playlist-"))
    return recs.withColumn("_hours", hours_from_codes(vget("record", "$.data.periods", CODED_PERIODS_TYPE)))


def hours_from_code_rows(spark: SparkSession, root: str) -> DataFrame:
    """Opening schedule of each playlist record from its coded periods; ``known`` is false for unknown types."""
    p = _playlists(spark, root)
    return p.select(vget("record", "$.data.dublinCore.externalReference").alias("id"), "_hours.start_date",
                    "_hours.end_date", "_hours.opening_hours", "_hours.known")


def tourism_system_feature_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(features, rejects) of the playlist records: establishment contact, coded hours, awards, event dates."""
    p = _playlists(spark, root)
    r = F.col("record")
    establishment = F.filter(vget(r, "$.data.contacts", "array<struct<type: string, address: struct<zip: string, "
                                  "city: string>, geolocations: array<struct<latitude: double, longitude: double>>>>"),
                             lambda c: c["type"] == ESTABLISHMENT_CONTACT)
    p = p.withColumn("_contact", F.get(establishment, 0)).withColumn(
        "_id", vget(r, "$.data.dublinCore.externalReference")).withColumn(
        "_class", vget(r, "$.data.dublinCore.classifications[0].code"))
    p = p.withColumn("_lon", F.get(F.col("_contact.geolocations"), 0)["longitude"]).withColumn(
        "_lat", F.get(F.col("_contact.geolocations"), 0)["latitude"])
    p = _admitted(p, [
        ("missing_geometry", F.col("_lon").isNull() | F.col("_lat").isNull()),
        ("mapping_error", ~F.col("_hours.known")),
    ])
    ok = p.where(F.col("reason").isNull())
    awards = pivot_awards(ok, flatten_hierarchy_rows(spark, root)).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_awards"))
    ok = ok.join(awards, ok["_id"] == awards["id"], "left").drop(awards["id"])
    layer = F.regexp_extract(F.col("feed"), "^tourism-system/(.*)$", 1)
    is_event = F.col("_class") == EVENT_CLASS
    c = F.col
    base = bag({
        "name": vtexts(F.create_map(F.lit("fr-FR"), vget(r, "$.data.dublinCore.title"))),
        "addr": vtexts(F.create_map(F.lit("postcode"), c("_contact.address.zip"),
                                    F.lit("city"), c("_contact.address.city"))),
        "opening_hours": vtext(c("_hours.opening_hours")),
        "start_date": vtext(F.when(is_event, c("_hours.start_date"))),
        "end_date": vtext(F.when(is_event, c("_hours.end_date"))),
    })
    award_bag = F.transform_values(F.coalesce(c("_awards"), F.create_map().cast("map<string,string>")),
                                   lambda k, v: F.when(k == "stars", v.cast("variant"))
                                   .otherwise(v.cast("bigint").cast("variant")))
    tags = F.map_concat(base, F.map_filter(award_bag, lambda k, v: ~F.map_contains_key(base, k)))
    feats = to_features(ok, layer=layer, id=c("_id"), updated_at=vget(r, "$.data.dublinCore.modified"),
                        geometry=G.point(c("_lon"), c("_lat")), tags=tags, source=c("feed"))
    refused = rejects(p.where(c("reason").isNotNull()), layer=layer, id=c("_id"), stage="map", reason=c("reason"))
    return feats, refused


def tourism_system_features(spark: SparkSession, root: str) -> DataFrame:
    """Playlist records as features (bags as JSON text)."""
    feats, _ = tourism_system_feature_parts(spark, root)
    return feats.select("layer", "id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                        F.to_json("tags").alias("tags_json"))


def tourism_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish both tourism-object feeds with their rejects; returns counts per layer and status."""
    out = f"{out_dir or run_dir(spark, 'published')}/tourism"
    a, ar = apidae_feature_parts(spark, root)
    t, tr = tourism_system_feature_parts(spark, root)
    # The layer names, the layers and the catalog all read the mapped features: the feeds are parsed once for them.
    feats = written(a.unionByName(t), "tourism")
    layers = feats.select("layer").distinct().select(
        "layer", F.create_map(F.lit("fr-FR"), F.col("layer")).alias("name"),
        F.lit(None).cast("string").alias("attribution"), F.lit(False).alias("internal"))
    manifest = write_layers(feats, layers, out)
    ar.unionByName(tr).write.mode("overwrite").parquet(f"{out}/rejects")
    write_catalog(layers, f"{out}/catalog")
    refused = spark.read.parquet(f"{out}/rejects").groupBy("layer", F.col("reason").alias("status")).agg(
        F.count(F.lit(1)).alias("rows"))
    return manifest.select("layer", F.lit("published").alias("status"), F.col("n_features").alias("rows")) \
        .unionByName(refused)
