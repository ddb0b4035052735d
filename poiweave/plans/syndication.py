"""Flat tourism syndication export (``tour_records``) to features, steps and rejects.

Step functions expose each mapping rule on its own; ``syndication_layers``
is the whole job: admission, field mapping, step layer, publication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from poiweave.functions import fields as FD
from poiweave.functions import geometry as G
from poiweave.functions.schedules import hours_from_date_lists, hours_from_packed
from poiweave.functions.text import is_blank, lenient_double, nonblank, strip_ws
from poiweave.model import bag, rejects, to_features, vlist, vnum, vtext, vtexts
from poiweave.operators.admit import admit, first_failure, quality_counts
from poiweave.operators.attributes import drop_expired
from poiweave.operators.osm_tags import valid_https
from poiweave.session import run_dir
from poiweave.sources.delimited import point_columns
from poiweave.sources.layers import write_catalog, write_layers
from poiweave.sources.tables import read_table

EVENT_TYPE = "Fêtes et manifestations"
EXCLUDED_TYPE = "Loisirs"
AS_OF = "2025-06-01"
STEP_LAYER = "itineraries"

# Rating labels of the export and the stars they stand for (null: not rated).
STARS = {
    "1 étoile": "1", "2 étoiles": "2", "3 étoiles": "3", "4 étoiles": "4", "5 étoiles": "5",
    "4 étoiles luxe": "4S", "Non classé": None,
}

# Cuisine labels of the export and the tags they stand for.
CUISINES = {
    "Cuisine traditionnelle": [("cuisine", "regional")],
    "Cuisine du terroir": [("cuisine", "regional")],
    "Pizzeria": [("cuisine", "pizza")],
    "Crêperie": [("cuisine", "crepe")],
    "Fruits de mer": [("cuisine", "seafood")],
    "Grill": [("cuisine", "grill")],
    "Cuisine asiatique": [("cuisine", "asian")],
    "Burger": [("cuisine", "burger")],
    "Gastronomique": [("cuisine", "fine_dining")],
    "Végétarien": [("diet:vegetarian", "yes")],
}

# Output layer of each object type code.
TYPE_LAYERS = {
    "HOT": "hosting-hotel", "HPA": "hosting-camp_site", "RES": "amenity-restaurant", "ASC": "leisure-sport",
    "FMA": "events", "ITI": STEP_LAYER, "LOI": "leisure", "PCU": "culture-heritage",
}


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tour_records")


def csv_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    p = point_columns(_records(spark, root), ["SyndicObjectID"], "LON", "LAT", "Updated")
    return p.select(
        F.col("_id").alias("id"), F.col("_updated_at").alias("updated_at"),
        F.col("_lon").alias("lon"), F.col("_lat").alias("lat"),
        F.col("_has_geometry").alias("has_geometry"), F.coalesce(F.col("_null_island"), F.lit(False)).alias("null_island"),
    )


def coordinates(df: DataFrame) -> DataFrame:
    """``_lon``/``_lat`` from LON/LAT, else from the map coordinates, read leniently."""
    def missing(a, b):
        return is_blank(F.col(a)) | is_blank(F.col(b))

    first = ~missing("LON", "LAT")
    second = ~missing("GmapLongitude", "GmapLatitude")
    lon = F.when(first, lenient_double(F.col("LON"))).when(second, lenient_double(F.col("GmapLongitude")))
    lat = F.when(first, lenient_double(F.col("LAT"))).when(second, lenient_double(F.col("GmapLatitude")))
    return df.withColumn("_lon", lon).withColumn("_lat", lat)


def admission_checks() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("exclusion_filter", c("ObjectTypeName") == EXCLUDED_TYPE),
        ("filtered_out", is_blank(c("PHOTO"))),
        ("missing_id", is_blank(c("SyndicObjectID"))),
        ("missing_updated_at", is_blank(c("Updated"))),
        ("missing_geometry", c("_lon").isNull() | c("_lat").isNull()),
        ("null_island_geometry", (c("_lon") == 0) & (c("_lat") == 0)),
        ("missing_tags_natives", is_blank(c("NOMOFFRE"))),
    ]


def _write_rejects(spark: SparkSession, refused: DataFrame, stage: str, reason: Column, out_dir: str | None) -> None:
    rows = rejects(refused, layer=F.lit(None), id=F.col("id"), stage=stage, reason=reason)
    rows.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, stage)}/rejects")


def admitted_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every record with its coordinates and first reason for refusal; refused ones are written to ``rejects``."""
    judged = _judged(spark, root)
    _write_rejects(spark, judged.where("reason IS NOT NULL"), "admit", F.col("reason"), out_dir)
    return judged


def _judged(spark: SparkSession, root: str) -> DataFrame:
    df = coordinates(_records(spark, root))
    return df.select(
        F.col("SyndicObjectID").alias("id"), F.col("Updated").alias("updated_at"),
        F.col("_lon").alias("lon"), F.col("_lat").alias("lat"),
        first_failure(admission_checks()).alias("reason"),
    )


def quality_count_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality_counts(_judged(spark, root), "admit")


def _events(df: DataFrame) -> DataFrame:
    return df.withColumn("_sched", F.when(F.col("ObjectTypeName") == EVENT_TYPE,
                                          hours_from_date_lists(F.col("DATESDEBUT"), F.col("DATESFIN"))))


def date_list_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root).where(F.col("ObjectTypeName") == EVENT_TYPE)
    s = hours_from_date_lists(F.col("DATESDEBUT"), F.col("DATESFIN"))
    return df.select(F.col("SyndicObjectID").alias("id"), s["start_date"].alias("start_date"),
                     s["end_date"].alias("end_date"), s["opening_hours"].alias("opening_hours"))


def drop_expired_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _events(_records(spark, root)).withColumn("end_date", F.col("_sched.end_date"))
    return drop_expired(df, AS_OF).select(F.col("SyndicObjectID").alias("id"), F.col("Updated").alias("updated_at"), "end_date")


def recode_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rating labels as stars; records with an unknown label are written to ``rejects``."""
    df = _records(spark, root).where(F.col("CLAS").isNotNull())
    value, known = FD.recode(F.col("CLAS"), STARS)
    coded = df.select(F.col("SyndicObjectID").alias("id"), F.col("CLAS").alias("code"),
                      F.when(known, value).alias("stars"), (~known).alias("rejected"))
    _write_rejects(spark, coded.where("rejected"), "recode", F.lit("mapping_error"), out_dir)
    return coded


def steps_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Itinerary steps with coordinates, published as a layer of their own and named in their itinerary's refs."""
    features, steps, _ = map_records(_records(spark, root))
    layers = spark.createDataFrame([(STEP_LAYER, False), (f"{STEP_LAYER}-steps", False)], "layer STRING, internal BOOLEAN")
    write_layers(features.where(F.col("layer") == STEP_LAYER).unionByName(steps), layers,
                 f"{out_dir or run_dir(spark, 'published')}/steps")
    s = FD.explode_steps(_records(spark, root), "SyndicObjectID", "ETAPE", "Updated", STEP_LAYER)
    return s.select("id", "parent", "name", "lon", "lat", "updated_at")


def route_metric_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Difficulty, minutes and length per travel mode; records with an unknown practice are written to ``rejects``."""
    routes, refused = FD.route_metrics(_records(spark, root), "SyndicObjectID", "ITITEMPSDIF", "DISTANCE")
    _write_rejects(spark, refused.withColumn("id", F.col("SyndicObjectID")), "routes", F.lit("mapping_error"), out_dir)
    return routes.select("id", "mode", "difficulty", "duration_minutes", "length")


def capacity_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root).where(F.col("CAPA").isNotNull())
    return df.select(F.col("SyndicObjectID").alias("id"), FD.strict_capacity(F.col("CAPA")).alias("capacity"))


def unpack_rows(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select(
        F.col("SyndicObjectID").alias("id"),
        FD.unpack_fields(F.col("TEL")).alias("phone"),
        FD.unpack_fields(F.col("PHOTO"), part=0).alias("photos"),
        FD.unpack_fields(F.col("CUISINE")).alias("cuisine_labels"),
    )


def category_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root).where(F.col("CUISINE").isNotNull())
    df = df.withColumn("_cat", FD.fold_category_tags(FD.unpack_fields(F.col("CUISINE")), CUISINES))
    veg = F.col("_cat")["diet:vegetarian"]
    return df.select(
        F.col("SyndicObjectID").alias("id"),
        F.col("_cat")["cuisine"].alias("cuisine"),
        F.get(veg, F.size(veg) - 1).alias("diet_vegetarian"),
    )


def packed_hours_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root).where(F.col("OUVERTURE").isNotNull())
    s = hours_from_packed(F.col("OUVERTURE"))
    return df.select(F.col("SyndicObjectID").alias("id"), s["start_date"].alias("start_date"),
                     s["end_date"].alias("end_date"), s["opening_hours"].alias("opening_hours"))


def html_breaks(c: Column) -> Column:
    return F.regexp_replace(c, "\r?\n", "<br />\n")


def latest_records(records: DataFrame) -> DataFrame:
    """One row per record id: the latest ``Updated`` as an instant, then the greatest text.

    A record is judged by its latest version alone.  If that one is refused, an older one doesn't take its place.
    """
    at = F.coalesce(F.try_to_timestamp(F.col("Updated")), F.to_timestamp(F.lit("1970-01-01")))
    best = records.groupBy("SyndicObjectID").agg(F.max_by(F.struct(*records.columns), F.struct(at, F.col("Updated"))).alias("b"))
    return best.select("b.*")


def map_records(records: DataFrame, photo_base_url: str = "https://media.example.org/",
                variant: str = "sirtaqui") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features, steps, rejects) of a flat syndication export.

    ``variant`` ``sirtaqui`` requires a photo, falls back to the map
    coordinates and renders packed hours; ``cdt50`` lets the object type
    decide between route, event dates and cuisines, and keeps rows without
    photo.  Republished records keep their latest version.
    """
    c = F.col
    df = coordinates(latest_records(records))
    checks = admission_checks()
    if variant == "cdt50":
        checks = [x for x in checks if x[0] != "filtered_out"]
    stars, stars_known = FD.recode(c("CLAS"), STARS)
    df = df.withColumn("_stars", stars).withColumn("_stars_known", stars_known | c("CLAS").isNull())
    entries = FD.route_entries(c("ITITEMPSDIF"), c("DISTANCE"))
    route = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["mode"], F.to_variant_object(F.map_filter(
        F.create_map(F.lit("difficulty"), e["difficulty"].cast("variant"),
                     F.lit("duration"), e["duration_minutes"].cast("variant"),
                     F.lit("length"), e["length"].cast("variant")),
        lambda k, v: v.isNotNull())))))
    df = df.withColumn("_route", F.when(c("ITITEMPSDIF").isNotNull() & ~FD.has_unknown_practice(c("ITITEMPSDIF")), route))
    df = df.withColumn("_bad_route", FD.has_unknown_practice(c("ITITEMPSDIF")))
    checks = checks[:6] + [("mapping_error", ~c("_stars_known") | c("_bad_route"))] + checks[6:]
    admitted, refused = admit(df, checks)
    is_event = c("ObjectTypeName") == EVENT_TYPE
    # Values read several times are computed once, in their own projection.
    admitted = admitted.withColumn("_packed", hours_from_packed(c("OUVERTURE"))) \
        .withColumn("_dated", hours_from_date_lists(c("DATESDEBUT"), c("DATESFIN"))) \
        .withColumn("_cats", FD.fold_category_tags(FD.unpack_fields(c("CUISINE")), CUISINES))
    packed, dated, cats = c("_packed"), c("_dated"), c("_cats")
    photos = F.transform(FD.unpack_fields(c("PHOTO"), part=0), lambda p: F.concat(F.lit(photo_base_url), p))
    urls = F.filter(FD.unpack_fields(c("URL")), valid_https)
    steps = FD.explode_steps(df, "SyndicObjectID", "ETAPE", "Updated", STEP_LAYER)
    step_refs = steps.groupBy("parent", "updated_at").agg(F.array_sort(F.collect_set(F.struct("n", "id"))).alias("s")) \
        .select("parent", F.col("updated_at").alias("_u"), F.transform("s", lambda x: x["id"]).alias("_step_ids"))
    a = admitted.join(step_refs, (admitted["SyndicObjectID"] == step_refs["parent"]) & (admitted["Updated"] == step_refs["_u"]), "left")
    show_route = c("TYPE") == "ITI" if variant == "cdt50" else F.lit(True)
    show_dates = is_event
    show_cuisine = c("TYPE") == "RES" if variant == "cdt50" else F.lit(True)
    tags = bag({
        "name": vtexts(F.create_map(F.lit("fr-FR"), strip_ws(c("NOMOFFRE")))),
        "description": vtexts(F.create_map(F.lit("fr-FR"), html_breaks(c("DESCRIPTIF")))),
        "addr": vtexts(F.create_map(
            F.lit("street"), nonblank(F.concat_ws(", ", nonblank(c("AD1")), nonblank(c("AD1SUITE")), nonblank(c("AD3")))),
            F.lit("postcode"), c("CP"), F.lit("city"), c("COMMUNE"))),
        "ref": vtexts(F.create_map(F.lit("FR:CRTA"), c("SyndicObjectID"))),
        "phone": vlist(FD.unpack_fields(c("TEL"))),
        "email": vlist(FD.unpack_fields(c("MAIL"))),
        "website": vlist(urls),
        "facebook": vtext(F.when(valid_https(c("FACEBOOK")), c("FACEBOOK"))),
        "image": vlist(photos),
        "opening_hours": vtext(F.when(~is_event, packed["opening_hours"]).otherwise(dated["opening_hours"])),
        "start_date": vtext(F.when(show_dates, dated["start_date"])),
        "end_date": vtext(F.when(show_dates, dated["end_date"])),
        "cuisine": F.when(show_cuisine, vlist(F.coalesce(cats["cuisine"], F.array().cast("array<string>")))),
        "diet:vegetarian": F.when(show_cuisine, vtext(F.get(cats["diet:vegetarian"], F.size(cats["diet:vegetarian"]) - 1))),
        "stars": vtext(c("_stars")),
        "capacity": vnum(FD.strict_capacity(c("CAPA"))),
        "route": F.when(show_route & F.col("_route").isNotNull(), F.to_variant_object(F.map_concat(
            F.col("_route"), F.when(~is_blank(c("DOCGPX")), F.create_map(F.lit("gpx_trace"), c("DOCGPX").cast("variant")))
            .otherwise(F.create_map().cast("map<string,variant>"))))),
    })
    layers_map = FD.literal_map(TYPE_LAYERS)
    layer = F.coalesce(layers_map[c("TYPE")], F.lit("syndication"))
    feats = to_features(a, layer=layer, id=c("SyndicObjectID"), updated_at=c("Updated"),
                        geometry=G.point(c("_lon"), c("_lat")), tags=tags, refs=c("_step_ids"),
                        source=F.lit("tour_records"))
    step_feats = to_features(
        steps, layer=F.lit(f"{STEP_LAYER}-steps"), id=c("id"), updated_at=c("updated_at"),
        geometry=G.point(c("lon"), c("lat")),
        tags=bag({"name": vtexts(F.create_map(F.lit("fr-FR"), c("name"))),
                  "description": vtexts(F.create_map(F.lit("fr-FR"), c("description"))),
                  "waypoint:type": F.lit("waypoint").cast("variant")}),
    )
    refused_rows = rejects(refused, layer=layer, id=c("SyndicObjectID"), stage="admit", reason=c("reason"))
    return feats, step_feats, refused_rows


def syndication_layers(spark: SparkSession, root: str, out_dir: str | None = None,
                       job: str = "syndication") -> DataFrame:
    """Publish the export as one layer per object type plus the step layer; returns counts per layer and reason.

    Writes ``data`` (per layer), ``rejects`` (stage admit) and ``catalog``.
    """
    out = f"{out_dir or run_dir(spark, 'published')}/{job}"
    feats, steps, refused = map_records(_records(spark, root))
    # Features feed both the layers and their counts; keep them so the mapping runs once.
    allf = feats.unionByName(steps).persist(StorageLevel.MEMORY_AND_DISK)
    names = sorted(set(TYPE_LAYERS.values()) | {f"{STEP_LAYER}-steps", "syndication"})
    layers = spark.createDataFrame(
        [(n, {"fr-FR": n}, '<a href="https://www.example.org/syndication" target="_blank">© syndication</a>', False) for n in names],
        "layer STRING, name MAP<STRING,STRING>, attribution STRING, internal BOOLEAN")
    manifest = write_layers(allf, layers, out)
    refused.write.mode("overwrite").parquet(f"{out}/rejects")
    write_catalog(layers, f"{out}/catalog")
    allf.unpersist()
    published = manifest.select("layer", F.lit("published").alias("status"), F.col("n_features").alias("rows"))
    refused_back = spark.read.parquet(f"{out}/rejects").groupBy("layer", F.col("reason").alias("status")).agg(
        F.count(F.lit(1)).alias("rows"))
    return published.unionByName(refused_back)


def cdt50_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features of the export under the type-driven mapping, with their bags as JSON text."""
    feats, _, _ = map_records(_records(spark, root), variant="cdt50")
    return feats.select("layer", "id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                        F.to_json("tags").alias("tags_json"), "refs")


# Check SQL (DuckDB dialect) of the delimited-export mapping, used by the tests.
CSV_FEATURES_SQL = r"""
WITH t AS (
  SELECT SyndicObjectID, Updated,
         regexp_replace(LON, '^[ \t\n\x0B\f\r\x00]+|[ \t\n\x0B\f\r\x00]+$', '', 'g') AS x,
         regexp_replace(LAT, '^[ \t\n\x0B\f\r\x00]+|[ \t\n\x0B\f\r\x00]+$', '', 'g') AS y
  FROM tour_records
),
p AS (
  SELECT SyndicObjectID AS id, coalesce(Updated, '1970-01-01') AS updated_at,
         CASE WHEN coalesce(x, '') = '' OR coalesce(y, '') = '' THEN NULL
              WHEN regexp_extract(x, '^[+-]?[0-9]+(\.[0-9]+)?') = '' THEN 0.0
              ELSE CAST(regexp_extract(x, '^[+-]?[0-9]+(\.[0-9]+)?') AS DOUBLE) END AS lon,
         CASE WHEN coalesce(x, '') = '' OR coalesce(y, '') = '' THEN NULL
              WHEN regexp_extract(y, '^[+-]?[0-9]+(\.[0-9]+)?') = '' THEN 0.0
              ELSE CAST(regexp_extract(y, '^[+-]?[0-9]+(\.[0-9]+)?') AS DOUBLE) END AS lat
  FROM t
)
SELECT id, updated_at, lon, lat, lon IS NOT NULL AND lat IS NOT NULL AS has_geometry,
       coalesce(lon = 0 AND lat = 0, false) AS null_island
FROM p
"""


# Check SQL of the strict capacity reading.
LODGING_CAPACITIES_SQL = r"""
WITH t AS (SELECT SyndicObjectID AS id,
                  regexp_replace(CAPA, '^[ \t\n\x0B\f\r\x00]+|[ \t\n\x0B\f\r\x00]+$', '', 'g') AS s
           FROM tour_records WHERE CAPA IS NOT NULL)
SELECT id, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(ltrim(s, '+') AS BIGINT) END AS capacity
FROM t
"""

# Check SQL of the packed-field lists: blank parts dropped, later repeats dropped, order kept.
UNPACK_FIELDS_SQL = r"""
WITH t AS (
  SELECT SyndicObjectID AS id,
    list_filter(coalesce(string_split(TEL, '#'), []), lambda p: trim(p, E' \t\n\r\x0B\f') <> '') AS tel,
    list_filter(coalesce(string_split(PHOTO, '#'), []), lambda p: trim(p, E' \t\n\r\x0B\f') <> '') AS photo,
    list_filter(coalesce(string_split(CUISINE, '#'), []), lambda p: trim(p, E' \t\n\r\x0B\f') <> '') AS cuisine
  FROM tour_records
),
u AS (
  SELECT id,
    list_filter(tel, lambda x, i: list_position(tel, x) = i) AS phone,
    list_filter(photo, lambda x, i: list_position(photo, x) = i) AS photo,
    list_filter(cuisine, lambda x, i: list_position(cuisine, x) = i) AS cuisine_labels
  FROM t
),
p AS (
  SELECT id, phone, cuisine_labels,
    list_filter(list_transform(photo, lambda x: string_split(x, '|')[1]),
                lambda x: x IS NOT NULL AND trim(x, E' \t\n\r\x0B\f') <> '') AS parts
  FROM u
)
SELECT id, phone, list_filter(parts, lambda x, i: list_position(parts, x) = i) AS photos, cuisine_labels FROM p
"""

# Check SQL of the strict star recoding.
RECODE_CODES_SQL = r"""
WITH v(code, stars) AS (VALUES ('1 étoile', '1'), ('2 étoiles', '2'), ('3 étoiles', '3'), ('4 étoiles', '4'),
                               ('5 étoiles', '5'), ('4 étoiles luxe', '4S'), ('Non classé', NULL)),
t AS (SELECT SyndicObjectID AS id, CLAS,
             regexp_replace(CLAS, '^[ \t\n\x0B\f\r\x00]+|[ \t\n\x0B\f\r\x00]+$', '', 'g') AS k
      FROM tour_records WHERE CLAS IS NOT NULL)
SELECT t.id, t.CLAS AS code, v.stars, v.code IS NULL AS rejected
FROM t LEFT JOIN v ON v.code = t.k
"""
