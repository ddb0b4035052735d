"""OpenStreetMap job: elements classified by taxonomy leaf, restricted to areas, normalised and published.

The step functions (``*_rows``) expose each stage of the job over the
landed ``osm_elements`` table so that every stage can be run and checked
on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from poiweave.functions import geometry as G
from poiweave.functions.maps import let
from poiweave.model import rejects, to_features, vlist, vnum, vtext, vtexts
from poiweave.operators import osm_tags as T
from poiweave.operators.attributes import exclude_rows, filter_by_values, select_layers, trim_map
from poiweave.operators.dissolve import dissolve
from poiweave.operators.geocode import reverse_geocode
from poiweave.operators.quality import geometry_status, repair_enums, unknown_value_report
from poiweave.operators.sets import append_layers
from poiweave.operators.spatial import within_areas
from poiweave.operators.taxonomy import (
    classify_by_selectors,
    selector_table,
    taxonomy_leaves,
    taxonomy_rules,
    taxonomy_translations,
)
from poiweave.session import run_dir, work_dir
from poiweave.sources.layers import published_data, write_catalog, write_layers
from poiweave.sources.osm import osm_features
from poiweave.sources.tables import read_table

KEY = ["elem_type", "elem_id", "version"]

# Enums applied by the enum repair step.
SCALAR_ENUMS = {
    "wheelchair": ["yes", "no", "limited"],
    "stars": ["1", "2", "3", "4", "5", "3S", "4S"],
}
LIST_ENUMS = {"cuisine": ["regional", "pizza", "burger", "french", "seafood", "crepe", "italian"]}


def _elements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "osm_elements")


def osm_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    f = osm_features(_elements(spark, root))
    g = F.col("geometry")
    is_point = g["type"] == "Point"
    p = G.first_position(g)
    return f.select(
        "id", "version", g["type"].alias("geometry_type"),
        F.when(is_point, F.get(p, 0)).alias("lon"), F.when(is_point, F.get(p, 1)).alias("lat"),
        G.n_positions(g).cast("int").alias("n_positions"), "updated_at",
        F.size("tags").cast("int").alias("n_tags"),
    )


def _stage(spark, root, upto: int) -> DataFrame:
    stages = [T.fold_contacts, T.split_values, T.clean_links, T.nest_keys, T.resolve_names,
              T.merge_phone_street, T.type_values]
    df = _elements(spark, root).select(*KEY, "tags")
    for s in stages[:upto]:
        df = s(df)
    return df


def fold_contacts_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, 1).select(*KEY, "tags")


def split_values_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, 2).select(*KEY, "lists", F.col("tags").alias("scalars"))


def clean_links_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _stage(spark, root, 3)
    keys = F.array(*[F.lit(k) for k in T.LINK_TEMPLATES])
    return df.select(*KEY, F.map_filter("lists", lambda k, v: F.array_contains(keys, k)).alias("links"))


def nest_keys_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, 4).select(*KEY, "addr", "ref", "source", "route")


def resolve_names_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, 5).select(*KEY, "name", "description")


def merge_phone_street_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, 6).select(*KEY, "phone", "addr")


def type_values_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, 7).select(*KEY, "capacities", "mapillary", "panoramax", "type", "colour", "length")


def trim_attributes_rows(spark: SparkSession, root: str) -> DataFrame:
    return _elements(spark, root).select(*KEY, trim_map(F.col("tags")).alias("tags"))


def exclude_rows_rows(spark: SparkSession, root: str) -> DataFrame:
    pred = (F.col("tags")["disused"] == "yes") | (F.col("tags")["access"] == "private")
    return exclude_rows(_elements(spark, root), pred).select(*KEY)


def filter_by_values_rows(spark: SparkSession, root: str) -> DataFrame:
    rules = {"amenity": ["restaurant", "cafe"], "wheelchair": ["yes", "limited"]}
    return filter_by_values(_elements(spark, root), tags=rules).select(*KEY)


def _repaired(spark, root) -> DataFrame:
    return repair_enums(_stage(spark, root, 2), SCALAR_ENUMS, LIST_ENUMS)


def repair_enums_rows(spark: SparkSession, root: str) -> DataFrame:
    return _repaired(spark, root).select(
        *KEY, "wheelchair", "stars", "cuisine", F.size("removed").cast("int").alias("n_removed")
    )


def unknown_values_rows(spark: SparkSession, root: str) -> DataFrame:
    return unknown_value_report(_repaired(spark, root))


def check_geometry_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The geometry status of every element; the refused ones are written to ``rejects``."""
    f = osm_features(_elements(spark, root))
    checked = f.select("id", "version", geometry_status(F.col("geometry")).alias("status"))
    refused = rejects(checked.where("status <> 'ok'"), layer=F.lit(None), id=F.col("id"), stage="validate",
                      reason=F.col("status"))
    refused.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'checked')}/rejects")
    return checked


def representative_point_rows(spark: SparkSession, root: str) -> DataFrame:
    f = osm_features(_elements(spark, root))
    p = G.representative_point(F.col("geometry"))
    return f.select("id", "version", F.get(p, 0).alias("lon"), F.get(p, 1).alias("lat"))


def _leaves(spark, root) -> DataFrame:
    return taxonomy_leaves(read_table(spark, root, "ontology"))


def taxonomy_leaves_rows(spark: SparkSession, root: str) -> DataFrame:
    return _leaves(spark, root)


def taxonomy_rules_rows(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy_rules(_leaves(spark, root))


def taxonomy_translations_rows(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy_translations(read_table(spark, root, "ontology"))


def classify_rows(spark: SparkSession, root: str) -> DataFrame:
    return classify_by_selectors(_elements(spark, root), selector_table(_leaves(spark, root)))


def select_layers_rows(spark: SparkSession, root: str) -> DataFrame:
    return select_layers(classify_rows(spark, root), prefixes=["hosting-"], names=["culture-museum"])


def append_layers_rows(spark: SparkSession, root: str) -> DataFrame:
    appends = {
        "food": ["amenity-restaurant", "amenity-restaurant-pizzeria", "amenity-cafe"],
        "eat-out": ["amenity-restaurant"],
    }
    return append_layers(classify_rows(spark, root), appends).select("layer", "source_layer", "elem_type", "elem_id")


def element_positions(elements: DataFrame) -> DataFrame:
    """Own position of an element, else its centre."""
    return elements.select(
        "elem_type", "elem_id", "version", "tags",
        F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.col("lon")).otherwise(F.col("center.lon")).alias("plon"),
        F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.col("lat")).otherwise(F.col("center.lat")).alias("plat"),
    ).select("elem_type", "elem_id", "version", "tags", F.col("plon").alias("lon"), F.col("plat").alias("lat"))


# Relation id of an area that the extract does not contain (to report missing areas).
MISSING_AREA = 3600099999


def within_areas_rows(spark: SparkSession, root: str) -> DataFrame:
    areas = read_table(spark, root, "admin_areas")
    listed = areas.where(F.col("admin_level") == 6).select("area_id").unionByName(
        spark.createDataFrame([(MISSING_AREA,)], "area_id BIGINT"))
    pts = element_positions(_elements(spark, root))
    return within_areas(pts, areas, listed)


def reverse_geocode_rows(spark: SparkSession, root: str) -> DataFrame:
    e = _elements(spark, root).where(
        (F.col("elem_type") == "node") & F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & ~((F.col("lon") == 0) & (F.col("lat") == 0))
    )
    t = F.col("tags")
    pts = e.select(*KEY, "lon", "lat", t["addr:postcode"].alias("postcode"), t["addr:city"].alias("city"),
                   t["addr:street"].alias("street"), t["addr:place"].alias("place"))
    return reverse_geocode(pts, read_table(spark, root, "addresses"), 500.0, KEY)


def latest_elements(elements: DataFrame) -> DataFrame:
    """One row per element: its highest version (repeated and late rows carry the same content)."""
    cols = [c for c in elements.columns if c not in ("elem_type", "elem_id")]
    best = elements.groupBy("elem_type", "elem_id").agg(
        F.max_by(F.struct(*cols), F.col("version")).alias("e"))
    return best.select("elem_type", "elem_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def _first_entries(entries: Column) -> Column:
    """A map from (key, value) entries, the first entry of a key winning."""
    def kept(all_: Column) -> Column:
        return let(F.transform(all_, lambda e: e["key"]), lambda keys: F.filter(
            all_, lambda e, i: (F.array_position(keys, e["key"]) == i + 1) & e["value"].isNotNull()))

    return F.map_from_entries(let(entries, kept))


def normalized_bag(df: DataFrame) -> Column:
    """The feature ``tags`` bag of a row that went through all normalisation stages."""
    def entries_of(m: Column, to_v) -> Column:
        return F.transform(F.map_entries(F.coalesce(m, F.create_map())),
                           lambda e: F.struct(e["key"].alias("key"), to_v(e["value"]).alias("value")))

    def one(key: str, v: Column) -> Column:
        return F.array(F.struct(F.lit(key).alias("key"), v.alias("value")))

    maps = [n for n in ("addr", "ref", "source", "route", "name", "description", "alt_name", "loc_name",
                        "official_name") if n in df.columns]
    parts = [one(n, vtexts(F.col(n))) for n in maps]
    parts += [one("phone", vlist(F.col("phone"))),
              one("mapillary", vnum(F.col("mapillary"))),
              one("panoramax", vtext(F.col("panoramax"))),
              one("type", vtext(F.col("type"))),
              one("colour", vtext(F.col("colour"))),
              one("length", vtext(F.col("length")))]
    parts.append(entries_of(F.col("capacities"), lambda v: v.cast("variant")))
    parts.append(entries_of(F.col("lists"), lambda v: vlist(v)))
    parts.append(entries_of(F.col("tags"), lambda v: vtext(v)))
    return _first_entries(F.concat(*parts))


def osm_poi_features(spark: SparkSession, root: str, area_level: int = 6,
                     area_ids: list[int] | None = None,
                     chosen: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(features, leaves) of the taxonomy-driven OSM job, not yet written.

    Elements are reduced to their latest version, restricted to the listed
    areas (all areas of ``area_level`` unless ``area_ids`` is given),
    assigned to every taxonomy leaf whose selectors they meet, and
    normalised.  An element in several leaves gives one feature per leaf.
    ``chosen`` keeps only some leaves (a condition on their columns).
    """
    # The latest versions feed three branches (area test, selectors, mapping); writing them once to the
    # shared checkpoint folder replaces three shuffles of whole element rows by one.
    work_dir(spark)
    elements = latest_elements(_elements(spark, root)).checkpoint(eager=True)
    areas = read_table(spark, root, "admin_areas")
    listed = (spark.createDataFrame([(int(a),) for a in area_ids], "area_id BIGINT") if area_ids is not None
              else areas.where(F.col("admin_level") == area_level).select("area_id"))
    inside = within_areas(element_positions(elements), areas, listed).where(F.col("elem_id").isNotNull()) \
        .select("elem_type", "elem_id").distinct()
    leaves = _leaves(spark, root)
    if chosen is not None:
        leaves = leaves.where(chosen)
    kept = elements.join(inside, ["elem_type", "elem_id"], "left_semi")
    layered = classify_by_selectors(kept, selector_table(leaves)).checkpoint(eager=True)
    return layer_features(kept, layered), leaves


def layer_features(elements: DataFrame, layered: DataFrame) -> DataFrame:
    """Normalised features of the elements named in ``layered`` (layer, elem_type, elem_id), one per layer."""
    matched = elements.join(layered.select("elem_type", "elem_id").distinct(), ["elem_type", "elem_id"], "left_semi")
    feats = osm_features(matched)
    norm = T.normalize_tags(feats)
    norm = norm.withColumn("bag", normalized_bag(norm))
    placed = norm.join(layered, ["elem_type", "elem_id"])
    return to_features(placed, layer=F.col("layer"), id=F.col("id"), updated_at=F.col("updated_at"),
                       geometry=F.col("geometry"), tags=F.col("bag"), source=F.lit("osm_elements"))


# Branches of the taxonomy that a run keeps: super class to its classes, class to its subclasses; None keeps all below.
BRANCHES: dict[str, dict[str, list[str] | None] | None] = {
    "hosting": None,
    "amenity": {"cafe": None, "restaurant": ["pizzeria"]},
    "culture": {"museum": None},
}


def in_branches(branches: dict[str, dict[str, list[str] | None] | None]) -> Column:
    """A condition on taxonomy rows: the row lies in a kept branch. The leaf of a named class itself is kept."""
    found = F.lit(False)
    for super_id, classes in branches.items():
        inside = F.lit(True) if classes is None else F.lit(False)
        for class_id, subclasses in (classes or {}).items():
            below = F.lit(True) if subclasses is None else (
                F.col("subclass_id").isNull() | F.col("subclass_id").isin(subclasses))
            inside = inside | ((F.col("class_id") == class_id) & below)
        found = found | ((F.col("super_id") == super_id) & inside)
    return found


def taxonomy_branch_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the elements of some branches of the taxonomy, one layer per leaf, empty ones included.

    Other layers already under the output folder stay as they are.  Returns for each leaf its number of elements and
    the latest edit among their rows.
    """
    work_dir(spark)
    leaves = taxonomy_leaves(read_table(spark, root, "ontology").where(in_branches(BRANCHES)))
    elements = _elements(spark, root)
    matches = classify_by_selectors(elements, selector_table(leaves), ("elem_type", "elem_id", "edited_at"))
    layered = matches.groupBy("layer", "elem_type", "elem_id").agg(F.max("edited_at").alias("edited_at")) \
        .checkpoint(eager=True)
    feats = layer_features(latest_elements(elements), layered.drop("edited_at"))
    good = feats.where(geometry_status(F.col("geometry")) == "ok")
    write_layers(good, leaves.select("layer", F.lit(False).alias("internal")),
                 f"{out_dir or run_dir(spark, 'published')}/osm", only_declared=True)
    counts = layered.groupBy("layer").agg(F.count("*").alias("n"), F.max("edited_at").cast("timestamp").alias("last_edit"))
    return leaves.select("layer").join(counts, "layer", "left").select(
        "layer", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_elements"), "last_edit")


def split_by_geometry(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(publishable features, rejects) of features carrying their ``_status`` from ``geometry_status``."""
    dropped = F.col("_status") != "ok"
    good = checked.where(~dropped).drop("_status")
    refused = rejects(checked.where(dropped), layer=F.col("layer"), id=F.col("id"),
                      stage="validate", reason=F.concat(F.col("_status"), F.lit("_geometry")))
    return good, refused


def osm_poi_layers(spark: SparkSession, root: str, out_dir: str | None = None, job: str = "osm",
                   area_level: int = 6) -> DataFrame:
    """Publish one normalised layer per taxonomy leaf (empty leaves included) with its catalog.

    Features whose geometry is missing, at (0, 0) or malformed are rejected
    at stage ``validate`` (``missing_geometry``, ``null_island_geometry``,
    ``malformed_geometry``).  Writes ``data``, ``rejects``, ``manifest``
    and the catalog (metadata from leaf labels, rules from selectors,
    value translations).  Returns the published features as
    (layer, id, updated_at, geometry_type, n_tags).
    """
    out = f"{out_dir or run_dir(spark, 'published')}/{job}"
    feats, leaves = osm_poi_features(spark, root, area_level)
    # Published rows and rejects both come from the checked features: keep them
    # (memory, spilling to disk; lost blocks are recomputed) so the mapping runs once.
    checked = feats.withColumn("_status", geometry_status(F.col("geometry"))).persist(StorageLevel.MEMORY_AND_DISK)
    good, refused = split_by_geometry(checked)
    layers = leaves.select("layer", F.map_filter(F.create_map(F.lit("fr-FR"), F.col("label_fr"),
                                                              F.lit("en-US"), F.col("label_en")),
                                                 lambda k, v: v.isNotNull()).alias("name"),
                           F.lit('<a href="https://www.openstreetmap.org/copyright" target="_blank">'
                                 '&copy; OpenStreetMap contributors</a>').alias("attribution"),
                           F.lit(False).alias("internal")).dropDuplicates(["layer"])
    write_layers(good, layers, out)
    refused.write.mode("overwrite").parquet(f"{out}/rejects")
    ontology = read_table(spark, root, "ontology")
    write_catalog(layers, f"{out}/catalog", rules=taxonomy_rules(leaves),
                  translations=taxonomy_translations(ontology), selectors=selector_table(leaves))
    checked.unpersist()
    back = published_data(spark, out)
    return back.select("layer", "id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                       F.size("tags").cast("int").alias("n_tags"))


# Check SQL (DuckDB dialect) of the reverse geocoding rows: brute force over all node and address pairs.
REVERSE_GEOCODE_SQL = """
WITH pts AS (
  SELECT row_number() OVER () AS rid, elem_type, elem_id, version, lon, lat, tags['addr:postcode'] AS postcode,
         tags['addr:city'] AS city, tags['addr:street'] AS street, tags['addr:place'] AS place
  FROM osm_elements
  WHERE elem_type = 'node' AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
),
todo AS (SELECT * FROM pts WHERE NOT (postcode IS NOT NULL AND city IS NOT NULL AND (street IS NOT NULL OR place IS NOT NULL))),
a AS (SELECT DISTINCT ON (addr_id) * FROM addresses ORDER BY addr_id),
d AS (
  SELECT t.rid, t.elem_type, t.elem_id, t.version, t.street AS own_street, t.place AS own_place, a.addr_id,
         a.postcode AS a_postcode, a.city AS a_city, a.street AS a_street, a.locality AS a_locality,
         2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(a.lat - t.lat) / 2), 2)
           + cos(radians(t.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - t.lon) / 2), 2)))) AS dist
  FROM todo t, a
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, addr_id) AS rn
                 FROM d WHERE dist <= 500) WHERE rn = 1
)
SELECT elem_type, elem_id, version, a_postcode AS postcode, a_city AS city,
       CASE WHEN own_street IS NOT NULL OR own_place IS NOT NULL THEN own_street ELSE a_street END AS street,
       CASE WHEN own_street IS NOT NULL OR own_place IS NOT NULL THEN NULL ELSE a_locality END AS locality,
       addr_id,
       CASE WHEN own_street IS NOT NULL OR own_place IS NOT NULL THEN 'addr:postcode,addr:city' ELSE 'addr' END AS credit
FROM best
"""


def dissolve_rows(spark: SparkSession, root: str) -> DataFrame:
    """OSM features of each taxonomy leaf dissolved per postcode: shared attributes and the union of their geometries."""
    work_dir(spark)
    feats, _ = osm_poi_features(spark, root)
    feats = feats.checkpoint(eager=True)
    postcode = F.try_variant_get(F.col("tags")["addr"], "$.postcode", "string")
    size = lambda kinds: F.aggregate(
        F.filter("geometries", lambda g: g["type"].isin(*kinds)), F.lit(0), lambda n, g: n + F.size(F.flatten(g["parts"])))
    return dissolve(feats, [postcode]).select(
        "layer", "group", "id", "updated_at", "members",
        F.coalesce(size(["Point", "MultiPoint"]), F.lit(0)).alias("n_points"),
        F.coalesce(size(["LineString", "MultiLineString"]), F.lit(0)).alias("n_line_positions"),
        F.to_json("tags").alias("tags_json"), F.transform("geometries", G.geojson).alias("geometries"))


# Check SQL (DuckDB dialect) of the element mapping.
OSM_FEATURES_SQL = """
WITH e AS (
  SELECT *, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 'own'
                 WHEN center IS NOT NULL AND center.lon IS NOT NULL AND center.lat IS NOT NULL THEN 'center'
                 WHEN elem_type = 'relation' AND coalesce(len(nodes), 0) > 0 THEN 'relation'
                 WHEN elem_type = 'way' AND coalesce(len(nodes), 0) > 0 THEN 'way' END AS g
  FROM osm_elements
)
SELECT substr(coalesce(tags['osm_type'], elem_type), 1, 1) || CAST(elem_id AS VARCHAR) AS id, version,
       CASE g WHEN 'own' THEN 'Point' WHEN 'center' THEN 'Point' WHEN 'relation' THEN 'MultiLineString'
              WHEN 'way' THEN 'LineString' END AS geometry_type,
       CASE g WHEN 'own' THEN lon WHEN 'center' THEN center.lon END AS lon,
       CASE g WHEN 'own' THEN lat WHEN 'center' THEN center.lat END AS lat,
       CAST(CASE WHEN g IN ('own', 'center') THEN 1 WHEN g IN ('relation', 'way') THEN len(nodes) ELSE 0 END AS INT)
         AS n_positions,
       strftime(edited_at, '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
       CAST(cardinality(tags) - CASE WHEN list_contains(map_keys(tags), 'osm_type') THEN 1 ELSE 0 END AS INT) AS n_tags
FROM e
"""


# Check SQL of the exclusion predicate (a null result keeps the row).
EXCLUDE_ROWS_SQL = """
SELECT elem_type, elem_id, version FROM osm_elements
WHERE NOT coalesce(tags['disused'] = 'yes' OR tags['access'] = 'private', false)
"""

# Check SQL of the value filter on raw tags.
FILTER_BY_VALUES_SQL = """
SELECT elem_type, elem_id, version FROM osm_elements
WHERE coalesce(tags['amenity'] IN ('restaurant', 'cafe'), false)
  AND coalesce(tags['wheelchair'] IN ('yes', 'limited'), false)
"""
