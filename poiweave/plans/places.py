"""The place register: one feature for each real place, merged from all sources that describe it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.functions.text import is_blank
from poiweave.operators.components import connected_groups
from poiweave.operators.quality import geometry_status
from poiweave.plans.published import (
    DISTANCE_SQL,
    UNKEYED_PLACE_PAIRS_SQL,
    located,
    published_features,
    registry_key,
    unkeyed_place_pairs,
)
from poiweave.session import run_dir, written
from poiweave.sources.layers import write_layers
from poiweave.sources.tables import read_table

PLACE_METRES = 300.0


def far_groups(positions: DataFrame, metres: float) -> DataFrame:
    """The ``component`` of every group with two positions over ``metres`` apart.

    Distances from one position decide almost every group: one beyond the limit is enough, and if all are within half of it,
    none can be.  Only groups between the two compare their distinct positions with each other.
    """
    spots = positions.select("component", "lon", "lat").distinct()
    one = spots.groupBy("component").agg(F.min(F.struct("lon", "lat")).alias("one"))
    reach = spots.join(one, "component").groupBy("component").agg(
        F.max(G.haversine_m(F.col("one.lon"), F.col("one.lat"), F.col("lon"), F.col("lat"))).alias("reach"))
    unsure = spots.join(reach.where((F.col("reach") <= metres) & (F.col("reach") > metres / 2)), "component", "left_semi")
    a, b = unsure.alias("a"), unsure.alias("b")
    apart = a.join(b, F.col("a.component") == F.col("b.component")).where(
        G.haversine_m(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat")) > metres)
    return reach.where(F.col("reach") > metres).select("component").union(apart.select("a.component")).distinct()


def place_numbers(features: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``place_no``, the smallest ``feature_no`` among the features of the same place.

    ``features`` has ``feature_no``, ``layer``, ``registry`` (the registry key or null), ``lon`` and ``lat`` (null unless a
    Point); ``pairs`` has two feature numbers each that seem to be one place.  Equal keys of a layer are always one place.
    Pairs join places too, also through others, unless the whole group would hold two different keys or two Points too far
    apart: a chain of neighbours doesn't merge distant places.
    """
    by_key = features.where("registry IS NOT NULL").groupBy("layer", "registry").agg(F.min("feature_no").alias("node"))
    keyed = written(features.join(by_key, ["layer", "registry"], "left").withColumn("node", F.coalesce("node", "feature_no")), "places")
    node_of = keyed.select("feature_no", "node")
    a, b = pairs.columns
    links = pairs.join(node_of.toDF(a, "first"), a).join(node_of.toDF(b, "second"), b).select("first", "second")
    grouped = written(keyed.join(connected_groups(links), "node"), "places")
    mixed = grouped.groupBy("component").agg(F.count_distinct("registry").alias("n")).where("n > 1").select("component")
    void = mixed.union(far_groups(grouped.where("lon IS NOT NULL"), PLACE_METRES)).distinct()
    merged = grouped.join(void, "component", "left_anti").select("feature_no", "component")
    return keyed.join(merged, "feature_no", "left").withColumn("place_no", F.coalesce("component", "node")).drop("node", "component")


def _filled(v: Column) -> Column:
    """Whether a value says something: neither null, false, blank, nor an empty list or object."""
    text = F.try_variant_get(v, "$", "string")
    return ~F.to_json(v).isin("null", "false", "[]", "{}") & ~((F.schema_of_variant(v) == "STRING") & is_blank(text))


def _merged_bag(members: DataFrame, bag: str) -> DataFrame:
    """Per place, each key's value from the first member that has one, and that member's number."""
    values = members.select("place_no", "feature_no", "rank", F.explode(bag).alias("key", "v")).where(_filled(F.col("v")))
    first = values.groupBy("place_no", "key").agg(F.min_by(F.struct("feature_no", "v"), "rank").alias("first"))
    return first.groupBy("place_no").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "first.v"))).alias(bag),
        F.map_from_entries(F.collect_list(F.struct("key", "first.feature_no"))).alias(f"{bag}_from"))


def place_members(spark: SparkSession, root: str) -> DataFrame:
    """The sound features of the public layers with ``place_no``, the real place that each describes, and their ``rank`` in it."""
    internal = read_table(spark, root, "layer_sidecars").where("internal").select("layer").distinct()
    features = written(published_features(spark, root).join(internal, "layer", "left_anti").where(
        geometry_status(F.col("geometry")) == "ok"), "places")
    points = located(features).select("feature_no", "lon", "lat")
    known = features.select("feature_no", "layer", registry_key(F.col("tags")).alias("registry")).join(points, "feature_no", "left")
    pairs = unkeyed_place_pairs(spark, root).select("feature_no_a", "feature_no_b")
    numbers = place_numbers(known, pairs).select("feature_no", "place_no")
    return written(features.join(numbers, "feature_no").withColumn("rank", F.struct("src_rank", "feature_no")), "places")


def place_register(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the public layers with one feature per real place and say which features each was made from.

    Features are one place if they share a registry key, or if their names and positions match.  Members are ordered by
    their source's rank.  The first gives id, date, source and geometry; each tag and native comes from the first member
    where it isn't blank.
    """
    members = place_members(spark, root)
    own = members.groupBy("place_no", "layer").agg(
        F.array_sort(F.collect_set("feature_no")).alias("members"),
        F.min_by(F.struct("id", "updated_at", "source", "geometry", "refs"), "rank").alias("first"))
    empty, nowhere = F.create_map().cast("map<string,variant>"), F.create_map().cast("map<string,bigint>")
    places = written(own.join(_merged_bag(members, "tags"), "place_no", "left").join(_merged_bag(members, "natives"), "place_no", "left").select(
        "place_no", "layer", "members", "first.*", F.coalesce("tags", empty).alias("tags"), F.coalesce("natives", empty).alias("natives"),
        F.coalesce("tags_from", nowhere).alias("tag_from")), "places")
    layers = places.select("layer", F.lit(False).alias("internal")).distinct()
    write_layers(places.select("layer", "id", "updated_at", "source", "geometry", "tags", "natives", "refs"), layers,
                 f"{out_dir or run_dir(spark, 'published')}/places")
    return places.select("place_no", "layer", "members", "id", "tag_from")


# Reference SQL of the register, in DuckDB's dialect: groups are found by following links from every feature.
PLACE_REGISTER_SQL = rf"""
WITH RECURSIVE pairs AS ({UNKEYED_PLACE_PAIRS_SQL}),
rows_ AS (
  SELECT DISTINCT ON (feature_no) *, geometry->>'$.type' AS kind, geometry->'$.coordinates' AS coords
  FROM published_features WHERE layer NOT IN (SELECT layer FROM layer_sidecars WHERE internal)
),
sound AS (
  SELECT feature_no, src_rank, layer, id, tags, nullif(trim(tags->>'$.ref.registry'), '') AS filled, tags->>'$.ref.registry' AS registry,
         CASE WHEN kind = 'Point' THEN CAST(coords->>'$[0]' AS DOUBLE) END AS lon, CASE WHEN kind = 'Point' THEN CAST(coords->>'$[1]' AS DOUBLE) END AS lat
  FROM rows_
  WHERE CASE kind WHEN 'Point' THEN NOT (CAST(coords->>'$[0]' AS DOUBLE) = 0 AND CAST(coords->>'$[1]' AS DOUBLE) = 0)
             WHEN 'LineString' THEN json_array_length(coords) >= 2
             WHEN 'Polygon' THEN len([r for r in CAST(coords AS JSON[]) if json_array_length(r) < 4]) = 0
             WHEN 'MultiPolygon' THEN len([r for r in flatten(CAST(coords AS JSON[][])) if json_array_length(r) < 4]) = 0 END
),
nodes AS (
  SELECT *, CASE WHEN filled IS NULL THEN feature_no ELSE min(feature_no) OVER (PARTITION BY layer, filled IS NULL, registry) END AS node FROM sound
),
links AS (
  SELECT a.node AS x, b.node AS y FROM pairs JOIN nodes a ON a.feature_no = feature_no_a JOIN nodes b ON b.feature_no = feature_no_b
),
reach(node, other) AS (
  SELECT node, node FROM nodes UNION
  SELECT r.node, l.y FROM reach r JOIN (SELECT x, y FROM links UNION SELECT y, x FROM links) l ON r.other = l.x
),
grouped AS (SELECT n.*, g.component FROM nodes n JOIN (SELECT node, min(other) AS component FROM reach GROUP BY node) g USING (node)),
void AS (
  SELECT component FROM grouped WHERE filled IS NOT NULL GROUP BY component HAVING count(DISTINCT registry) > 1
  UNION SELECT a.component FROM grouped a JOIN grouped b USING (component)
    WHERE a.lon IS NOT NULL AND b.lon IS NOT NULL AND {DISTANCE_SQL} > {PLACE_METRES}
),
members AS (SELECT *, CASE WHEN component IN (SELECT component FROM void) THEN node ELSE component END AS place_no FROM grouped),
named AS (SELECT place_no, src_rank, feature_no, unnest(json_keys(tags)) AS key, tags FROM members),
valued AS (SELECT *, json_extract(tags, '$."' || key || '"') AS v FROM named),
first_ AS (
  SELECT place_no, key, arg_min(feature_no, (src_rank, feature_no)) AS feature_no FROM valued
  WHERE CAST(v AS VARCHAR) NOT IN ('null', 'false', '[]', '{{}}') AND NOT regexp_full_match(v->>'$', '\s*') GROUP BY place_no, key
),
tag_from AS (SELECT place_no, map_from_entries(list((key, feature_no))) AS tag_from FROM first_ GROUP BY place_no)
SELECT place_no, layer, list_sort(list(feature_no)) AS members, arg_min(id, (src_rank, feature_no)) AS id, coalesce(any_value(tag_from), MAP {{}}) AS tag_from
FROM members LEFT JOIN tag_from USING (place_no) GROUP BY place_no, layer
"""
