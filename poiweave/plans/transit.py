"""Transit job: a GTFS feed published as a route-line layer and a served-stop layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.model import rejects
from poiweave.operators.quality import dangling_refs
from poiweave.operators.transit import (
    gtfs_routes,
    gtfs_stops,
    route_features,
    served_triples,
    stop_features,
)
from poiweave.session import run_dir
from poiweave.sources.layers import published_data, write_catalog, write_layers
from poiweave.sources.tables import read_table

GTFS_TABLES = ("gtfs_routes", "gtfs_trips", "gtfs_stop_times", "gtfs_stops", "gtfs_shapes")


def _gtfs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in GTFS_TABLES}


def route_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed route lines of the feed (one row per qualifying route)."""
    g = _gtfs(spark, root)
    return gtfs_routes(g["gtfs_shapes"], g["gtfs_trips"], g["gtfs_routes"], g["gtfs_stop_times"],
                       g["gtfs_stops"]).drop("geometry")


def stop_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed served stops of the feed, stops at (0, 0) excluded."""
    g = _gtfs(spark, root)
    s = gtfs_stops(g["gtfs_stops"], g["gtfs_stop_times"], g["gtfs_trips"], g["gtfs_routes"])
    return s.where(~F.col("null_island")).drop("null_island")


def transit_features(spark: SparkSession, root: str, job: str = "littoral"):
    """(features, rejects, layers) of the transit job, not yet written."""
    g = _gtfs(spark, root)
    triples = served_triples(g["gtfs_stop_times"], g["gtfs_trips"])
    routes = gtfs_routes(g["gtfs_shapes"], g["gtfs_trips"], g["gtfs_routes"], g["gtfs_stop_times"],
                         g["gtfs_stops"], triples=triples)
    stops = gtfs_stops(g["gtfs_stops"], g["gtfs_stop_times"], g["gtfs_trips"], g["gtfs_routes"],
                       triples=triples)
    shape_layer, stop_layer = f"{job}-shape", f"{job}-stop"
    features = route_features(routes, shape_layer).unionByName(
        stop_features(stops.where(~F.col("null_island")), stop_layer)
    )
    refused = rejects(stops.where(F.col("null_island")), layer=F.lit(stop_layer), id=F.col("id"),
                      stage="admit", reason=F.lit("null_island_geometry"))
    layers = transit_layers(spark, job)
    return features, refused, layers


def transit_layers(spark: SparkSession, job: str) -> DataFrame:
    """Catalog rows of the two transit layers."""
    attribution = f'<a href="https://transport.data.gouv.fr" target="_blank">&copy; {job}</a>'
    rows = [
        (f"{job}-shape", {"fr-FR": f"Lignes {job}", "en-US": f"{job} lines"}, attribution, False),
        (f"{job}-stop", {"fr-FR": f"Arrêts {job}", "en-US": f"{job} stops"}, attribution, False),
    ]
    return spark.createDataFrame(rows, "layer STRING, name MAP<STRING,STRING>, attribution STRING, internal BOOLEAN")


def gtfs_transit_layers(spark: SparkSession, root: str, out_dir: str | None = None,
                        job: str = "littoral") -> DataFrame:
    """Publish the transit feed and return the published rows read back from the output.

    Writes ``<out_dir>/<job>/data`` (one partition per layer, empty layers
    included), ``rejects``, ``manifest`` and the ``catalog`` sidecars.  A
    rerun replaces this job's folder only.
    """
    out = f"{out_dir or run_dir(spark, 'published')}/{job}"
    features, refused, layers = transit_features(spark, root, job)
    write_layers(features, layers, out)
    refused.write.mode("overwrite").parquet(f"{out}/rejects")
    write_catalog(layers, f"{out}/catalog")
    published = published_data(spark, out)
    return published.select(
        "layer", "id", "updated_at",
        F.col("geometry.type").alias("geometry_type"),
        F.size(F.array_distinct(F.coalesce("refs", F.array().cast("array<string>")))).cast("int").alias("n_refs"),
    )


def transit_dangling_refs(spark: SparkSession, root: str) -> DataFrame:
    """Raw stop refs of published routes that match no published feature id."""
    g = _gtfs(spark, root)
    features, _, _ = transit_features(spark, root)
    triples = served_triples(g["gtfs_stop_times"], g["gtfs_trips"])
    raw = triples.groupBy("route_id").agg(F.collect_set("stop_id").alias("raw_refs"))
    routes = features.where(F.col("layer").endswith("-shape")).join(
        raw, features["id"] == raw["route_id"]
    ).select("layer", "id", F.col("raw_refs").alias("refs"))
    return dangling_refs(features.select("id"), routes)


def transit_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the transit job into the layers that the catalog sidecars declare and return the run's manifest.

    A layer without a declaration fails the run: its manifest shows the layer, but what was published before stays.
    """
    features, _, _ = transit_features(spark, root)
    declared = read_table(spark, root, "layer_sidecars").select("layer", "internal")
    return write_layers(features, declared, f"{out_dir or run_dir(spark, 'published')}/declared", strict=False)


# Check SQL (DuckDB dialect) of the typed route rows, used by the tests.
ROUTE_FEATURES_SQL = """
WITH st AS (SELECT DISTINCT trip_id, stop_id FROM gtfs_stop_times),
shp AS (SELECT shape_id, count(*) AS n FROM (SELECT DISTINCT shape_id, shape_pt_sequence FROM gtfs_shapes) GROUP BY shape_id),
q AS (
  SELECT t.route_id, t.shape_id, st.stop_id
  FROM gtfs_trips t JOIN st ON st.trip_id = t.trip_id
  JOIN (SELECT DISTINCT stop_id FROM gtfs_stops) s ON s.stop_id = st.stop_id
  JOIN shp ON shp.shape_id = t.shape_id
),
rs AS (SELECT route_id, list_sort(list(DISTINCT shape_id)) AS shape_ids FROM q GROUP BY route_id),
rp AS (SELECT route_id, list_sort(list(DISTINCT stop_id)) AS refs FROM q GROUP BY route_id),
rn AS (SELECT d.route_id, sum(shp.n) AS n_positions FROM (SELECT DISTINCT route_id, shape_id FROM q) d
       JOIN shp ON shp.shape_id = d.shape_id GROUP BY d.route_id)
SELECT r.route_id AS id, r.route_short_name AS ref, r.route_long_name AS name,
  CASE WHEN trim(r.route_desc) = '' THEN NULL ELSE r.route_desc END AS description,
  '#' || r.route_color AS colour, '#' || r.route_text_color AS text_colour,
  rs.shape_ids, CAST(len(rs.shape_ids) AS INT) AS n_lines, CAST(rn.n_positions AS BIGINT) AS n_positions, rp.refs
FROM gtfs_routes r JOIN rs ON rs.route_id = r.route_id JOIN rp ON rp.route_id = r.route_id
JOIN rn ON rn.route_id = r.route_id
"""

# Check SQL of the served stops.
STOP_FEATURES_SQL = """
WITH srv AS (
  SELECT DISTINCT st.stop_id, r.route_id, r.route_short_name
  FROM gtfs_stop_times st JOIN gtfs_trips t ON t.trip_id = st.trip_id JOIN gtfs_routes r ON r.route_id = t.route_id
),
s AS (SELECT stop_id, any_value(stop_name) AS stop_name, any_value(stop_lon) AS lon, any_value(stop_lat) AS lat
      FROM gtfs_stops GROUP BY stop_id)
SELECT s.stop_id AS id, trim(s.stop_name, ' \t\n\r') AS name, s.lon, s.lat,
  list_sort(list(DISTINCT srv.route_short_name) FILTER (WHERE srv.route_short_name IS NOT NULL)) AS route_ref,
  list_sort(list(DISTINCT srv.route_id)) AS refs
FROM s JOIN srv ON srv.stop_id = s.stop_id
WHERE NOT (s.lon = 0 AND s.lat = 0)
GROUP BY s.stop_id, s.stop_name, s.lon, s.lat
"""

# Check SQL of the published rows of both layers.
TRANSIT_LAYERS_SQL = f"""
WITH r AS ({ROUTE_FEATURES_SQL}), s AS ({STOP_FEATURES_SQL})
SELECT 'littoral-shape' AS layer, id, '1970-01-01' AS updated_at, 'MultiLineString' AS geometry_type,
       CAST(len(refs) AS INT) AS n_refs FROM r
UNION ALL
SELECT 'littoral-stop', id, '1970-01-01', 'Point', CAST(len(refs) AS INT) FROM s
"""

# Check SQL of the refs of published routes that match no published id.
DANGLING_REFS_SQL = f"""
WITH r AS ({ROUTE_FEATURES_SQL}), s AS ({STOP_FEATURES_SQL}),
ids AS (SELECT id FROM r UNION SELECT id FROM s),
raw AS (SELECT DISTINCT t.route_id AS id, st.stop_id AS ref
        FROM gtfs_stop_times st JOIN gtfs_trips t ON t.trip_id = st.trip_id
        WHERE t.route_id IN (SELECT id FROM r))
SELECT id, ref FROM raw WHERE ref NOT IN (SELECT id FROM ids)
"""

# Check SQL of the manifest of the transit job against the declared sidecar layers.
LAYER_MANIFEST_SQL = f"""
WITH f AS ({TRANSIT_LAYERS_SQL}),
d AS (SELECT layer, bool_or(coalesce(internal, false)) AS internal FROM layer_sidecars
      WHERE layer IS NOT NULL GROUP BY layer),
c AS (SELECT layer, count(*) AS n FROM f GROUP BY layer)
SELECT coalesce(d.layer, c.layer) AS layer, replace(coalesce(d.layer, c.layer), '/', '_') AS file_name,
       coalesce(d.internal, false) AS internal,
       CASE WHEN coalesce(d.internal, false) THEN 'internal/' ELSE '' END AS folder,
       d.layer IS NOT NULL AS declared, CAST(coalesce(c.n, 0) AS BIGINT) AS n_features
FROM d FULL OUTER JOIN c ON d.layer = c.layer
"""
