"""Transit feeds (GTFS) to route lines and served stops.

Both operators start from the same aggregate, the distinct
``(route_id, shape_id, stop_id)`` triples of ``stop_times`` joined to
``trips``.  The aggregation runs before any join on ``stop_id``, so a hub
stop named by a large share of ``stop_times`` reaches that join as one row
per route and shape rather than one row per visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.functions.text import is_blank, strip_ws
from poiweave.model import bag, to_features, vlist, vtext, vtexts

EPOCH = "1970-01-01"


def served_triples(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct (route_id, shape_id, stop_id) of every trip's stop_times."""
    return (
        stop_times.select("trip_id", "stop_id")
        .join(trips.select("trip_id", "route_id", "shape_id"), "trip_id")
        .select("route_id", "shape_id", "stop_id")
        .distinct()
    )


def shape_lines(shapes: DataFrame) -> DataFrame:
    """One row per shape: its positions ordered by sequence (repeated positions kept)."""
    pts = shapes.dropDuplicates(["shape_id", "shape_pt_sequence"])
    return pts.groupBy("shape_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("shape_pt_sequence", G.position(F.col("shape_pt_lon"), F.col("shape_pt_lat")).alias("p")))),
            lambda s: s["p"],
        ).alias("positions")
    )


def gtfs_routes(shapes: DataFrame, trips: DataFrame, routes: DataFrame, stop_times: DataFrame,
                stops: DataFrame, triples: DataFrame | None = None) -> DataFrame:
    """Route features with typed columns: one per route that has a shaped trip with known stops.

    Returns id, ref, name, description, colour, text_colour, shape_ids,
    n_lines, n_positions, refs and geometry (a MultiLineString).
    """
    triples = triples if triples is not None else served_triples(stop_times, trips)
    lines = shape_lines(shapes)
    stop_ids = stops.select("stop_id").distinct()
    valid = (
        triples.where(F.col("shape_id").isNotNull())
        .join(stop_ids, "stop_id", "left_semi")
        .join(lines.select("shape_id"), "shape_id", "left_semi")
    )
    route_stops = valid.groupBy("route_id").agg(F.array_sort(F.collect_set("stop_id")).alias("refs"))
    route_shapes = (
        valid.select("route_id", "shape_id").distinct()
        .join(lines, "shape_id")
        .groupBy("route_id")
        .agg(F.array_sort(F.collect_list(F.struct("shape_id", "positions"))).alias("ls"))
    )
    r = routes.dropDuplicates(["route_id"])
    out = r.join(route_stops, "route_id").join(route_shapes, "route_id")
    return out.select(
        F.col("route_id").alias("id"),
        F.col("route_short_name").alias("ref"),
        F.col("route_long_name").alias("name"),
        F.when(~is_blank(F.col("route_desc")), F.col("route_desc")).alias("description"),
        F.when(F.col("route_color").isNotNull(), F.concat(F.lit("#"), "route_color")).alias("colour"),
        F.when(F.col("route_text_color").isNotNull(), F.concat(F.lit("#"), "route_text_color")).alias("text_colour"),
        F.transform("ls", lambda x: x["shape_id"]).alias("shape_ids"),
        F.size("ls").alias("n_lines"),
        F.aggregate("ls", F.lit(0).cast("bigint"), lambda acc, x: acc + F.size(x["positions"])).alias("n_positions"),
        "refs",
        G.multi_line(F.transform("ls", lambda x: x["positions"])).alias("geometry"),
    )


def gtfs_stops(stops: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
               triples: DataFrame | None = None) -> DataFrame:
    """Served stops with typed columns: id, name, lon, lat, route_ref, refs, null_island.

    Stops at (0, 0) are kept here with ``null_island`` true so that the
    caller can route them to the rejects table.
    """
    triples = triples if triples is not None else served_triples(stop_times, trips)
    r = routes.dropDuplicates(["route_id"]).select("route_id", "route_short_name")
    serving = (
        triples.select("stop_id", "route_id").distinct()
        .join(r, "route_id")
        .groupBy("stop_id")
        .agg(
            F.array_sort(F.collect_set("route_short_name")).alias("route_ref"),
            F.array_sort(F.collect_set("route_id")).alias("refs"),
        )
    )
    s = stops.dropDuplicates(["stop_id"])
    out = s.join(serving, "stop_id")
    return out.select(
        F.col("stop_id").alias("id"),
        strip_ws(F.col("stop_name")).alias("name"),
        F.col("stop_lon").alias("lon"),
        F.col("stop_lat").alias("lat"),
        "route_ref",
        "refs",
        ((F.col("stop_lon") == 0) & (F.col("stop_lat") == 0)).alias("null_island"),
    )


def route_features(routes_typed: DataFrame, layer: str) -> DataFrame:
    """Typed route rows to the feature table."""
    c = F.col
    tags = bag({
        "ref": vtexts(F.create_map(F.lit("ref"), c("ref"))),
        "name": vtexts(F.create_map(F.lit("fr-FR"), c("name"))),
        "description": vtexts(F.create_map(F.lit("fr-FR"), c("description"))),
        "colour": vtext(c("colour")),
        "colour:text": vtext(c("text_colour")),
    })
    return to_features(routes_typed, layer=F.lit(layer), id=c("id"), updated_at=F.lit(EPOCH),
                       geometry=c("geometry"), tags=tags, refs=c("refs"))


def stop_features(stops_typed: DataFrame, layer: str) -> DataFrame:
    """Typed stop rows to the feature table."""
    c = F.col
    tags = bag({
        "name": vtexts(F.create_map(F.lit("fr-FR"), c("name"))),
        "route_ref": vlist(c("route_ref")),
    })
    return to_features(stops_typed, layer=F.lit(layer), id=c("id"), updated_at=F.lit(EPOCH),
                       geometry=G.point(c("lon"), c("lat")), tags=tags, refs=c("refs"))
