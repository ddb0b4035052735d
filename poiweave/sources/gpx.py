"""GPX documents to line geometries.

``from_xml`` reads each document with a fixed schema (namespaces ignored),
so parsing stays in the JVM.  Parts are each route's points, then each
track segment's points, in document order.  Within a part consecutive
equal positions collapse; parts left with fewer than two positions are
dropped; a part that starts where the previous kept part ends is chained
onto it.  No part gives a null geometry, one part a LineString, more a
MultiLineString.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions.geometry import GEOMETRY
from poiweave.functions.maps import let

_PT = "STRUCT<_lat: DOUBLE, _lon: DOUBLE>"
GPX_SCHEMA = (
    f"STRUCT<rte: ARRAY<STRUCT<rtept: ARRAY<{_PT}>>>, "
    f"trk: ARRAY<STRUCT<trkseg: ARRAY<STRUCT<trkpt: ARRAY<{_PT}>>>>>>"
)
_PARTS = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"


def _positions(points: Column) -> Column:
    pos = F.transform(F.coalesce(points, F.array()), lambda p: F.array(p["_lon"], p["_lat"]))
    return F.filter(pos, lambda x, i: (i == 0) | (x != F.get(pos, i - 1)))


def gpx_parts(doc: Column) -> Column:
    """Raw parts of a parsed document: route parts first, then track segments."""
    routes = F.transform(F.coalesce(doc["rte"], F.array()), lambda r: _positions(r["rtept"]))
    segs = F.flatten(F.transform(F.coalesce(doc["trk"], F.array()),
                                 lambda t: F.transform(F.coalesce(t["trkseg"], F.array()),
                                                       lambda s: _positions(s["trkpt"]))))
    return F.concat(routes.cast(_PARTS), segs.cast(_PARTS))


def chain_parts(parts: Column) -> Column:
    """Drop parts under two positions and chain a part onto the previous one it continues."""
    kept = F.filter(parts, lambda p: F.size(p) >= 2)

    def step(acc, p):
        last = F.element_at(acc, -1)
        joins = (F.size(acc) > 0) & (F.get(p, 0) == F.element_at(last, -1))
        merged = F.concat(F.slice(acc, 1, F.size(acc) - 1),
                          F.array(F.concat(last, F.slice(p, 2, F.size(p)))))
        return F.when(joins, merged).otherwise(F.concat(acc, F.array(p)))

    return F.aggregate(kept, F.array().cast(_PARTS), step)


def track_geometry(parts: Column) -> Column:
    n = F.size(parts)
    kind = F.when(n == 1, F.lit("LineString")).otherwise(F.lit("MultiLineString"))
    return F.when(n > 0, F.struct(kind.alias("type"), parts.alias("parts"))).otherwise(F.lit(None).cast(GEOMETRY))


def assemble_tracks(gpx_pages: DataFrame, body: str = "body") -> DataFrame:
    """``url``, ``fetched_at`` and the assembled ``geometry`` of each GPX document."""
    doc = F.from_xml(F.col(body), GPX_SCHEMA, {"ignoreNamespace": "true", "rowTag": "gpx"})
    staged = gpx_pages.select("url", "fetched_at", gpx_parts(doc).alias("_raw"))
    chained = staged.select("url", "fetched_at", chain_parts(F.col("_raw")).alias("_parts"))
    return chained.select("url", "fetched_at", track_geometry(F.col("_parts")).cast(GEOMETRY).alias("geometry"))


def assemble_traces(paths: Column) -> Column:
    """Embedded JSON trace paths (each ``[[lat, lon, alt?], ...]``) as one LineString geometry.

    Paths are concatenated in order, each position swapped to ``[lon, lat]``
    with altitude dropped, and a position equal to the one before it is
    dropped.  Fewer than two positions give a null geometry.
    """
    pts = F.flatten(F.transform(F.coalesce(paths, F.array().cast("array<string>")), lambda p: F.coalesce(
        F.try_variant_get(F.try_parse_json(p), "$", "array<array<double>>"), F.array().cast("array<array<double>>"))))
    swapped = F.transform(F.filter(pts, lambda x: F.size(x) >= 2), lambda x: F.array(F.get(x, 1), F.get(x, 0)))

    def line(s: Column) -> Column:
        kept = F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1)))
        return F.when(F.size(kept) >= 2, F.struct(F.lit("LineString").alias("type"), F.array(kept).alias("parts")))

    return let(swapped, line).cast(GEOMETRY)
