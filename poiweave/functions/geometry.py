"""Geometry as plain arrays.

A geometry is ``STRUCT<type STRING, parts ARRAY<ARRAY<ARRAY<DOUBLE>>>>``:
``parts`` holds lines or rings, each a list of ``[lon, lat]`` positions.
A Point has one part with one position, a LineString one part, a
MultiLineString one part per line and a Polygon its outer ring first,
then its holes.  A MultiPolygon lists the rings of all its polygons: outer rings
run counter-clockwise, and the holes after each run clockwise.  Every operation is a native array expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY = "STRUCT<type: STRING, parts: ARRAY<ARRAY<ARRAY<DOUBLE>>>>"


def position(lon: Column, lat: Column) -> Column:
    return F.array(lon.cast("double"), lat.cast("double"))


def point(lon: Column, lat: Column) -> Column:
    return F.struct(F.lit("Point").alias("type"), F.array(F.array(position(lon, lat))).alias("parts"))


def point_or_null(lon: Column, lat: Column) -> Column:
    return F.when(lon.isNotNull() & lat.isNotNull(), point(lon, lat)).otherwise(F.lit(None).cast(GEOMETRY))


def line(positions: Column) -> Column:
    return F.struct(F.lit("LineString").alias("type"), F.array(positions).alias("parts"))


def multi_line(lines: Column) -> Column:
    return F.struct(F.lit("MultiLineString").alias("type"), lines.alias("parts"))


def polygon(rings: Column) -> Column:
    return F.struct(F.lit("Polygon").alias("type"), rings.alias("parts"))


def null_geometry() -> Column:
    return F.lit(None).cast(GEOMETRY)


def n_positions(g: Column) -> Column:
    return F.coalesce(F.size(F.flatten(g["parts"])), F.lit(0))


def first_position(g: Column) -> Column:
    return F.get(F.get(g["parts"], 0), 0)


def is_null_island(g: Column) -> Column:
    p = first_position(g)
    return (g["type"] == "Point") & (F.get(p, 0) == 0.0) & (F.get(p, 1) == 0.0)


def _turns_left(ring: Column) -> Column:
    """Whether a ring runs counter-clockwise (by its signed area); false for fewer than two positions."""
    def step(i):
        p, q = F.get(ring, i - 1), F.get(ring, i)
        return F.get(p, 0) * F.get(q, 1) - F.get(q, 0) * F.get(p, 1)

    steps = F.when(F.size(ring) > 1, F.sequence(F.lit(1), F.size(ring) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.coalesce(step(i), F.lit(0.0))) > 0


def _polygons(rings: Column) -> Column:
    """The rings of a MultiPolygon grouped by polygon."""
    starts = F.filter(F.sequence(F.lit(0), F.size(rings) - 1), lambda i: (i == 0) | _turns_left(F.get(rings, i)))
    return F.transform(starts, lambda s, k: F.slice(
        rings, s + 1, F.coalesce(F.get(starts, k + 1), F.size(rings)) - s))


def geojson(g: Column) -> Column:
    """GeoJSON text of a geometry, or ``null``."""
    t = g["type"]
    coords = (
        F.when(t == "Point", F.to_json(first_position(g)))
        .when(t.isin("LineString", "MultiPoint"), F.to_json(F.get(g["parts"], 0)))
        .when((t == "MultiPolygon") & (F.size(g["parts"]) > 0), F.to_json(_polygons(g["parts"])))
        .otherwise(F.to_json(g["parts"]))
    )
    return F.when(
        g.isNotNull(), F.concat(F.lit('{"type":"'), t, F.lit('","coordinates":'), coords, F.lit("}"))
    )


def from_geojson(v: Column) -> Column:
    """A GeoJSON geometry held in a VARIANT to the array form; unknown shapes give null."""
    t = F.try_variant_get(v, "$.type", "string")
    c1 = F.try_variant_get(v, "$.coordinates", "array<double>")
    c2 = F.try_variant_get(v, "$.coordinates", "array<array<double>>")
    c3 = F.try_variant_get(v, "$.coordinates", "array<array<array<double>>>")
    c4 = F.try_variant_get(v, "$.coordinates", "array<array<array<array<double>>>>")
    rings = F.flatten(F.transform(c4, lambda polygon: F.transform(
        polygon, lambda r, i: F.when(_turns_left(r) == (i == 0), r).otherwise(F.reverse(r)))))
    parts = (
        F.when(t == "Point", F.array(F.array(c1)))
        .when(t == "MultiPolygon", rings)
        .when(t.isin("LineString", "MultiPoint"), F.array(c2))
        .when(t.isin("MultiLineString", "Polygon"), c3)
    )
    return F.when(parts.isNotNull(), F.struct(t.alias("type"), parts.alias("parts"))).otherwise(null_geometry())


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = 6371000.0) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def representative_point(g: Column) -> Column:
    """One position on the geometry: a Point itself, else the middle vertex of the first line.

    For polygons the middle of the widest horizontal span through the outer
    ring's vertical midpoint, which lies inside the ring.
    """
    first = F.get(g["parts"], 0)
    mid = F.get(first, F.floor(F.size(first) / 2).cast("int"))
    return F.when(g["type"].isin("Polygon", "MultiPolygon"), polygon_inner_point(g["parts"])).otherwise(mid)


def polygon_inner_point(rings: Column) -> Column:
    """A point inside a polygon: the middle of the widest span cut by the scan line y = mid-height.

    Edges of all rings crossing the scan line are intersected with it; the
    sorted crossings pair up into inside spans (even-odd rule).
    """
    outer = F.get(rings, 0)
    ys = F.transform(outer, lambda p: F.get(p, 1))
    y = (F.array_min(ys) + F.array_max(ys)) / 2
    edges = F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(0), F.size(r) - 1),
                lambda i: F.array(F.get(r, i), F.get(r, (i + 1) % F.size(r))),
            ),
        )
    )
    crossing = F.filter(
        edges,
        lambda e: (F.get(F.get(e, 0), 1) > y) != (F.get(F.get(e, 1), 1) > y),
    )
    xs = F.array_sort(
        F.transform(
            crossing,
            lambda e: F.get(F.get(e, 0), 0)
            + (y - F.get(F.get(e, 0), 1))
            * (F.get(F.get(e, 1), 0) - F.get(F.get(e, 0), 0))
            / (F.get(F.get(e, 1), 1) - F.get(F.get(e, 0), 1)),
        )
    )
    spans = F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor(F.size(xs) / 2).cast("int") - 1, F.lit(0))),
        lambda k: F.array(F.get(xs, 2 * k), F.get(xs, 2 * k + 1)),
    )
    widest = F.aggregate(
        spans,
        F.get(spans, 0),
        lambda acc, s: F.when(
            (F.get(s, 1) - F.get(s, 0)) > (F.get(acc, 1) - F.get(acc, 0)), s
        ).otherwise(acc),
    )
    return F.array((F.get(widest, 0) + F.get(widest, 1)) / 2, y)
