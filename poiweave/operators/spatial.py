"""Spatial joins without cross products: areas containing points, nearest addresses.

Both joins bucket positions into grid cells and equi-join on the cell, so
each point meets only the areas or addresses of its own neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from poiweave.functions.geometry import haversine_m
from poiweave.session import work_dir, written

EARTH_RADIUS_M = 6371000.0


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


EDGE = "STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>"


def ring_edges(rings: Column) -> Column:
    """All edges of all rings, each ring closed (last vertex back to the first)."""
    def of_ring(r):
        n = F.size(r)
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
            F.get(r, i)["lon"].alias("x1"), F.get(r, i)["lat"].alias("y1"),
            F.get(r, (i + 1) % n)["lon"].alias("x2"), F.get(r, (i + 1) % n)["lat"].alias("y2")))

    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), of_ring))


def ray_inside(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd test: an odd number of edges crossed by the ray from the point towards +x."""
    crossings = F.filter(edges, lambda e: ((e["y1"] > py) != (e["y2"] > py)) & (
        px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]))
    return (F.size(crossings) % 2) == 1


def area_cells(areas: DataFrame, cell: float) -> DataFrame:
    """(area_id, cx, cy, edges) for every grid cell of an area's bounding box.

    A horizontal ray only crosses edges whose latitude span contains the
    point, so each row of cells keeps only the edges that overlap its band:
    a point is tested against a slice of the boundary, not the whole ring.
    """
    staged = areas.select("area_id", ring_edges(F.col("rings")).alias("edges"))
    b = staged.select(
        "area_id", "edges",
        _cell(F.array_min(F.transform("edges", lambda e: F.least(e["x1"], e["x2"]))), cell).alias("x0"),
        _cell(F.array_max(F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"]))), cell).alias("x1"),
        _cell(F.array_min(F.transform("edges", lambda e: F.least(e["y1"], e["y2"]))), cell).alias("y0"),
        _cell(F.array_max(F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"]))), cell).alias("y1"),
    )
    rows = b.select("area_id", "edges", "x0", "x1", F.explode(F.sequence("y0", "y1")).alias("cy"))
    lo, hi = F.col("cy") * F.lit(cell), (F.col("cy") + 1) * F.lit(cell)
    banded = rows.select("area_id", "x0", "x1", "cy", F.filter(
        "edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= lo) & (F.least(e["y1"], e["y2"]) <= hi)).alias("edges"))
    return banded.select("area_id", F.explode(F.sequence("x0", "x1")).alias("cx"), "cy", "edges")


def within_areas(points: DataFrame, areas: DataFrame, area_ids: list[int] | DataFrame,
                 id_cols=("elem_type", "elem_id"), cell: float = 0.1) -> DataFrame:
    """(area_id, *id_cols) for each listed area and each point inside it, once.

    ``points`` has ``lon``, ``lat`` and the id columns; ``areas`` has
    ``area_id`` and ``rings`` (``ARRAY<ARRAY<STRUCT<lon, lat>>>``, holes
    included, each ring treated as closed).  Listed areas missing from
    ``areas`` give one row with null ids.  Points and area cells meet by an
    equi-join on the grid cell; no point is paired with areas elsewhere.
    """
    spark = points.sparkSession
    listed = area_ids if isinstance(area_ids, DataFrame) else spark.createDataFrame(
        [(int(a),) for a in area_ids], "area_id BIGINT")
    chosen = areas.join(listed, "area_id", "left_semi")
    cells = area_cells(chosen, cell)
    p = points.select(*id_cols, "lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    p = p.withColumn("cx", _cell(F.col("lon"), cell)).withColumn("cy", _cell(F.col("lat"), cell))
    hits = p.join(cells, ["cx", "cy"]).where(ray_inside(F.col("lon"), F.col("lat"), F.col("edges")))
    found = hits.select("area_id", *id_cols).distinct()
    missing = listed.join(areas.select("area_id"), "area_id", "left_anti").select(
        "area_id", *[F.lit(None).cast(t).alias(c) for c, t in zip(id_cols, [points.schema[c].dataType.simpleString() for c in id_cols])]
    )
    return found.unionByName(missing)


def _count_in_rings(areas: pa.Table, spots: pa.Table) -> pa.Table:
    """Things inside each area of one grid cell: numbers per kind, and one row each for things that lie in several cells."""
    spots = spots.sort_by("lat")
    lon, lat, spread = (spots[c].to_numpy() for c in ("lon", "lat", "spread"))
    things, thing = np.unique(spots["thing"].to_numpy(), return_inverse=True)
    kinds = spots["kind"].combine_chunks().dictionary_encode()
    kind = kinds.indices.to_numpy(zero_copy_only=False)
    kind_of, spread_of = np.zeros(len(things), int), np.zeros(len(things), bool)
    kind_of[thing], spread_of[thing] = kind, spread
    rows, found_kinds, found_things, numbers = [], [], [], []
    for row, (xs, ys, own) in enumerate(zip(*(areas[c].to_pylist() for c in ("xs", "ys", "own")), strict=True)):
        x1, y1 = np.array(xs, float)[:, None], np.array(ys, float)[:, None]
        x2, y2 = np.roll(x1, -1), np.roll(y1, -1)
        near = slice(np.searchsorted(lat, np.nanmin(y1)), np.searchsorted(lat, np.nanmax(y1), "right"))
        px, py = lon[near], lat[near]
        with np.errstate(divide="ignore", invalid="ignore"):
            crossed = ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)
        inside = np.zeros(len(things), bool)
        inside[thing[near][crossed.sum(axis=0) % 2 == 1]] = True
        if own is not None:
            inside &= things != own
        n = np.bincount(kind_of[inside & ~spread_of], minlength=len(kinds.dictionary))
        several = np.flatnonzero(inside & spread_of)
        some = np.flatnonzero(n)
        rows += [row] * (len(some) + len(several))
        found_kinds += [*some, *kind_of[several]]
        found_things += [None] * len(some) + things[several].tolist()
        numbers += [*n[some], *[1] * len(several)]
    return pa.table({"area": areas["area"].take(pa.array(rows, pa.int64())), "kind": kinds.dictionary.take(pa.array(found_kinds, pa.int64())),
                     "thing": pa.array(found_things, pa.int64()), "n": pa.array(numbers, pa.int64())})


def count_inside(spots: DataFrame, areas: DataFrame, cell: float, shares: int = 8) -> DataFrame:
    """How many things of each kind lie inside each area: ``area``, ``kind`` and ``n``, without zeros.

    ``spots`` has ``thing`` (a long), its ``kind``, ``lon`` and ``lat``; a thing with several spots counts once, as soon as one
    is inside.  ``areas`` has ``area`` (a text), ``ring`` and ``own``, a thing that isn't counted, or null.  Areas meet the spots
    of the grid cells they touch, and only numbers leave a cell, not pairs.  The areas of a cell are dealt into ``shares``
    groups, so that a dense town isn't one task.
    """
    at = spots.distinct().withColumns({"cx": _cell(F.col("lon"), cell), "cy": _cell(F.col("lat"), cell)})
    cells = at.groupBy("thing").agg((F.min(F.struct("cx", "cy")) != F.max(F.struct("cx", "cy"))).alias("spread"))
    dealt = at.join(cells, "thing").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    rings = areas.where(F.size("ring") > 0).select(
        "area", "own", F.transform("ring", lambda p: p["lon"]).alias("xs"), F.transform("ring", lambda p: p["lat"]).alias("ys"))
    for axis in "xy":
        rings = rings.withColumn(f"c{axis}", F.explode(F.sequence(
            _cell(F.array_min(f"{axis}s"), cell), _cell(F.array_max(f"{axis}s"), cell))))
    rings = rings.withColumn("share", F.pmod(F.xxhash64("area"), F.lit(shares)).cast("int"))
    on = ["cx", "cy", "share"]
    found = rings.groupBy(on).cogroup(dealt.groupBy(on)).applyInArrow(
        lambda a, s: _count_in_rings(a, s), "area STRING, kind STRING, thing BIGINT, n BIGINT")
    # Things counted within one cell add up; one that lies in several cells may have been found in each.
    once = found.groupBy("area", "kind", "thing").agg(F.when(F.col("thing").isNull(), F.sum("n")).otherwise(1).alias("n"))
    return once.groupBy("area", "kind").agg(F.sum("n").alias("n"))


def within_metres(a: DataFrame, b: DataFrame, metres: float, on: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Pairs of a row of ``a`` and a row of ``b`` that lie at most ``metres`` apart and agree in the ``on`` columns.

    Both need ``lon`` and ``lat``; rows without a position meet nothing.  Returns the ``on`` columns, the other columns
    of each side as structs ``a`` and ``b``, and ``distance_m``.  Positions are put into cubes of space, so the search
    is an equi-join that holds near the poles and across the 180th meridian.  Each row of ``a`` is copied to the (at
    most eight) cubes around it, so ``a`` should be the smaller side.
    """
    reach = metres + 0.001
    axes = ["_x", "_y", "_z"]

    def space(df: DataFrame, name: str) -> tuple[DataFrame, list[Column]]:
        packed = df.select(*on, F.struct(*[c for c in df.columns if c not in on]).alias(name))
        lon, lat = F.radians(f"{name}.lon"), F.radians(f"{name}.lat")
        return packed, [EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
                        EARTH_RADIUS_M * F.sin(lat)]

    left, at = space(a, "a")
    for axis, x in zip(axes, at, strict=True):
        left = left.withColumn(axis, F.explode(F.sequence(_cell(x - reach, 2 * reach), _cell(x + reach, 2 * reach))))
    right, at = space(b, "b")
    right = right.withColumns({axis: _cell(x, 2 * reach) for axis, x in zip(axes, at, strict=True)})
    distance = haversine_m(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"))
    pairs = left.join(right, [*on, *axes]).select(*on, "a", "b", distance.alias("distance_m"))
    return pairs.where(F.col("distance_m") <= metres)


# Search radii tried in turn, as fractions of the largest one.
NEAREST_LEVELS = (1 / 16, 1 / 4, 1.0)


def nearest_within(points: DataFrame, targets: DataFrame, max_m: float, point_key: list[str],
                   target_id: str = "addr_id", levels: tuple[float, ...] = NEAREST_LEVELS) -> DataFrame:
    """For each point, the nearest target within ``max_m`` metres (ties to the smallest id).

    The search starts with a small radius (``max_m * levels[0]``), and only
    points with nothing that close move on to the next, wider one.  Dense
    areas therefore never pair a point with a whole town's addresses.  It
    holds near the poles and across the 180th meridian.  Returns the key
    columns, ``target_id`` and ``distance_m``.
    """
    pending = points.select(*point_key, "lon", "lat")
    places = targets.select(target_id, "lon", "lat")
    found = []
    for i, share in enumerate(levels):
        near = within_metres(pending.select(F.struct(*point_key).alias("key"), "lon", "lat"), places, max_m * share)
        best = near.groupBy("a.key").agg(F.min(F.struct("distance_m", f"b.{target_id}")).alias("best")).select(
            "key.*", f"best.{target_id}", "best.distance_m")
        if i < len(levels) - 1:
            # One row per resolved point, written to the shared checkpoint folder: the next radius
            # reads it instead of recomputing this level's join.
            work_dir(points.sparkSession)
            best = best.checkpoint(eager=True)
            pending = pending.join(best.select(*point_key), point_key, "left_anti")
        found.append(best)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _on_sphere(lon: Column, lat: Column) -> Column:
    """A position as a unit vector."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def _dot(a: Column, b: Column) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _sum(a: Column, s: Column, b: Column, t: Column) -> Column:
    """``s * a + t * b`` for vectors a and b."""
    return F.array(*(s * a[i] + t * b[i] for i in range(3)))


def _angle(a: Column, b: Column) -> Column:
    """The angle between unit vectors; exact for close ones too."""
    gap = _sum(a, F.lit(1.0), b, F.lit(-1.0))
    return 2 * F.asin(F.least(F.sqrt(_dot(gap, gap)) / 2, F.lit(1.0)))


def line_pieces(lines: DataFrame, metres: float) -> DataFrame:
    """Lines cut into great-circle arcs of at most ``metres``.

    ``lines`` has ``line`` (any id) and ``geometry``.  Returns ``line``, the unit vectors ``start`` and ``end`` of each
    piece, and ``lon`` and ``lat`` of its middle.  Nothing joins the parts of a multi-line.
    """
    part = F.filter("part", lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    rest = F.greatest(F.size("part") - 1, F.lit(0))
    steps = lines.select("line", F.explode("geometry.parts").alias("part")).withColumn("part", part).select(
        "line", F.explode(F.arrays_zip(F.slice("part", 1, rest).alias("a"), F.slice("part", 2, rest).alias("b"))).alias("step"))
    arcs = steps.select("line", _on_sphere(F.col("step.a")[0], F.col("step.a")[1]).alias("a"),
                        _on_sphere(F.col("step.b")[0], F.col("step.b")[1]).alias("b")).withColumn("angle", _angle(F.col("a"), F.col("b")))
    n = F.greatest(F.ceil(F.col("angle") * EARTH_RADIUS_M / metres), F.lit(1))
    cut = arcs.withColumn("n", n).withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))

    def along(k: Column) -> Column:
        share, angle = k / F.col("n"), F.col("angle")
        before = F.when(angle > 0, F.sin((1 - share) * angle) / F.sin(angle)).otherwise(1 - share)
        after = F.when(angle > 0, F.sin(share * angle) / F.sin(angle)).otherwise(share)
        return _sum(F.col("a"), before, F.col("b"), after)

    k = F.col("k")
    middle = cut.select("line", along(k).alias("start"), along(k + 1).alias("end"), along(k + 0.5).alias("m"))
    x, y, z = (F.col("m")[i] for i in range(3))
    return middle.select("line", "start", "end", F.degrees(F.atan2(y, x)).alias("lon"),
                         F.degrees(F.atan2(z, F.hypot(x, y))).alias("lat"))


def _metres_to_arcs(lon: np.ndarray, lat: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of each position to the nearest one on a short arc, given by the unit vectors of its ends."""
    lon, lat = np.radians(lon), np.radians(lat)
    at = np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    arc = end - start
    length2 = (arc * arc).sum(axis=0)
    share = np.clip(((at - start) * arc).sum(axis=0) / np.where(length2 > 0, length2, 1.0), 0.0, 1.0)
    foot = start + share * arc
    gap = at - foot / np.sqrt((foot * foot).sum(axis=0))
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt((gap * gap).sum(axis=0)) / 2, 1.0))


def near_lines(points: DataFrame, lines: DataFrame, metres: float) -> DataFrame:
    """Each point with each line that passes within ``metres`` of it, and the distance to the line's nearest position.

    ``points`` has ``point`` (any id), ``lon`` and ``lat``; ``lines`` has ``line`` and ``geometry``.  Returns ``line``,
    ``point`` and ``distance_m``, one row per pair.  Lines are cut into short pieces, and pieces meet only the points around
    their middle, so neither long lines nor dense towns pair everything with everything.
    """
    # Written first, so that the join reads plain numbers instead of working them out for every copy of a piece.
    pieces = written(line_pieces(lines, metres), "line_pieces")
    near = within_metres(pieces, points.select("point", "lon", "lat"), 1.5 * metres)
    ends = [F.col(f"a.{end}")[i].alias(f"{end}{i}") for end in ("start", "end") for i in range(3)]
    pairs = near.select("a.line", "b.point", "b.lon", "b.lat", *ends)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lon, lat, *arc = (c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])
            distance = _metres_to_arcs(lon, lat, np.array(arc[:3]), np.array(arc[3:]))
            found = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(distance)], ["line", "point", "distance_m"])
            yield found.filter(pa.array(distance <= metres))

    schema = StructType([pairs.schema["line"], pairs.schema["point"], StructField("distance_m", DoubleType())])
    return pairs.mapInArrow(measured, schema).groupBy("line", "point").agg(F.min("distance_m").alias("distance_m"))
