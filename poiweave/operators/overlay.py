"""Union of overlapping geometries: lines split where they meet, boundaries inside other areas dropped, rest chained.

The work is per edge, and a piece of boundary stays if exactly one of its sides lies in an area. Where many areas overlap,
nearly all boundaries lie inside some other area. So the plane is split into ever smaller cells until a cell holds few
edges; cells that one area fills have no outline in them and are left out with all their edges. Edges meet, and sides are
tested, only within the cells that remain. Only the outline itself comes together per group.

Coordinates are rounded to nine decimals (a tenth of a millimetre), and gaps or slivers below a millimetre may close.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions.geometry import GEOMETRY
from poiweave.session import written

DECIMALS = 9
ON_EDGE = 1e-9
ASIDE = 4e-9
SMALLEST_CELL = 1e-4
CELL_EDGES = 24
#: Edges this close to a cell count as in it, so that what touches across a cell's side is found.
MARGIN = 2e-8
#: No rounded coordinate falls on a side of a cell.
ORIGIN = -1000.00000000031831
CELL = ["level", "cx", "cy"]


def _size(level: Column) -> Column:
    return F.lit(SMALLEST_CELL) * F.pow(F.lit(2.0), level)


def box_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Pairs of rows with overlapping boxes (`x0`, `y0`, `x1`, `y1`) that agree in the `on` columns, as structs `l` and `r`.

    A box belongs to the level whose cells are just larger than itself, so it touches at most four of them. Two boxes meet
    in the cells of the larger one's level. Large boxes therefore cost no more cells than small ones.
    """
    def levelled(df: DataFrame, name: str) -> DataFrame:
        extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(SMALLEST_CELL))
        level = F.ceil(F.log2(extent / SMALLEST_CELL)).cast("int")
        return df.select(*on, F.struct(*[c for c in df.columns if c not in on]).alias(name), level.alias("level"))

    a, b = levelled(left, "l"), levelled(right, "r")
    levels = sorted({r.level for r in a.select("level").union(b.select("level")).distinct().collect()})

    def in_cells(df: DataFrame, name: str, from_next: int | None) -> DataFrame:
        """Rows in the cells of their own level, or of every level in use that is `from_next` or more above it."""
        if from_next is not None:
            higher = F.filter(F.lit(levels), lambda x: x >= F.col("level") + from_next)
            df = df.withColumn("level", F.explode(higher))
        for axis in "xy":
            cells = F.sequence(*[F.floor(F.col(f"{name}.{axis}{end}") / _size(F.col("level"))) for end in (0, 1)])
            df = df.withColumn(f"c{axis}", F.explode(cells))
        return df

    cell = ["level", "cx", "cy"]
    met = in_cells(a, "l", None).join(in_cells(b, "r", 0), [*on, *cell]).unionByName(
        in_cells(a, "l", 1).join(in_cells(b, "r", None), [*on, *cell]))
    overlap = (F.col("l.x0") <= F.col("r.x1")) & (F.col("r.x0") <= F.col("l.x1")) & (
        F.col("l.y0") <= F.col("r.y1")) & (F.col("r.y0") <= F.col("l.y1"))
    # Boxes may share several cells; the one with the lower left corner of their overlap counts.
    first = (F.floor(F.greatest("l.x0", "r.x0") / _size(F.col("level"))) == F.col("cx")) & (
        F.floor(F.greatest("l.y0", "r.y0") / _size(F.col("level"))) == F.col("cy"))
    return met.where(overlap & first).select(*on, "l", "r")


def _rounded(parts: Column) -> Column:
    return F.transform(parts, lambda part: F.transform(part, lambda p: F.struct(
        F.round(F.get(p, 0), DECIMALS).alias("x"), F.round(F.get(p, 1), DECIMALS).alias("y"))))


def _edges(parts: Column) -> Column:
    """The edges of all lines or rings, without empty ones."""
    def of_part(part):
        steps = F.when(F.size(part) > 1, F.sequence(F.lit(1), F.size(part) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(steps, lambda i: F.struct(F.get(part, i - 1).alias("a"), F.get(part, i).alias("b")))

    return F.filter(F.flatten(F.transform(parts, of_part)), lambda e: e["a"] != e["b"])


def _crossed(x0: str, y0: str, x: str, y: str) -> str:
    """Whether the way from (x0, y0), first along y and then along x, crosses an odd number of `edges`."""
    up = f"(e.a.x > {x0}) <> (e.b.x > {x0})"
    at_y = f"e.a.y + ({x0} - e.a.x) / (e.b.x - e.a.x) * (e.b.y - e.a.y)"
    across = f"(e.a.y > {y}) <> (e.b.y > {y})"
    at_x = f"e.a.x + ({y} - e.a.y) / (e.b.y - e.a.y) * (e.b.x - e.a.x)"
    return f"""(size(filter(edges, e -> ({up} AND ({at_y} > {y0}) <> ({at_y} > {y}))
        <> ({across} AND ({at_x} > {x0}) <> ({at_x} > {x})))) % 2 = 1)"""


def _split(shapes: DataFrame) -> DataFrame:
    """Shapes dealt out to the cells `cx0` to `cx1` and `cy0` to `cy1` of their `level`, each with its edges there.

    `inside` says whether the position (`px`, `py`) lies in the area; in the result, this is the cell's lower left corner.
    A row without edges is a cell that the area fills.
    """
    half = f"(size / 2 + {MARGIN})"
    near = f"""least(e.a.x, e.b.x) <= x + size + {MARGIN} AND greatest(e.a.x, e.b.x) >= x - {MARGIN}
        AND least(e.a.y, e.b.y) <= y + size + {MARGIN} AND greatest(e.a.y, e.b.y) >= y - {MARGIN}
        AND abs((e.b.x - e.a.x) * (y + size / 2 - e.a.y) - (e.b.y - e.a.y) * (x + size / 2 - e.a.x))
            <= {half} * (abs(e.b.x - e.a.x) + abs(e.b.y - e.a.y))"""
    cells = shapes.withColumn("cx", F.explode(F.sequence("cx0", "cx1"))).withColumn("cy", F.explode(F.sequence("cy0", "cy1")))
    placed = cells.withColumn("size", _size(F.col("level"))).withColumns(
        {"x": F.lit(ORIGIN) + F.col("cx") * F.col("size"), "y": F.lit(ORIGIN) + F.col("cy") * F.col("size")})
    return placed.selectExpr("key", *CELL, "is_area", f"is_area AND inside <> {_crossed('px', 'py', 'x', 'y')} AS inside", "x AS px", "y AS py",
                             f"filter(edges, e -> {near}) AS edges").where("inside OR size(edges) > 0")


def _cells(shapes: DataFrame) -> DataFrame:
    """Shapes (`key`, `is_area`, `edges`) by cell, down to cells of few edges, without the cells that an area fills."""
    ends = "flatten(transform(edges, e -> array(e.a.{0}, e.b.{0})))"
    boxes = shapes.where("size(edges) > 0").selectExpr("*", *[f"array_{m}({ends.format(c)}) AS {c}{i}" for c in "xy" for i, m in enumerate(("min", "max"))])
    extent = F.max(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(SMALLEST_CELL)))
    first = boxes.groupBy("key").agg(F.greatest(F.ceil(F.log2(extent / SMALLEST_CELL)).cast("int") - 2, F.lit(0)).alias("level"))
    reach = {f"c{c}{i}": F.floor((F.col(f"{c}{i}") - ORIGIN) / _size(F.col("level"))) for c in "xy" for i in (0, 1)}
    # One group may hold most shapes: they are dealt out by their own content, not by group.
    open_ = boxes.join(first, "key").withColumns(reach).selectExpr(
        "key", "level", "is_area", "edges", "false AS inside", "x0 - 1 AS px", "y0 - 1 AS py", *reach).repartition(F.xxhash64("edges"))
    found = []
    while True:
        dealt = written(_split(open_), "union")
        state = dealt.groupBy("key", *CELL).agg(F.bool_or(F.size("edges") == 0).alias("filled"), F.sum(F.size("edges")).alias("n"))
        kept = written(dealt.join(state.where("NOT filled"), ["key", *CELL]).withColumn(
            "done", (F.col("n") <= CELL_EDGES) | (F.col("level") == 0)).drop("filled", "n"), "union")
        found.append(kept.where("done").drop("done"))
        rest = kept.where("NOT done")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        inner = [f"c{c} * 2 + {i} AS c{c}{i}" for c in "xy" for i in (0, 1)]
        open_ = rest.selectExpr("key", "level - 1 AS level", "is_area", "edges", "inside", "px", "py", *inner)


def _cuts(edges: DataFrame, on: list[str]) -> DataFrame:
    """(edge, place) wherever an edge meets another one of its cell: crossings, and ends of one edge on the other."""
    l, r = (edges.select(*on, *CELL, F.struct("a", "b").alias(side)) for side in "lr")
    boxes = " AND ".join(f"least({p}.a.{c}, {p}.b.{c}) <= greatest({q}.a.{c}, {q}.b.{c})" for c in "xy" for p, q in ("lr", "rl"))
    pairs = l.join(r, [*on, *CELL]).where(f"(l.a < r.a OR (l.a = r.a AND l.b < r.b)) AND {boxes}")

    def near(p: str, e: str) -> str:
        """Whether p lies on edge e, away from its ends."""
        along = f"(({p}.x - {e}.a.x) * ({e}.b.x - {e}.a.x) + ({p}.y - {e}.a.y) * ({e}.b.y - {e}.a.y))"
        square = f"(pow({e}.b.x - {e}.a.x, 2) + pow({e}.b.y - {e}.a.y, 2))"
        off = f"abs(({e}.b.x - {e}.a.x) * ({p}.y - {e}.a.y) - ({e}.b.y - {e}.a.y) * ({p}.x - {e}.a.x))"
        return f"({p} <> {e}.a AND {p} <> {e}.b AND {along} > 0 AND {along} < {square} AND {off} <= {ON_EDGE} * sqrt({square}))"

    def side(p: str, e: str) -> str:
        return f"sign(({e}.b.x - {e}.a.x) * ({p}.y - {e}.a.y) - ({e}.b.y - {e}.a.y) * ({p}.x - {e}.a.x))"

    touch = {"l": [(p, near(p, "l")) for p in ("r.a", "r.b")], "r": [(p, near(p, "r")) for p in ("l.a", "l.b")]}
    touches = " OR ".join(test for tests in touch.values() for _, test in tests)
    crosses = f"NOT ({touches}) AND {side('r.a', 'l')} * {side('r.b', 'l')} < 0 AND {side('l.a', 'r')} * {side('l.b', 'r')} < 0"
    turn = "((l.b.x - l.a.x) * (r.b.y - r.a.y) - (l.b.y - l.a.y) * (r.b.x - r.a.x))"
    share = f"(((r.a.x - l.a.x) * (r.b.y - r.a.y) - (r.a.y - l.a.y) * (r.b.x - r.a.x)) / {turn})"
    crossing = ", ".join(f"'{c}', round(l.a.{c} + {share} * (l.b.{c} - l.a.{c}), {DECIMALS})" for c in "xy")
    found = [f"if({crosses}, named_struct('a', {e}.a, 'b', {e}.b, 'cut', named_struct({crossing})), null)" for e in "lr"]
    found += [f"if({test}, named_struct('a', {e}.a, 'b', {e}.b, 'cut', {p}), null)" for e, tests in touch.items() for p, test in tests]
    return pairs.select(*on, F.expr(f"inline(filter(array({', '.join(found)}), x -> x IS NOT NULL))"))


def _pieces(edges: DataFrame, on: list[str]) -> DataFrame:
    """Edges, given by cell, cut wherever they meet others; a piece that several edges share is one row, from its smaller end."""
    cuts = _cuts(edges, on).groupBy(*on, "a", "b").agg(F.collect_set("cut").alias("cuts"))
    along = "(p.x - a.x) * (b.x - a.x) + (p.y - a.y) * (b.y - a.y)"
    ordered = F.expr(f"transform(array_sort(transform(cuts, p -> struct({along} AS at, p AS p))), q -> q.p)")
    stops = F.concat(F.array("a"), F.coalesce(ordered, F.array().cast("array<struct<x: double, y: double>>")), F.array("b"))
    whole = edges.groupBy(*on, "a", "b").agg(F.bool_and("is_line").alias("is_line"))
    steps = whole.join(cuts, [*on, "a", "b"], "left").select(*on, "is_line", stops.alias("stops")).select(
        *on, "is_line", F.explode(F.expr("transform(sequence(1, size(stops) - 1), i -> struct(stops[i - 1] AS p, stops[i] AS q))")).alias("s"))
    return steps.where("s.p <> s.q").groupBy(*on, F.least("s.p", "s.q").alias("a"), F.greatest("s.p", "s.q").alias("b")).agg(
        F.bool_and("is_line").alias("is_line"))


def outline_rings(edges: list[tuple]) -> list[list[tuple]]:
    """Closed rings of directed edges; a loop that returns to a position it already passed is a ring of its own."""
    following = defaultdict(list)
    for a, b in sorted(edges):
        following[a].append(b)
    rings = []
    for start in list(following):
        while following[start]:
            path, at = [start], {start: 0}
            while following[path[-1]]:
                place = following[path[-1]].pop()
                if place in at:
                    loop = path[at[place] :]
                    rings.append([*loop, place])
                    for p in loop[1:]:
                        del at[p]
                    path = path[: at[place] + 1]
                else:
                    at[place] = len(path)
                    path.append(place)
    return [r for r in rings if len(r) > 3]


def chained_lines(edges: list[tuple]) -> list[list[tuple]]:
    """Lines joined from edges at every position where exactly two meet."""
    beside = defaultdict(set)
    for a, b in edges:
        beside[a].add(b)
        beside[b].add(a)
    joints = {p for p in beside if len(beside[p]) == 2}
    lines = []
    # Lines first start where they must end; what is left then are closed loops.
    for start in [*sorted(beside.keys() - joints), *sorted(joints)]:
        while beside[start]:
            line = [start]
            while beside[line[-1]]:
                a, b = line[-1], min(beside[line[-1]])
                beside[a].discard(b)
                beside[b].discard(a)
                line.append(b)
                if b not in joints or b == start:
                    break
            lines.append(line)
    return lines


def _area(ring: list[tuple]) -> float:
    x0, y0 = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring[:-1], ring[1:], strict=True)) / 2


def _holds(ring: list[tuple], hole: list[tuple]) -> bool:
    """Whether a ring encloses a hole, judged by the middle of one of the hole's edges that isn't on the ring."""
    own = {frozenset(e) for e in zip(ring[:-1], ring[1:], strict=True)}
    a, b = next(((a, b) for a, b in zip(hole[:-1], hole[1:], strict=True) if frozenset((a, b)) not in own), hole[:2])
    x, y = (a[0] + b[0]) / 2, (a[1] + b[1]) / 2
    return sum((p[1] > y) != (q[1] > y) and x < p[0] + (y - p[1]) / (q[1] - p[1]) * (q[0] - p[0])
               for p, q in zip(ring[:-1], ring[1:], strict=True)) % 2 == 1


def _assembled(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One group's outline as at most three geometries: areas, lines and points."""
    places = {kind: [((a, b), (c, d)) for a, b, c, d in part[["ax", "ay", "bx", "by"]].itertuples(index=False)]
              for kind, part in rows.groupby("kind")}
    out = []
    rings = outline_rings(places.get("area", []))
    outers = sorted((r for r in rings if _area(r) > 0), key=_area)
    sizes = np.array([_area(r) for r in outers])
    low, high = (np.array([m(r, axis=0) for r in outers]).reshape(-1, 2) for m in (np.min, np.max))
    holes = defaultdict(list)
    for hole in (r for r in rings if _area(r) < 0):
        around = (sizes > -_area(hole)) & (low <= np.max(hole, axis=0)).all(axis=1) & (high >= np.min(hole, axis=0)).all(axis=1)
        holes[next((i for i in np.flatnonzero(around).tolist() if _holds(outers[i], hole)), -1)].append(hole)
    parts = [ring for i, outer in enumerate(outers) for ring in (outer, *holes[i])]
    if outers:
        out.append(("Polygon" if len(outers) == 1 else "MultiPolygon", parts))
    lines = chained_lines(places.get("line", []))
    if lines:
        out.append(("LineString" if len(lines) == 1 else "MultiLineString", lines))
    points = sorted(a for a, _ in places.get("point", []))
    if points:
        out.append(("Point" if len(points) == 1 else "MultiPoint", [points]))
    shapes = [{"type": kind, "parts": [[list(p) for p in part] for part in parts]} for kind, parts in out]
    return pd.DataFrame([[*key, shapes]])


def union_geometries(features: DataFrame, on: list[str]) -> DataFrame:
    """The union of all geometries of each group, as `geometries`: at most one area, one line and one point geometry.

    `features` has `geometry` and the `on` columns. Overlapping areas become one outline with its holes; areas apart make a
    MultiPolygon. Lines and points inside or on the edge of an area belong to it. Lines are split where they cross, and a
    stretch that several share counts once. Groups without any geometry have no row. A group's result is one value, so its
    outline, not its members, has to fit in one task. Null group values form one group, as in `groupBy`.
    """
    packed = features.where("geometry IS NOT NULL").select(F.struct(*on).alias("group"), "geometry.type", _rounded(F.col("geometry.parts")).alias("parts"))
    parts = written(packed.withColumn("key", F.to_json("group", {"ignoreNullFields": "false"})).distinct(), "union")
    group, keyed = ["key"], parts.select("key", "type", "parts")
    is_area, is_point = F.col("type").isin("Polygon", "MultiPolygon"), F.col("type").isin("Point", "MultiPoint")
    closed = F.transform("parts", lambda r: F.when(F.get(r, 0) != F.element_at(r, -1), F.concat(r, F.slice(r, 1, 1))).otherwise(r))
    areas = keyed.where(is_area).select("key", F.filter(closed, lambda r: F.size(r) > 3).alias("parts")).distinct()
    lines = keyed.where(~is_area & ~is_point).select("key", "parts")
    points = keyed.where(is_point).select("key", F.explode(F.flatten("parts")).alias("a")).distinct()
    cells = written(_cells(areas.select("key", F.lit(True).alias("is_area"), _edges(F.col("parts")).alias("edges")).union(
        lines.select("key", F.lit(False), _edges(F.col("parts")))).union(
        points.select("key", F.lit(False), F.array(F.struct("a", F.col("a").alias("b")))))), "union")
    edges = cells.select("key", *CELL, "is_area", F.explode("edges").alias("e")).where("e.a <> e.b").groupBy(
        "key", *CELL, F.least("e.a", "e.b").alias("a"), F.greatest("e.a", "e.b").alias("b")).agg(F.bool_and(~F.col("is_area")).alias("is_line"))
    pieces = written(_pieces(written(edges, "union"), group), "union")
    apart = points.join(pieces.select("key", F.explode(F.array("a", "b")).alias("a")), ["key", "a"], "left_anti")
    pieces = pieces.unionByName(apart.select("key", "a", F.col("a").alias("b"), F.lit(None).cast("boolean").alias("is_line")))

    # A probe stands on each side of a piece; a point is its own probe. Pieces in no cell lie inside an area.
    length = "greatest(sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)), 1e-300)"
    probes = pieces.selectExpr("*", "(a.x + b.x) / 2 AS x", "(a.y + b.y) / 2 AS y", f"(b.x - a.x) / {length} * {ASIDE} AS dx", f"(b.y - a.y) / {length} * {ASIDE} AS dy")
    levels = sorted(r.level for r in cells.select("level").distinct().collect())
    located = probes.withColumn("level", F.explode(F.lit(levels))).withColumns(
        {f"c{c}": F.floor((F.col(c) - ORIGIN) / _size(F.col("level"))) for c in "xy"})
    sides = located.join(cells, ["key", *CELL]).groupBy("key", "a", "b").agg(
        F.first("is_line").alias("is_line"),
        *[F.bool_or(F.expr(f"is_area AND inside <> {_crossed('px', 'py', *at)}")).alias(side)
          for side, at in (("left", ("(x - dy)", "(y + dx)")), ("right", ("(x + dy)", "(y - dx)")))])
    # The area lies to the left of every edge of its outline.
    kept = sides.where("left <> right OR NOT left AND coalesce(is_line, true)").selectExpr(
        "key", "CASE WHEN left <> right THEN 'area' WHEN is_line THEN 'line' ELSE 'point' END AS kind",
        "if(right, b, a) AS a", "if(right, a, b) AS b").selectExpr("key", "kind", "a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by")
    shapes = kept.groupBy("key").applyInPandas(_assembled, f"key STRING, geometries ARRAY<{GEOMETRY}>")
    names = parts.groupBy("key").agg(F.first("group").alias("group"))
    return names.join(shapes, "key").select("group.*", "geometries")
