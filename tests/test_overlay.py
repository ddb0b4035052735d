"""Unions of geometries against membership tests of many positions."""

from __future__ import annotations

import random

import pytest

from poiweave.functions.geometry import GEOMETRY
from poiweave.operators.overlay import _area, _cells, box_pairs, chained_lines, union_geometries

SCHEMA = f"g STRING, geometry {GEOMETRY}"


def _square(x, y, size=1.0, turned=False):
    x, y = float(x), float(y)
    ring = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return ring[::-1] if turned else ring


def _union(spark, *shapes):
    rows = [("g", {"type": t, "parts": parts}) for t, parts in shapes]
    found = union_geometries(spark.createDataFrame(rows, SCHEMA), ["g"]).collect()
    return {s.type: s.parts for r in found for s in r.geometries}


def _in_rings(rings, x, y):
    odd = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:], strict=True):
            odd += (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
    return odd % 2 == 1


def test_squares(spark):
    two = _union(spark, ("Polygon", [_square(0, 0)]), ("Polygon", [_square(0.5, 0.5, turned=True)]))
    assert list(two) == ["Polygon"] and len(two["Polygon"]) == 1 and len(two["Polygon"][0]) == 9
    assert _area([tuple(p) for p in two["Polygon"][0]]) == pytest.approx(1.75)
    apart = _union(spark, ("Polygon", [_square(0, 0)]), ("Polygon", [_square(5, 5)]), ("Polygon", [_square(0, 0)]))
    assert list(apart) == ["MultiPolygon"] and len(apart["MultiPolygon"]) == 2
    side = _union(spark, ("Polygon", [_square(0, 0)]), ("Polygon", [_square(1, 0)]), ("Polygon", [_square(0.2, 0.2, 0.1)]))
    assert list(side) == ["Polygon"] and _area([tuple(p) for p in side["Polygon"][0]]) == pytest.approx(2.0)


def test_a_ring_of_squares_leaves_a_hole(spark):
    ring = [("Polygon", [_square(x, y, 1.2)]) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    (outer, hole), = _union(spark, *ring).values()
    assert _area([tuple(p) for p in outer]) == pytest.approx(3.2**2) and _area([tuple(p) for p in hole]) == pytest.approx(-(0.8**2))


def test_lines_and_points_outside_areas_stay(spark):
    found = _union(
        spark, ("Polygon", [_square(0, 0)]), ("LineString", [[[0.5, 0.5], [2.5, 0.5]]]), ("LineString", [[[2.0, 0.5], [2.5, 0.5]]]),
        ("LineString", [[[2.0, 0.0], [2.0, 1.0]]]), ("Point", [[[0.5, 0.1]]]), ("Point", [[[9.0, 9.0]]]), ("Point", [[[2.0, 1.0]]]))
    assert found["Point"] == [[[9.0, 9.0]]] and len(found["Polygon"]) == 1
    assert sorted(sorted(line) for line in found["MultiLineString"]) == [
        [[1.0, 0.5], [2.0, 0.5]], [[2.0, 0.0], [2.0, 0.5]], [[2.0, 0.5], [2.0, 1.0]], [[2.0, 0.5], [2.5, 0.5]]]


def test_union_holds_the_same_positions_as_its_members(spark):
    """Made-up triangles and squares with holes in three groups, one of them without a name."""
    rng = random.Random(1)
    corner = lambda: [rng.uniform(0, 10), rng.uniform(0, 10)]
    rows = []
    for i in range(90):
        x, y = corner()
        a, b, c = [x, y], [x + rng.uniform(0, 2), y + rng.uniform(-1, 1)], [x + rng.uniform(-1, 1), y + rng.uniform(0.5, 2)]
        rings = [[a, b, c, a]] if i % 3 else [_square(x, y, 2.0), _square(x + 0.5, y + 0.5, 1.0, turned=True)]
        rows.append((["a", "b", None][i // 30], {"type": "Polygon", "parts": rings}))
    rows += [("a", None), ("c", None), ("a", {"type": "Polygon", "parts": [[[1.0, 1.0]]]})]
    found = {r.g: r.geometries for r in union_geometries(spark.createDataFrame(rows, SCHEMA), ["g"]).collect()}
    assert set(found) == {"a", "b", None}
    for group, shapes in found.items():
        members = [g["parts"] for name, g in rows if name == group and g]
        for _ in range(1500):
            x, y = corner()
            assert _in_rings(shapes[0].parts, x, y) == any(_in_rings(m, x, y) for m in members)


def test_edges_inside_a_heap_of_areas_are_left_out(spark):
    """2,000 squares over each other: nearly every edge crosses hundreds of others, but few come near the outline."""
    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        x, y = rng.random(), rng.random()
        corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)]
        rows.append(("g", True, [{"a": dict(zip("xy", a)), "b": dict(zip("xy", b))} for a, b in zip(corners, corners[1:] + corners[:1], strict=True)]))
    place = "STRUCT<x: DOUBLE, y: DOUBLE>"
    cells = _cells(spark.createDataFrame(rows, f"key STRING, is_area BOOLEAN, edges ARRAY<STRUCT<a: {place}, b: {place}>>"))
    in_cell = [r.n for r in cells.selectExpr("key", "level", "cx", "cy", "size(edges) AS n").groupBy("key", "level", "cx", "cy").agg({"n": "sum"}).toDF(
        "key", "level", "cx", "cy", "n").collect()]
    assert sum(n * n for n in in_cell) < 40 * len(rows)
    (shape,) = _union(spark, *[("Polygon", [_square(r[2][0]["a"]["x"], r[2][0]["a"]["y"])]) for r in rows]).values()
    xs, ys = [p[0] for p in shape[0]], [p[1] for p in shape[0]]
    assert min(xs) == pytest.approx(min(r[2][0]["a"]["x"] for r in rows), abs=1e-8)
    assert max(ys) == pytest.approx(max(r[2][0]["a"]["y"] for r in rows) + 1, abs=1e-8)


def test_lines_chain_through_joints():
    p = [(0.0, float(i)) for i in range(6)]
    assert chained_lines([(p[0], p[1]), (p[1], p[2])]) == [[p[0], p[1], p[2]]]
    loop = [(p[0], p[1]), (p[1], (1.0, 1.0)), (p[0], (1.0, 1.0))]
    assert len(chained_lines(loop)) == 1 and len(chained_lines(loop)[0]) == 4
    assert len(chained_lines([(p[0], p[1]), (p[1], p[2]), (p[1], (1.0, 1.0))])) == 3


def test_boxes_of_all_sizes_meet_once(spark):
    rng = random.Random(2)
    rows = []
    for i in range(200):
        x, y, size = rng.uniform(-5, 5), rng.uniform(-5, 5), rng.choice([0, 1e-5, 0.01, 0.5, 4])
        rows.append((i, i % 2, x, y, x + size * rng.random(), y + float(size)))
    boxes = spark.createDataFrame(rows, "i INT, g INT, x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE")
    found = sorted((r.l.i, r.r.i) for r in box_pairs(boxes, boxes, ["g"]).collect())
    meet = lambda a, b: a[1] == b[1] and a[2] <= b[4] and b[2] <= a[4] and a[3] <= b[5] and b[3] <= a[5]
    assert found == sorted((a[0], b[0]) for a in rows for b in rows if meet(a, b))
