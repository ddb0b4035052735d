"""Jobs for visitors, compared with brute force over the same tables and on small made-up shapes."""

from __future__ import annotations

import math

from oracle import duck, same
from poiweave.operators.spatial import count_inside, near_lines
from poiweave.plans import places, visits

RADIUS = 6371000.0


def _unit(p):
    lon, lat = math.radians(p[0]), math.radians(p[1])
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _angle(u, v):
    return 2 * math.asin(min(1.0, math.dist(u, v) / 2))


def _to_arc(p, a, b):
    """Distance from a position to a great-circle arc, from the arc's plane."""
    p, a, b = _unit(p), _unit(a), _unit(b)
    ends = min(_angle(p, a), _angle(p, b))
    n = (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])
    size = math.hypot(*n)
    if size == 0:
        return RADIUS * ends
    n = tuple(x / size for x in n)
    off = sum(x * y for x, y in zip(p, n))
    foot = tuple(x - off * y for x, y in zip(p, n))
    foot = tuple(x / math.hypot(*foot) for x in foot)
    inside = _angle(a, foot) + _angle(foot, b) <= _angle(a, b) + 1e-12
    return RADIUS * (min(ends, abs(math.asin(off))) if inside else ends)


def _to_line(p, parts):
    return min(_to_arc(p, a, b) for part in parts for a, b in zip(part, part[1:]))


def test_lines_near_points(spark):
    """Made-up lines: long, across the date line, past the pole, with a repeated vertex, and with a gap."""
    lines = {1: [[[0.0, 45.0], [3.0, 45.0]]], 2: [[[179.9, 10.0], [-179.9, 10.0]]], 3: [[[10.0, 89.99], [-170.0, 89.99]]],
             4: [[[5.0, 50.0], [5.0, 50.0], [5.001, 50.0, 12.0]]], 5: [[[7.0, 40.0], [7.01, 40.0]], [[7.05, 40.0], [7.06, 40.0]]],
             6: [[[0.0, 45.0]]], 7: []}
    points = {1: (1.5, 45.01), 2: (1.5, 45.0), 3: (180.0, 10.001), 4: (100.0, 89.9999), 5: (5.0005, 50.003), 6: (7.03, 40.0),
              7: (7.0, 40.004), 8: (3.006, 45.0), 9: (None, 1.0)}
    found = near_lines(
        spark.createDataFrame([(i, *p) for i, p in points.items()], "point INT, lon DOUBLE, lat DOUBLE"),
        spark.createDataFrame([(i, ("LineString", p)) for i, p in lines.items()],
                              "line INT, geometry STRUCT<type: STRING, parts: ARRAY<ARRAY<ARRAY<DOUBLE>>>>"), 500.0).collect()
    wanted = {(i, j): _to_line(p, parts) for i, parts in lines.items() if i < 6 for j, p in points.items() if j < 9}
    wanted = {k: d for k, d in wanted.items() if d <= 500}
    assert {(r.line, r.point) for r in found} == set(wanted) >= {(2, 3), (3, 4), (4, 5), (5, 7), (1, 8)}
    assert all(abs(r.distance_m - wanted[r.line, r.point]) < 1e-3 for r in found)


def test_event_calendar_matches_sql(spark, sf01):
    found = visits.event_calendar(spark, sf01).collect()
    assert {r.source == "tour_records" for r in found} == {True, False}
    assert same(found, duck(sf01, visits.EVENT_CALENDAR_SQL, ["feed_pages", "tour_records"]))


def test_distance_to_lines_is_not_worked_out_over_and_over(spark):
    """The search reads each pair's numbers once: copies of the formulas would make its plan many times as long."""
    points = spark.createDataFrame([(1, 1.0, 2.0)], "point INT, lon DOUBLE, lat DOUBLE")
    lines = spark.createDataFrame([(1, ("LineString", [[[1.0, 2.0], [1.1, 2.0]]]))],
                                  "line INT, geometry STRUCT<type: STRING, parts: ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    assert len(near_lines(points, lines, 500.0)._jdf.queryExecution().optimizedPlan().toString()) < 10_000


def test_things_inside_areas_count_once_over_several_cells(spark):
    """Made-up squares: one over four cells with a thing that has spots in two of them, and one that doesn't count its own thing."""
    square = lambda x, y, size: [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    areas = spark.createDataFrame([("a", square(0.5, 0.5, 1.0), None), ("b", square(0.0, 0.0, 0.9), 2), ("c", square(5.0, 5.0, 1.0), 1)],
                                  "area STRING, ring ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>, own BIGINT")
    spots = spark.createDataFrame([(1, "x", 0.8, 0.8), (1, "x", 1.2, 1.2), (1, "x", 0.7, 0.7), (2, "x", 0.6, 0.6), (2, "x", 0.65, 0.6), (3, "y", 1.4, 0.6),
                                   (4, "y", 3.0, 3.0)], "thing BIGINT, kind STRING, lon DOUBLE, lat DOUBLE")
    found = {(r.area, r.kind): r.n for r in count_inside(spots, areas, 1.0).collect()}
    assert found == {("a", "x"): 2, ("a", "y"): 1, ("b", "x"): 1}
