from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from poiweave.operators.spatial import nearest_within, within_areas


def haversine(lon1, lat1, lon2, lat2, r=6371000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_matches_brute_force(spark):
    # Made-up points: a dense cluster (many targets in one town), sparse ones, far away ones and exact ties.
    rnd = random.Random(7)
    targets = [(i, 1.0 + rnd.uniform(-0.003, 0.003), 45.0 + rnd.uniform(-0.003, 0.003)) for i in range(400)]
    targets += [(1000 + i, rnd.uniform(-5, 5), rnd.uniform(40, 70)) for i in range(300)]
    targets += [(5000, 2.0, 46.0), (5001, 2.0, 46.0)]
    points = [(i, 1.0 + rnd.uniform(-0.01, 0.01), 45.0 + rnd.uniform(-0.01, 0.01)) for i in range(150)]
    points += [(500 + i, rnd.uniform(-5, 5), rnd.uniform(40, 70)) for i in range(150)]
    points += [(900, 2.0, 46.001), (901, 179.9, 0.0)]
    tdf = spark.createDataFrame(targets, "addr_id BIGINT, lon DOUBLE, lat DOUBLE")
    pdf = spark.createDataFrame(points, "pid BIGINT, lon DOUBLE, lat DOUBLE")
    got = {r.pid: (r.addr_id, r.distance_m) for r in nearest_within(pdf, tdf, 500.0, ["pid"]).collect()}
    want = {}
    for pid, x, y in points:
        best = min(((haversine(x, y, tx, ty), tid) for tid, tx, ty in targets), default=None)
        if best and best[0] <= 500.0:
            want[pid] = (best[1], best[0])
    assert set(got) == set(want)
    for pid, (tid, d) in want.items():
        assert got[pid][0] == tid and abs(got[pid][1] - d) < 1e-6
    assert got[900][0] == 5000


def test_within_areas_with_hole_and_missing_area(spark):
    # Made-up square area with a square hole, and a listed area that does not exist.
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]
    areas = spark.createDataFrame(
        [(1, [[{"lon": x, "lat": y} for x, y in outer], [{"lon": x, "lat": y} for x, y in hole]])],
        "area_id BIGINT, rings ARRAY<ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>>")
    pts = spark.createDataFrame([("node", 1, 0.5, 0.5), ("node", 2, 1.5, 1.5), ("node", 3, 5.0, 5.0),
                                 ("way", 1, 3.5, 3.9), ("node", 1, 0.5, 0.5)],
                                "elem_type STRING, elem_id BIGINT, lon DOUBLE, lat DOUBLE")
    got = sorted((r.area_id, r.elem_type, r.elem_id) for r in within_areas(pts, areas, [1, 99]).collect())
    assert got == [(1, "node", 1), (1, "way", 1), (99, None, None)]
