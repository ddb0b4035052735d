"""Enum repair, geometry status and representative points checked against plain-Python readings."""

from __future__ import annotations

import pytest

from poiweave.plans import osm
from poiweave.sources.tables import read_table
from tests.test_osm_tags import fold, split

WHEELCHAIR = {"yes", "no", "limited"}
STARS = {"1", "2", "3", "4", "5", "3S", "4S"}
CUISINE = {"regional", "pizza", "burger", "french", "seafood", "crepe", "italian"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root, spark):
    root = f"{data_root}/{request.param}"
    return root, read_table(spark, root, "osm_elements").collect()


def geometry(e):
    """(type, lines) of an element's first available geometry."""
    if e.lon is not None and e.lat is not None:
        return "Point", [[(e.lon, e.lat)]]
    if e.center is not None and e.center.lon is not None and e.center.lat is not None:
        return "Point", [[(e.center.lon, e.center.lat)]]
    if e.nodes:
        line = [(p.lon, p.lat) for p in e.nodes]
        return ("MultiLineString" if e.elem_type == "relation" else "LineString"), [line]
    return None, None


def test_repair_enums(spark, scale):
    root, raw = scale
    want = []
    for e in raw:
        lists, scalars = split(fold(dict(e.tags)))
        removed = 0
        w, s = scalars.get("wheelchair"), scalars.get("stars")
        removed += (w is not None and w not in WHEELCHAIR) + (s is not None and s not in STARS)
        c = lists.get("cuisine")
        kept = None if c is None else [x for x in c if x in CUISINE]
        removed += 0 if c is None else len(c) - len(kept)
        want.append((e.elem_type, e.elem_id, e.version, w if w in WHEELCHAIR else None,
                     s if s in STARS else None, kept, removed))
    got = [tuple(r) for r in osm.repair_enums_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_geometry_status_and_points(spark, scale):
    root, raw = scale
    statuses, points = [], []
    for e in raw:
        kind = e.tags.get("osm_type") or e.elem_type
        fid = kind[0] + str(e.elem_id)
        t, lines = geometry(e)
        if t is None:
            status, p = "missing", (None, None)
        elif t == "Point":
            status = "null_island" if lines[0][0] == (0.0, 0.0) else "ok"
            p = lines[0][0]
        else:
            status = "malformed" if any(len(x) < 2 for x in lines) else "ok"
            p = lines[0][len(lines[0]) // 2]
        statuses.append((fid, e.version, status))
        points.append((fid, e.version, p[0], p[1]))
    got = [tuple(r) for r in osm.check_geometry_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(statuses, key=repr)
    got = [tuple(r) for r in osm.representative_point_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(points, key=repr)


def test_unknown_value_report(spark, scale):
    root, raw = scale
    counts = {}
    for e in raw:
        lists, scalars = split(fold(dict(e.tags)))
        for key, allowed in (("wheelchair", WHEELCHAIR), ("stars", STARS)):
            v = scalars.get(key)
            if v is not None and v not in allowed:
                counts[(key, v)] = counts.get((key, v), 0) + 1
        for v in lists.get("cuisine") or []:
            if v not in CUISINE:
                counts[("cuisine", v)] = counts.get(("cuisine", v), 0) + 1
    got = [tuple(r) for r in osm.unknown_values_rows(spark, root).collect()]
    assert got == sorted((k, v, n) for (k, v), n in counts.items())
