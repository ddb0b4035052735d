from __future__ import annotations

import re

import pytest

from poiweave.plans import osm
from poiweave.sources.tables import read_table
from tests.oracle import duck, same

COND = re.compile(r'\[(!?)"([^"]+)"(?:(!=|=|!~|~)"((?:[^"\\]|\\.)*)")?\]')


def parse(selector):
    """Conditions of a selector as (key, op, value), op one of has, not_has, =, !=, ~, !~."""
    out = []
    for neg, key, op, value in COND.findall(selector):
        if op:
            out.append((key, op, value))
        else:
            out.append((key, "not_has" if neg else "has", None))
    return out


def holds(tags, cond):
    key, op, value = cond
    v = tags.get(key)
    if op == "has":
        return v is not None
    if op == "not_has":
        return v is None
    if op == "=":
        return v == value
    if op == "!=":
        return v is None or v != value
    if op == "~":
        return v is not None and re.search(value, v) is not None
    return v is None or re.search(value, v) is None


def brute_classify(spark, root):
    leaves = {}
    for r in read_table(spark, root, "ontology").collect():
        name = f"{r.super_id}-{r.class_id}" + (f"-{r.subclass_id}" if r.subclass_id is not None else "")
        leaves.setdefault(name, []).extend(r.osm_selector or [])
    out = set()
    for e in read_table(spark, root, "osm_elements").collect():
        tags = dict(e.tags)
        for layer, selectors in leaves.items():
            if any(parse(s) and all(holds(tags, c) for c in parse(s)) for s in selectors):
                out.add((layer, e.elem_type, e.elem_id))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classify_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = sorted(tuple(r) for r in osm.classify_rows(spark, root).collect())
    assert got == brute_classify(spark, root)


def ray_inside(x, y, rings):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            a, b = ring[i], ring[(i + 1) % n]
            if (a.lat > y) != (b.lat > y) and x < (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat) + a.lon:
                inside = not inside
    return inside


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_within_areas_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    areas = {a.area_id: a for a in read_table(spark, root, "admin_areas").collect()}
    listed = [a for a, r in areas.items() if r.admin_level == 6] + [osm.MISSING_AREA]
    want = set()
    for e in read_table(spark, root, "osm_elements").collect():
        if e.lon is not None and e.lat is not None:
            x, y = e.lon, e.lat
        elif e.center is not None and e.center.lon is not None and e.center.lat is not None:
            x, y = e.center.lon, e.center.lat
        else:
            continue
        for a in listed:
            if a in areas and ray_inside(x, y, areas[a].rings):
                want.add((a, e.elem_type, e.elem_id))
    want |= {(a, None, None) for a in listed if a not in areas}
    got = {tuple(r) for r in osm.within_areas_rows(spark, root).collect()}
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_filters_match_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert same(osm.exclude_rows_rows(spark, root).collect(), duck(root, osm.EXCLUDE_ROWS_SQL, ["osm_elements"]))
    assert same(osm.filter_by_values_rows(spark, root).collect(),
                duck(root, osm.FILTER_BY_VALUES_SQL, ["osm_elements"]))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_select_and_append_layers(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = brute_classify(spark, root)
    selected = sorted(r for r in rows if r[0].startswith("hosting-") or r[0] == "culture-museum")
    assert sorted(tuple(r) for r in osm.select_layers_rows(spark, root).collect()) == selected
    feeds = {"food": ["amenity-restaurant", "amenity-restaurant-pizzeria", "amenity-cafe"],
             "eat-out": ["amenity-restaurant"]}
    appended = sorted((out, layer, t, i) for out, srcs in feeds.items() for layer, t, i in rows if layer in srcs)
    assert sorted(tuple(r) for r in osm.append_layers_rows(spark, root).collect()) == appended
