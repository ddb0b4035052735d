"""Taxonomy leaves, rules and translations checked against plain-Python readings of the ontology."""

from __future__ import annotations

import pytest

from poiweave.plans import osm
from poiweave.sources.tables import read_table
from tests.test_osm_selection import parse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def onto(request, data_root, spark):
    root = f"{data_root}/{request.param}"
    return root, read_table(spark, root, "ontology").collect()


def leaf(r):
    return f"{r.super_id}-{r.class_id}" + (f"-{r.subclass_id}" if r.subclass_id is not None else "")


def test_leaves(spark, onto):
    root, rows = onto
    want = {}
    for r in rows:
        name = leaf(r)
        w = want.setdefault(name, {"label_fr": None, "label_en": None, "selectors": [], "extras": set(),
                                   "color": r.color, "icon": r.icon})
        w["label_fr"] = w["label_fr"] or r.label_fr
        w["label_en"] = w["label_en"] or r.label_en
        for s in r.osm_selector or []:
            if s not in w["selectors"]:
                w["selectors"].append(s)
        w["extras"] |= set(r.properties_extra or [])
    got = {x.layer: x for x in osm.taxonomy_leaves_rows(spark, root).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        assert (g.label_fr, g.label_en, g.selectors, g.extras, g.color, g.icon) == (
            w["label_fr"], w["label_en"], w["selectors"], sorted(w["extras"]), w["color"], w["icon"]), name


def test_rules(spark, onto):
    root, rows = onto
    keys, enums = set(), {}
    for r in rows:
        for s in r.osm_selector or []:
            for key, op, value in parse(s):
                if op in ("has", "=", "~"):
                    keys.add(key)
                if op == "=":
                    enums.setdefault(key, set()).add(value)
        keys |= set(r.properties_extra or [])
    want = sorted((k, "string", sorted(enums[k]) if k in enums else None) for k in keys)
    got = sorted(tuple(x) for x in osm.taxonomy_rules_rows(spark, root).collect())
    assert got == want


def test_translations(spark, onto):
    root, rows = onto
    order = sorted(rows, key=lambda r: (r.super_id, r.class_id, r.subclass_id is not None, r.subclass_id or ""))
    want = {}
    for r in order:
        for s in r.osm_selector or []:
            conds = [c for c in parse(s) if c[0] not in ("name", "access", "ref")]
            if len(conds) == 1 and conds[0][1] == "=":
                key, _, value = conds[0]
                for locale, text in (("fr-FR", r.label_fr), ("en-US", r.label_en)):
                    if text is not None:
                        want[(key, value, locale)] = text
    got = {(x.key, x.value, x.locale): x.text for x in osm.taxonomy_translations_rows(spark, root).collect()}
    assert got == want
