"""Jobs over published features, compared with brute-force SQL and plain readings of the rules."""

from __future__ import annotations

import json
from poiweave.operators.spatial import within_metres
from poiweave.plans import feeds, osm


def test_neighbours_meet_across_the_date_line_and_at_the_pole(spark):
    a = spark.createDataFrame([(1, 179.9999, 0.0), (2, 10.0, 89.9999), (3, None, None)], "id INT, lon DOUBLE, lat DOUBLE")
    b = spark.createDataFrame([(4, -179.9999, 0.0), (5, -170.0, 89.9999), (6, 179.9, 0.0)], "id INT, lon DOUBLE, lat DOUBLE")
    assert {(r.a.id, r.b.id) for r in within_metres(a, b, 100.0).collect()} == {(1, 4), (2, 5)}


def _rules(sidecars):
    """Types and enum values of each top-level key over all schemas."""
    types, enums = {}, {}
    for row in sidecars:
        for bag, schema in (("tags", row.tags_schema), ("natives", row.natives_schema)):
            for key, rule in json.loads(schema or "{}").get("properties", {}).items():
                types.setdefault((bag, key), set()).add(rule["type"])
                enums.setdefault((bag, key), set()).update(rule.get("enum", []) + rule.get("items", {}).get("enum", []))
    return types, enums


def _json_types(value):
    if isinstance(value, bool):
        return {"boolean"}
    if isinstance(value, int):
        return {"integer", "number"}
    return {{float: "number", str: "string", list: "array", dict: "object"}[type(value)]}


def test_branch_layers_count_the_elements_of_kept_leaves(spark, sf001, tmp_path):
    kept = {r.layer: r.n_elements for r in osm.taxonomy_branch_layers(spark, sf001, str(tmp_path)).collect()}
    assert "amenity-restaurant" in kept and "amenity-restaurant-pizzeria" in kept
    assert all(x.startswith(("hosting-", "amenity-cafe", "amenity-restaurant", "culture-museum")) for x in kept)
    every = {r.layer: r["count"] for r in osm.classify_rows(spark, sf001).groupBy("layer").count().collect()}
    assert kept == {layer: every.get(layer, 0) for layer in kept}


def test_detail_links_fill_each_language(spark, sf01):
    links = feeds.detail_link_rows(spark, sf01).collect()
    assert len({(r.feed, r.id, r.locale) for r in links}) == len(links)
    treks = [r for r in links if r.feed == feeds.TREK_FEED]
    assert {r.locale for r in treks} > {"fr-FR"} and all(r.url.startswith("https://trek.example.org/") for r in treks)
