from __future__ import annotations

from datetime import datetime

from poiweave.plans import osm, refresh, tourism
from poiweave.sources.layers import published_manifest, write_layers


def test_cache_reuses_fresh_entries_and_recomputes_stale_ones(spark, sf001, tmp_path):
    cache = str(tmp_path / "cache")
    first = refresh.enrichment_cache_refresh(spark, sf001, cache_dir=cache, as_of="2025-06-01T00:00:00")
    n = first.count()
    assert n > 0 and first.where("cached").count() == 0
    again = refresh.enrichment_cache_refresh(spark, sf001, cache_dir=cache, as_of="2025-06-10T00:00:00")
    assert again.count() == n and again.where("cached").count() == n
    later = refresh.enrichment_cache_refresh(spark, sf001, cache_dir=cache, as_of="2026-01-01T00:00:00", ttl_days=30)
    assert later.count() == n and later.where("cached").count() == 0
    other = refresh.enrichment_cache_refresh(spark, sf001, cache_dir=cache, as_of="2026-01-02T00:00:00",
                                             max_distance=200.0)
    assert other.where("cached").count() == 0


def test_full_refresh_switches_the_pointer(spark, sf001, tmp_path):
    out = str(tmp_path / "project")
    a = refresh.project_refresh(spark, sf001, out_dir=out).collect()
    run_a = refresh.current_run(spark, out)
    b = refresh.project_refresh(spark, sf001, out_dir=out).collect()
    run_b = refresh.current_run(spark, out)
    assert run_a != run_b and run_a.startswith("runs/") and run_b.startswith("runs/")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert {r.job for r in a} >= {"littoral", "osm", "syndication"}


def test_partial_refresh_leaves_other_layers_alone(spark, sf001, tmp_path):
    path = f"{tmp_path}/osm"
    osm.osm_poi_layers(spark, sf001, out_dir=str(tmp_path))
    state = lambda: {r.layer: (r.n_features, r.run) for r in published_manifest(spark, path).collect()}
    before = state()
    refreshed = {r.layer for r in refresh.refresh_osm_layers(spark, sf001, path, prefixes=["hosting-"]).collect()}
    assert refreshed == {name for name in before if name.startswith("hosting-")}
    after = state()
    assert {name: n for name, (n, _) in before.items()} == {name: n for name, (n, _) in after.items()}
    assert {name for name in before if after[name][1] != before[name][1]} == refreshed


def test_tourism_feeds_are_parsed_once_for_their_layers(spark, tmp_path, monkeypatch):
    """One made-up object; its layers come from the written features, not from the landed pages again."""
    body = """{"numFound": 1, "objetsTouristiques": [{"id": 1, "type": "HOTELLERIE", "nom": {"libelleFr": "Hôtel du Port"},
        "gestion": {"dateModification": "2024-01-01T00:00:00+01:00"},
        "localisation": {"geolocalisation": {"geoJson": {"type": "Point", "coordinates": [-0.8, 43.2]}}}}]}"""
    pages = spark.createDataFrame(
        [("apidae/sel-100", 0, "https://feed.example/0", 200, datetime(2024, 1, 2), body)],
        "feed STRING, page_no INT, url STRING, status INT, fetched_at TIMESTAMP, body STRING")
    pages.write.parquet(str(tmp_path / "feed_pages.parquet"))
    given = []

    def publish(features, layers, out):
        given.extend([features, layers])
        return write_layers(features, layers, out)

    monkeypatch.setattr(tourism, "write_layers", publish)
    rows = tourism.tourism_layers(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert [(r.status, r.rows) for r in rows] == [("published", 1)]
    assert not [f for df in given for f in df.inputFiles() if "feed_pages" in f]
