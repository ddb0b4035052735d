from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from poiweave.plans import feeds
from poiweave.sources.tables import SCHEMAS, read_table
from poiweave.streaming.landing import land_batch, land_pages_now, landed_records, start_landing

ENVELOPES = {"apidae/": "objetsTouristiques", "openagenda/": "events", "geotrek/": "results",
             "tourism-system/playlist-": "data"}


def canon(v):
    """JSON value with integral floats as ints, so parsers that print 1.0 as 1 compare equal."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, list):
        return [canon(x) for x in v]
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    return v


def brute_ingest(pages):
    """Earliest good fetch per page, then the first occurrence of each distinct record per feed."""
    good = {}
    for p in pages:
        key = next((k for k in ENVELOPES if p.feed.startswith(k)), None)
        if key is None or p.feed == "tourism-system/thesaurus" or p.status != 200:
            continue
        try:
            recs = json.loads(p.body)[ENVELOPES[key]]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(recs, list):
            continue
        k = (p.feed, p.page_no)
        if k not in good or p.fetched_at < good[k][0]:
            good[k] = (p.fetched_at, recs)
    first = {}
    for (feed, page_no), (fetched, recs) in good.items():
        for pos, r in enumerate(recs):
            text = json.dumps(canon(r), sort_keys=True)
            k = (feed, text)
            if k not in first or (page_no, pos, fetched) < first[k]:
                first[k] = (page_no, pos, fetched)
    return sorted((feed, v[0], v[1], text) for (feed, text), v in first.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_ingest_matches_brute_force(spark, data_root, scale, tmp_path):
    root = f"{data_root}/{scale}"
    got = feeds.feed_page_ingest(spark, root, out_dir=str(tmp_path)).collect()
    got = sorted((r.feed, r.page_no, r.pos, json.dumps(canon(json.loads(r.record_json)), sort_keys=True))
                 for r in got)
    assert got == brute_ingest(read_table(spark, root, "feed_pages").collect())


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_audit_counts_distinct_records(spark, data_root, scale, tmp_path):
    root = f"{data_root}/{scale}"
    audit = {r.feed: r for r in feeds.feed_page_audit(spark, root).collect()}
    want = {}
    for feed, *_ in brute_ingest(read_table(spark, root, "feed_pages").collect()):
        want[feed] = want.get(feed, 0) + 1
    assert {f: a.records for f, a in audit.items()} == {f: want.get(f, 0) for f in audit}
    assert all(a.failed_pages == 0 for a in audit.values())
    # Announced totals are the largest over good pages; a feed without one has none.
    envelopes = {"apidae/": "numFound", "openagenda/": "total", "geotrek/": "count"}
    announced, pages, last = {}, {}, {}
    for p in read_table(spark, root, "feed_pages").collect():
        if p.feed in ("gpx", "tourism-system/thesaurus"):
            continue
        pages.setdefault(p.feed, set()).add(p.page_no)
        if p.status != 200:
            continue
        doc = json.loads(p.body)
        field = next((v for k, v in envelopes.items() if p.feed.startswith(k)), None)
        if field is not None and doc.get(field) is not None:
            announced[p.feed] = max(announced.get(p.feed, 0), doc[field])
        if p.feed.startswith("geotrek/") and doc.get("next") is None:
            last[p.feed] = True
    for f, a in audit.items():
        assert a.pages == len(pages[f]) and a.announced == announced.get(f)
        done = a.announced is None or a.records >= a.announced
        assert a.complete == (done and (not f.startswith("geotrek/") or last.get(f, False)))


def test_stream_lands_each_record_once(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.1"
    out = str(tmp_path / "out")
    for checkpoint in ("one", "one", "two"):  # neither a restart nor a new checkpoint may land anything twice
        q = start_landing(spark, root, out, str(tmp_path / checkpoint), files="feed_pages.parquet", available_now=True)
        q.awaitTermination()
    landed = landed_records(spark, out)
    assert landed.count() == landed.select("feed", "digest").distinct().count()
    batch = feeds.feed_page_ingest(spark, root, out_dir=str(tmp_path / "batch"))
    assert landed.select("feed", "record_json").distinct().count() == batch.count()


def test_stream_lands_a_page_table_of_one_file_or_of_several(spark, tmp_path):
    # Made-up agenda pages, one event each.
    pages = spark.createDataFrame([("openagenda/a", n, f"u{n}", 200, None, json.dumps({"total": 4, "events": [{"uid": n}]}))
                                   for n in range(4)], SCHEMAS["feed_pages"]).withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    pages.repartition(3).write.parquet(str(tmp_path / "several/feed_pages.parquet"))
    (tmp_path / "one").mkdir()
    pages.toPandas().to_parquet(tmp_path / "one/feed_pages.parquet", coerce_timestamps="us")
    for root in ("one", "several"):
        landed = land_pages_now(spark, str(tmp_path / root), out_dir=str(tmp_path / f"{root}-out"))
        assert sorted(r.record_json for r in landed.collect()) == [f'{{"uid":{n}}}' for n in range(4)]


def test_late_pages_land_and_repeated_batches_replace_themselves(spark, tmp_path):
    # Made-up agenda pages: the second one arrives a year later with an older fetch time, repeating one event.
    import datetime as dt
    page = lambda number, year, *uids: ("openagenda/a", number, f"u{number}", 200, dt.datetime(year, 1, 1),
                                        json.dumps({"total": 3, "events": [{"uid": u} for u in uids]}))
    table = lambda *rows: spark.createDataFrame(rows, SCHEMAS["feed_pages"])
    out = str(tmp_path)
    land_batch(table(page(0, 2024, 1, 2)), out, "a-0")
    for _ in range(2):
        land_batch(table(page(1, 2020, 2, 3), page(0, 2025, 9)), out, "a-1")
    landed = sorted((r.page_no, r.pos, r.record_json) for r in landed_records(spark, out).collect())
    assert landed == [(0, 0, '{"uid":1}'), (0, 1, '{"uid":2}'), (1, 1, '{"uid":3}')]


def test_treks_first_occurrence_and_difficulty(spark, tmp_path):
    # Made-up landed pages: one trek page fetched twice, a trek republished with other content.
    page = {"count": 3, "next": None, "results": [
        {"id": 1, "name": {"fr": "A"}, "portal": [1], "practice": 2, "published": {"fr": True}, "difficulty": 2,
         "duration": 1.5, "length_2d": 2500.0, "departure_geom": [1.0, 44.0], "update_datetime": "2024-01-01"},
        {"id": 2, "name": {"fr": "B"}, "portal": [2], "practice": 2, "published": {"fr": True}, "difficulty": 4,
         "duration": 2.0, "length_2d": 1000.0, "departure_geom": [1.0, 44.0], "update_datetime": "2024-01-01"},
        {"id": 3, "name": {"fr": "C"}, "portal": [1, 2], "practice": None, "published": {"fr": True}}]}
    page2 = {"count": 3, "next": None, "results": [
        {"id": 1, "name": {"fr": "A bis"}, "portal": [1], "practice": 2, "published": {"fr": True},
         "difficulty": 7, "duration": 1.0, "length_2d": 1.0, "departure_geom": [2.0, 45.0],
         "update_datetime": "2024-02-01"}]}
    import datetime as dt
    rows = [("geotrek/treks", 0, "u0", 200, dt.datetime(2024, 1, 1), json.dumps(page)),
            ("geotrek/treks", 0, "u0", 200, dt.datetime(2024, 1, 1, 0, 1), json.dumps(page)),
            ("geotrek/treks", 1, "u1", 200, dt.datetime(2024, 1, 1), json.dumps(page2))]
    root = str(tmp_path)
    spark.createDataFrame(rows, "feed STRING, page_no INT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, "
                                "body STRING").write.parquet(os.path.join(root, "feed_pages.parquet"))
    got = {r.id: r for r in feeds.trek_rows(spark, root).collect()}
    assert set(got) == {"1"}
    assert got["1"].name == "A" and got["1"].difficulty == "easy" and got["1"].duration_minutes == 90
    assert got["1"].length_km == 2.5 and got["1"].layer == "2"


def test_audit_flags_failed_and_short_feeds(spark, tmp_path):
    import datetime as dt

    # Made-up landed pages: an agenda feed with a throttled page retried later, an apidae feed whose second page
    # failed, and a geotrek feed that never reached a page without a next link.
    t0 = dt.datetime(2024, 1, 1)

    def ev(uid):
        return {"uid": uid, "title": {"fr": f"E{uid}"}}

    rows = [
        ("openagenda/a", 0, "u0", 200, t0, json.dumps({"total": 3, "events": [ev(1), ev(2)]})),
        ("openagenda/a", 1, "u1", 429, t0, ""),
        ("openagenda/a", 1, "u1", 200, t0 + dt.timedelta(minutes=1), json.dumps({"total": 3, "events": [ev(2), ev(3)]})),
        ("apidae/s", 0, "v0", 200, t0, json.dumps({"numFound": 4, "objetsTouristiques": [{"id": 1}, {"id": 2}]})),
        ("apidae/s", 1, "v1", 500, t0, '{"error": "boom"}'),
        ("geotrek/treks", 0, "w0", 200, t0, json.dumps({"count": 1, "next": "w1", "results": [{"id": 9}]})),
        ("gpx", 0, "g", 200, t0, "<gpx></gpx>"),
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, "feed STRING, page_no INT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, "
                                "body STRING").write.parquet(os.path.join(root, "feed_pages.parquet"))
    audit = {r.feed: (r.pages, r.failed_pages, r.records, r.announced, r.complete)
             for r in feeds.feed_page_audit(spark, root).collect()}
    assert audit == {"openagenda/a": (2, 0, 3, 3, True), "apidae/s": (2, 1, 2, 4, False),
                     "geotrek/treks": (1, 0, 1, 1, False)}
    got = sorted((r.feed, r.page_no, r.pos) for r in feeds.feed_page_ingest(spark, root, out_dir=str(tmp_path / "o"))
                 .collect())
    assert got == [("apidae/s", 0, 0), ("apidae/s", 0, 1), ("geotrek/treks", 0, 0), ("openagenda/a", 0, 0),
                   ("openagenda/a", 0, 1), ("openagenda/a", 1, 1)]


def test_unparseable_bodies_are_rejected(spark, tmp_path):
    import datetime as dt

    # Made-up pages: a truncated JSON body and a body without the feed's envelope, both answered 200.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("openagenda/a", 0, "u0", 200, t0, '{"total": 1, "events": [{"uid": 1}'),
            ("openagenda/a", 1, "u1", 200, t0, '{"total": 1, "items": []}'),
            ("openagenda/a", 2, "u2", 200, t0, '{"total": 1, "events": [{"uid": 1}]}')]
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(rows, "feed STRING, page_no INT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, "
                                "body STRING").write.parquet(os.path.join(root, "feed_pages.parquet"))
    landed = feeds.feed_page_ingest(spark, root, out_dir=out).collect()
    assert [(r.page_no, r.pos) for r in landed] == [(2, 0)]
    rejected = sorted((r.page_no, r.reason) for r in spark.read.parquet(f"{out}/feeds/rejects").collect())
    assert rejected == [(0, "unparseable_body"), (1, "unparseable_body")]


def test_agenda_events(spark, tmp_path):
    import datetime as dt

    # Made-up agenda page: an upcoming event, a past one, an upcoming one without coordinates.
    def event(uid, end, lon=1.0, lat=45.0):
        return {"uid": uid, "title": {"fr": f"  Fête {uid} "}, "updatedAt": "2025-01-01",
                "firstTiming": {"begin": "2025-07-01T20:00:00+0200", "end": "2025-07-01T23:30:00+0200"},
                "timings": [{"begin": "2025-07-01T20:00:00+0200", "end": end}],
                "accessibility": {"mi": uid == 1},
                "registration": [{"type": "phone", "value": "05 00"}, {"type": "link", "value": "https://x.org"}],
                "location": {"longitude": lon, "latitude": lat, "phone": " 05 11 "}}

    body = {"total": 3, "events": [event(1, "2025-07-01T23:30:00+0200"), event(2, "2024-01-01T00:00:00+0200"),
                                   event(3, "2025-08-01T00:00:00+0200", None, None)]}
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([("openagenda/agenda-7781", 0, "u", 200, dt.datetime(2025, 1, 1), json.dumps(body))],
                          "feed STRING, page_no INT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, body STRING") \
        .write.parquet(os.path.join(root, "feed_pages.parquet"))
    rows = feeds.agenda_event_layer(spark, root, as_of="2025-06-01", out_dir=out).collect()
    assert [tuple(r) for r in rows] == [("1", "2025-07-01", "2025-07-01", "20:00 - 23:30", "Fête 1", "yes",
                                         ["05 00", "05 11"], 1.0, 45.0)]
    rejected = [(r.id, r.reason) for r in spark.read.parquet(f"{out}/agenda/rejects").collect()]
    assert rejected == [("3", "missing_geometry")]


def test_attach_tracks_flags_far_tracks(spark):
    from poiweave.functions import geometry as G

    # Made-up treks: one with a near track, one with a far track, one whose track is empty.
    t = spark.createDataFrame([("1", "g1", 1.0, 45.0), ("2", "g2", 1.0, 45.0), ("3", "g3", 2.0, 46.0)],
                              "id STRING, gpx STRING, lon DOUBLE, lat DOUBLE")
    t = t.withColumn("geometry", G.point(F.col("lon"), F.col("lat")))
    line = "STRUCT<type: STRING, parts: ARRAY<ARRAY<ARRAY<DOUBLE>>>>"
    tracks = spark.createDataFrame(
        [("g1", None, {"type": "LineString", "parts": [[[1.0, 45.0], [1.01, 45.0]]]}),
         ("g2", None, {"type": "LineString", "parts": [[[1.5, 45.0], [1.6, 45.0]]]}),
         ("g3", None, None)], f"url STRING, fetched_at TIMESTAMP_NTZ, geometry {line}")
    got = {r.id: r for r in feeds.attach_tracks(t, tracks).collect()}
    assert got["1"].geometry.type == "LineString" and not got["1"].track_gap
    assert got["2"].geometry.type == "LineString" and got["2"].track_gap
    assert got["3"].geometry.type == "Point" and not got["3"].track_gap
