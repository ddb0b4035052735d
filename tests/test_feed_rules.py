"""Feed mappers checked against plain-Python readings of the landed pages."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

import pytest

from poiweave.plans import feeds, tourism
from poiweave.sources.tables import read_table
from tests.test_feeds import brute_ingest

WS = " \t\n\x0b\f\r\x00"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def landed(request, data_root, spark):
    root = f"{data_root}/{request.param}"
    pages = read_table(spark, root, "feed_pages").collect()
    records = [(feed, page_no, pos, json.loads(text)) for feed, page_no, pos, text in brute_ingest(pages)]
    return root, pages, records


def blank(s):
    return s is None or (isinstance(s, str) and s.strip(WS) == "")


def test_contacts(spark, landed):
    root, _, records = landed
    kinds = {"Téléphone": "phone", "Mél": "email", "Site web (URL)": "website", "Page facebook": "facebook"}
    want = []
    for feed, _, _, r in records:
        if not feed.startswith("apidae/"):
            continue
        got = {"phone": [], "email": [], "website": [], "facebook": []}
        for e in (r.get("informations") or {}).get("moyensCommunication") or []:
            kind = kinds.get(((e.get("type") or {}).get("libelleFr")))
            if kind:
                got[kind].append((e.get("coordonnees") or {}).get("fr"))
        a = (r.get("localisation") or {}).get("adresse") or {}
        street = ", ".join(a[k] for k in ("adresse1", "adresse2", "adresse3") if not blank(a.get(k))) or None
        want.append((feed, r["id"], got["phone"] or None, got["email"] or None, got["website"] or None,
                     (got["facebook"] or [None])[0], street, a.get("codePostal"), (a.get("commune") or {}).get("nom")))
    got = [tuple(x) for x in feeds.extract_contact_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_localized_texts(spark, landed):
    root, _, records = landed
    locales = {"fr": "fr-FR", "en": "en-US", "es": "es-ES", "de": "de-DE"}

    def loc(obj, br=False):
        obj = obj or {}
        fr = obj.get("libelleFr")
        out = {}
        for suffix, locale in locales.items():
            v = obj.get("libelle" + suffix.capitalize())
            if blank(v) or (suffix != "fr" and fr is not None and v == fr):
                continue
            out[locale] = re.sub(r"\r?\n", "<br />\n", v) if br else v
        return out or None

    want = [(feed, r["id"], loc(r.get("nom")), loc((r.get("presentation") or {}).get("descriptifCourt"), True))
            for feed, _, _, r in records if feed.startswith("apidae/")]
    got = [tuple(x) for x in feeds.localize_text_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def thesaurus(pages):
    good = [p for p in pages if p.feed == "tourism-system/thesaurus" and p.status == 200]
    doc = json.loads(max(good, key=lambda p: p.fetched_at).body)
    rows = []

    def walk(n, parent, path):
        p = path + [n["key"]]
        rows.append((n["key"], (n.get("label") or {}).get("libelleFr"), parent, len(p), p))
        for c in n.get("children") or []:
            walk(c, n["key"], p)

    for n in doc["data"]:
        walk(n, None, [])
    return rows


def test_flatten_hierarchy(spark, landed):
    root, pages, _ = landed
    got = [tuple(x) for x in feeds.flatten_hierarchy_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(thesaurus(pages), key=repr)


def test_awards(spark, landed):
    root, pages, records = landed
    t = {code: (label, parent) for code, label, parent, _, _ in thesaurus(pages)}
    schemes = {"06.04.01.01": "stars", "06.04.01.02": "award:fleurs", "06.04.01.03": "award:clevacances",
               "06.04.01.04": "award:gites_de_france", "06.04.01.05": "award:logis"}
    want = {}
    for feed, _, _, r in records:
        if not feed.startswith("tourism-system/playlist-"):
            continue
        d = r["data"]
        for rating in d.get("ratings") or []:
            label, parent = t.get(rating.get("code"), (None, None))
            key = schemes.get(parent)
            word = (label or "").split()[0] if (label or "").split() else ""
            if key and word.isdigit() and int(word) > 0:
                want[(d["dublinCore"]["externalReference"], key)] = str(int(word))
    got = {(r.id, r.key): r.value for r in feeds.pivot_award_rows(spark, root).collect()}
    assert got == want


def gpx_geometry(body):
    def pos(el):
        return [float(el.get("lon")), float(el.get("lat"))]

    doc = ET.fromstring(body)
    def strip(tag):
        return tag.split("}")[-1]

    parts = []
    for el in doc:
        if strip(el.tag) == "rte":
            parts.append([pos(p) for p in el if strip(p.tag) == "rtept"])
    for el in doc:
        if strip(el.tag) == "trk":
            for seg in el:
                if strip(seg.tag) == "trkseg":
                    parts.append([pos(p) for p in seg if strip(p.tag) == "trkpt"])
    chained = []
    for p in parts:
        p = [x for i, x in enumerate(p) if i == 0 or x != p[i - 1]]
        if len(p) < 2:
            continue
        if chained and p[0] == chained[-1][-1]:
            chained[-1] = chained[-1] + p[1:]
        else:
            chained.append(p)
    return chained


def test_tracks(spark, landed):
    root, pages, _ = landed
    want = []
    for p in pages:
        if p.feed != "gpx" or p.status != 200:
            continue
        g = gpx_geometry(p.body)
        kind = None if not g else ("LineString" if len(g) == 1 else "MultiLineString")
        first = g[0][0] if g else [None, None]
        want.append((p.url, kind, len(g), sum(len(x) for x in g), first[0], first[1]))
    got = [(r.url, r.geometry_type, r.n_parts, r.n_points, r.first_lon, r.first_lat)
           for r in feeds.assemble_track_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_distinct_agenda_records(spark, landed):
    root, pages, _ = landed
    occ = {}
    for p in pages:
        if p.feed != "openagenda/agenda-7781" or p.status != 200:
            continue
        try:
            events = json.loads(p.body)["events"]
        except (ValueError, KeyError, TypeError):
            continue
        for pos, e in enumerate(events):
            key = json.dumps(e, sort_keys=True)
            first, copies = occ.get(key, ((p.page_no, pos, p.fetched_at), 0))
            occ[key] = (min(first, (p.page_no, pos, p.fetched_at)), copies + 1)
    want = sorted((json.loads(k)["uid"], f[0], f[1], n) for k, (f, n) in occ.items())
    got = sorted(tuple(r) for r in feeds.distinct_record_rows(spark, root).collect())
    assert got == want


def test_treks(spark, landed):
    root, _, records = landed
    seen = {}
    for feed, page_no, pos, r in sorted(records, key=lambda x: (x[1], x[2])):
        if feed != "geotrek/treks":
            continue
        if 1 not in (r.get("portal") or []) or r.get("practice") is None or not (r.get("published") or {}).get("fr"):
            continue
        tid = str(r["id"])
        if tid in seen:
            continue
        d = r.get("difficulty")
        diff = None if d is None else ("easy" if d < 3 else "normal" if d < 5 else "hard")
        geom = r.get("departure_geom") or [None, None]
        seen[tid] = (tid, str(r["practice"]), (r.get("name") or {}).get("fr"), geom[0], geom[1], diff,
                     int(r["duration"] * 60) if r.get("duration") is not None else None,
                     r["length_2d"] / 1000 if r.get("length_2d") is not None else None, r.get("update_datetime"))
    got = sorted(tuple(x) for x in feeds.trek_rows(spark, root).collect())
    assert got == sorted(seen.values())


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAYS = {"LUNDI": "Mo", "MARDI": "Tu", "MERCREDI": "We", "JEUDI": "Th", "VENDREDI": "Fr", "SAMEDI": "Sa",
        "DIMANCHE": "Su"}
WEEKS = {"D_1ER": "1", "D_2EME": "2", "D_3EME": "3", "D_4EME": "4", "D_DERNIER": "-1"}
HOLIDAYS = {"PREMIER_JANVIER": "Jan 1", "LUNDI_PAQUES": "easter +1 day", "QUINZE_AOUT": "Aug 15",
            "PREMIER_MAI": "May 1", "HUIT_MAI": "May 8", "QUATORZE_JUILLET": "Jul 14", "PREMIER_NOVEMBRE": "Nov 1",
            "ONZE_NOVEMBRE": "Nov 11", "VINGT_CINQ_DECEMBRE": "Dec 25", "VENDREDI_SAINT": "easter -2 day"}


def md(d):
    return f"{MONTHS[int(d[5:7]) - 1]} {d[8:10]}"


def typed_schedule(ouverture):
    texts, start, end = [], None, None

    def day(date, special):
        return md(date) if date else HOLIDAYS.get(special)

    for p in ouverture.get("periodesOuvertures") or []:
        on, off = p.get("dateDebut"), p.get("dateFin")
        start = min(x for x in (start, on) if x) if (start or on) else None
        end = None if p.get("tousLesAns") else max([x for x in (end, off) if x], default=None)
        dates = "-".join(x for x in (md(on) if on else None, md(off) if off and (not on or md(off) != md(on)) else None) if x)
        listed = [DAYS[o["jour"]] for o in p.get("ouverturesJournalieres") or []]
        kind = p["type"]
        days = {"OUVERTURE_SAUF": ",".join(d for d in DAYS.values() if d not in listed),
                "OUVERTURE_SEMAINE": ",".join(listed),
                "OUVERTURE_MOIS": ",".join(DAYS[o["jour"]] + (f"[{WEEKS[o['jourDuMois']]}]" if o.get("jourDuMois") else "")
                                           for o in p.get("ouverturesJourDuMois") or [])}.get(kind)
        o, c = p.get("horaireOuverture"), p.get("horaireFermeture")
        hours = (o[:5] + (f"-{c[:5]}" if c else "+")) if o else (f"{c[:5]}+" if c else None)
        texts.append(" ".join(x for x in (dates, days, hours) if x is not None))
        for e in p.get("ouverturesExceptionnelles") or []:
            d = day(e.get("dateOuverture"), e.get("dateSpeciale"))
            if d is not None:
                texts.append(" ".join(x for x in (d, hours) if x is not None))
    for e in ouverture.get("fermeturesExceptionnelles") or []:
        d = day(e.get("dateFermeture"), e.get("dateSpeciale"))
        if d is not None:
            texts.append(f"{d} off")
    return start, end, ";".join(texts)


def test_typed_schedules_of_landed_objects(spark, landed):
    root, _, records = landed
    want = sorted((feed, str(r["id"]), *typed_schedule(r.get("ouverture") or {}))
                  for feed, _, _, r in records if feed.startswith("apidae/"))
    got = sorted((r.feed, r.id, r.start_date, r.end_date, r.opening_hours)
                 for r in tourism.hours_from_period_rows(spark, root).collect())
    assert got == want


CODE_DAYS = {"09.02.01": "Su", "09.02.02": "Mo", "09.02.03": "Tu", "09.02.04": "We", "09.02.05": "Th",
             "09.02.06": "Fr", "09.02.07": "Sa"}
COUNTED = {"09.01.01", "09.01.05", "09.01.06", "09.01.07"}


def coded_schedule(periods):
    texts, starts, ends = [], [], []
    known = all(p.get("type") is None or p["type"] in COUNTED for p in periods)
    for p in periods:
        if p.get("type") not in COUNTED:
            continue
        on, off = (p.get("startDate") or "")[:10] or None, (p.get("endDate") or "")[:10] or None
        starts += [on] if on else []
        ends += [off] if off else []
        d_on = md(on) if p.get("startDate") else None
        d_off = md(off) if p.get("endDate") and (d_on is None or md(off) != d_on) else None
        entries = []
        for types, closed in ((("09.03.02", "09.03.04"), False), (("09.03.01", "09.03.03"), True)):
            for block in p.get("days") or []:
                if block.get("type") not in types:
                    continue
                for d in block.get("days") or []:
                    slots = [s["startTime"][:5] + (f"-{s['endTime'][:5]}" if s.get("endTime") else "+")
                             for s in d.get("schedules") or [] if s.get("startTime")]
                    hours = ",".join(slots) if slots else None
                    text = " ".join(x for x in (hours, "off" if closed else None) if x) or None
                    entries.append((CODE_DAYS.get(d.get("day")), text, (hours, closed)))
        groups = {}
        for day, text, key in entries:
            groups.setdefault(key, (text, []))[1].append(day)
        parts = [" ".join(x for x in (",".join(d for d in days if d) or None, text) if x)
                 for text, days in groups.values()]
        texts.append(" ".join(["-".join(x for x in (d_on, d_off) if x)] + parts))
    return (min(starts) if starts else None, max(ends) if ends else None, ";".join(texts) or None, known)


def test_coded_schedules_of_landed_records(spark, landed):
    root, _, records = landed
    want = sorted((r["data"]["dublinCore"]["externalReference"], *coded_schedule(r["data"].get("periods") or []))
                  for feed, _, _, r in records if feed.startswith("tourism-system/playlist-"))
    got = sorted(tuple(r) for r in tourism.hours_from_code_rows(spark, root).collect())
    assert got == want
