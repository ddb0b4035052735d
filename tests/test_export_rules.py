"""Rules of the flat syndication export checked against plain-Python readings of the same rows."""

from __future__ import annotations

import re

import pytest

from poiweave.plans import syndication
from poiweave.sources.tables import read_table

WS = " \t\n\x0b\f\r\x00"
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def blank(s):
    return s is None or s.strip(WS) == ""


def lenient(s):
    m = re.match(r"^[+-]?[0-9]+(\.[0-9]+)?", s.strip(WS))
    return float(m.group(0)) if m else 0.0


def coords(r):
    if not blank(r.LON) and not blank(r.LAT):
        return lenient(r.LON), lenient(r.LAT)
    if not blank(r.GmapLongitude) and not blank(r.GmapLatitude):
        return lenient(r.GmapLongitude), lenient(r.GmapLatitude)
    return None, None


def admit(r):
    lon, lat = coords(r)
    checks = [("exclusion_filter", r.ObjectTypeName == "Loisirs"), ("filtered_out", blank(r.PHOTO)),
              ("missing_id", blank(r.SyndicObjectID)), ("missing_updated_at", blank(r.Updated)),
              ("missing_geometry", lon is None), ("null_island_geometry", lon == 0 and lat == 0),
              ("missing_tags_natives", blank(r.NOMOFFRE))]
    return (r.SyndicObjectID, r.Updated, lon, lat, next((n for n, bad in checks if bad), None))


def iso(d):
    m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", d.strip(WS))
    return f"{m.group(3)}-{m.group(2)}-{m.group(1)}" if m else None


def month_day(d):
    return f"{MONTHS[int(d[5:7]) - 1]} {d[8:10]}"


def dates(text):
    return [x for x in (iso(p) for p in (text.split("<br />") if text is not None else [])) if x]


def date_lists(r):
    s, e = dates(r.DATESDEBUT), dates(r.DATESFIN)
    both = s + e
    pairs = []
    for i, d in enumerate(s):
        texts = [month_day(d)] + ([month_day(e[i])] if i < len(e) else [])
        pairs.append("-".join(dict.fromkeys(texts)))
    return (r.SyndicObjectID, min(both) if both else None, max(both) if both else None, ";".join(pairs))


def steps(r):
    out = []
    for step in (r.ETAPE.split("#") if r.ETAPE is not None else []):
        f = [None if blank(x) else x for x in step.split("|")]
        f += [None] * (10 - len(f))
        if f[5] is None or f[6] is None:
            continue
        n = len(out)
        out.append((f"{r.SyndicObjectID}.itineraries.{n}", r.SyndicObjectID, f[1], lenient(f[5]), lenient(f[6]),
                    r.Updated))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root, spark):
    root = f"{data_root}/{request.param}"
    return root, read_table(spark, root, "tour_records").collect()


def test_admission_reasons(spark, scale):
    root, raw = scale
    got = sorted((tuple(r) for r in syndication.admitted_rows(spark, root).collect()), key=repr)
    assert got == sorted((admit(r) for r in raw), key=repr)


def test_quality_counts_sum_to_input(spark, scale):
    root, raw = scale
    got = {r.reason: r.rows for r in syndication.quality_count_rows(spark, root).collect()}
    want = {}
    for r in raw:
        reason = admit(r)[4] or "admitted"
        want[reason] = want.get(reason, 0) + 1
    assert got == want and sum(got.values()) == len(raw)


def test_event_date_lists(spark, scale):
    root, raw = scale
    got = sorted(syndication.date_list_rows(spark, root).collect(), key=repr)
    want = sorted((date_lists(r) for r in raw if r.ObjectTypeName == "Fêtes et manifestations"), key=repr)
    assert [tuple(g) for g in got] == want


def test_expired_events_dropped(spark, scale):
    root, raw = scale
    got = sorted((tuple(r) for r in syndication.drop_expired_rows(spark, root).collect()), key=repr)
    want = []
    for r in raw:
        end = date_lists(r)[2] if r.ObjectTypeName == "Fêtes et manifestations" else None
        if end is None or end >= "2025-06-01":
            want.append((r.SyndicObjectID, r.Updated, end))
    assert got == sorted(want, key=repr)


def test_steps_numbered_after_filtering(spark, scale):
    root, raw = scale
    got = sorted((tuple(r) for r in syndication.steps_rows(spark, root).collect()), key=repr)
    assert got == sorted((s for r in raw for s in steps(r)), key=repr)


PRACTICES = {"à pied": "hiking", "à vélo": "bicycle", "à VTT": "mtb", "à cheval": "horse", "en canoë": "canoe",
             "à VAE": "bicycle:electric", "en gravel": "bicycle:gravel", "en course à pied": "running",
             "en voiture": "car"}
LEVELS = {"Très facile": "easy", "Facile": "easy", "Moyenne": "normal", "Difficile": "hard", "Très difficile": "hard"}
CUISINES = {"Cuisine traditionnelle": ("cuisine", "regional"), "Cuisine du terroir": ("cuisine", "regional"),
            "Pizzeria": ("cuisine", "pizza"), "Crêperie": ("cuisine", "crepe"), "Fruits de mer": ("cuisine", "seafood"),
            "Grill": ("cuisine", "grill"), "Cuisine asiatique": ("cuisine", "asian"), "Burger": ("cuisine", "burger"),
            "Gastronomique": ("cuisine", "fine_dining"), "Végétarien": ("diet:vegetarian", "yes")}


def minutes(text):
    if blank(text):
        return None
    s = re.sub(r"\s", "", text).lower()
    m = re.match(r"^(?:(\d+)jours?)?(?:(\d+)h)?(\d+)?", s)
    d, h, mm = (int(x) if x else 0 for x in m.groups())
    return (d * 24 + h) * 60 + mm


def route(r):
    entries = [e.split("|") for e in (r.ITITEMPSDIF.split("#") if r.ITITEMPSDIF is not None else []) if e != ""]
    modes = {}
    for e in entries:
        e += [None] * (3 - len(e))
        practice = (e[0] or "").strip(WS)
        if practice not in PRACTICES:
            return None
        modes[PRACTICES[practice]] = (LEVELS.get((e[2] or "").strip(WS)), minutes(e[1]))
    m = re.match(r"^[+-]?[0-9]+(\.[0-9]+)?", (r.DISTANCE or "").replace(",", ".").strip(WS))
    length = float(m.group(0)) if m else None
    return [(r.SyndicObjectID, mode, diff, mins, length) for mode, (diff, mins) in modes.items()]


def test_route_metrics(spark, scale):
    root, raw = scale
    got = sorted((tuple(r) for r in syndication.route_metric_rows(spark, root).collect()), key=repr)
    want = sorted((x for r in raw for x in (route(r) or [])), key=repr)
    assert got == want


def test_category_tags(spark, scale):
    root, raw = scale
    want = []
    for r in raw:
        if r.CUISINE is None:
            continue
        labels = list(dict.fromkeys(p for p in r.CUISINE.split("#") if not blank(p)))
        cuisine, veg = [], None
        for label in labels:
            key, value = CUISINES.get(label, (None, None))
            if key == "cuisine" and value not in cuisine:
                cuisine.append(value)
            elif key == "diet:vegetarian":
                veg = value
        want.append((r.SyndicObjectID, cuisine or None, veg))
    got = sorted((tuple(r) for r in syndication.category_rows(spark, root).collect()), key=repr)
    assert got == sorted(want, key=repr)


WEEK = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]
FRENCH_DAYS = {"lundi": "Mo", "mardi": "Tu", "mercredi": "We", "jeudi": "Th", "vendredi": "Fr", "samedi": "Sa",
               "dimanche": "Su"}


def packed_schedule(text):
    def slot(o, c):
        return None if o is None else o + ("+" if c is None else f"-{c}")

    def days_hours(days, o1, c1, o2, c2):
        hours = ",".join(s for s in (slot(o1, c1), slot(o2, c2)) if s)
        return None if not hours else " ".join(x for x in (days, hours) if x is not None)

    def open_days(closed):
        if closed is None:
            return None
        shut = set()
        for d in re.split(r"-| (?=[A-Z])", closed):
            m = re.match(r"^(lundi|mardi|mercredi|jeudi|vendredi|samedi|dimanche)", d.strip(WS).lower())
            if m:
                shut.add(FRENCH_DAYS[m.group(1)])
        return ",".join(d for d in WEEK if d not in shut)

    texts, ons, offs = [], [], []
    for p in text.split("#"):
        raw_n = len(p.split("|"))
        fields = p.split("|")
        while fields and fields[-1] == "":
            fields.pop()
        parts = [None if blank(x) else x for x in fields]

        def get(i, parts=parts):
            return parts[i] if i < len(parts) else None

        on = "-".join(reversed(get(0).split("/"))) if get(0) else None
        off = "-".join(reversed(get(1).split("/"))) if get(1) else None
        rest = parts[2:]
        if raw_n > 7:
            times = rest[:-1] if rest else []
            slices = [times[i:i + 4] for i in range(0, len(times), 4)]
            keys = [f"{len(s)}:" + "|".join("~" if x is None else x for x in s) for s in slices]
            groups = []
            for i, k in enumerate(keys):
                if keys.index(k) != i:
                    continue
                s = slices[i] + [None] * 4
                days = ",".join(WEEK[j] for j, kk in enumerate(keys) if kk == k and j < 7)
                g = days_hours(days, s[0], s[1], s[2], s[3])
                if g is not None:
                    groups.append(g)
            dh = ",".join(groups) or None
        else:
            r = rest + [None] * 5
            dh = days_hours(open_days(r[4]), r[0], r[1], r[2], r[3])
        a = md(on) if on else None
        b = md(off) if off and (on is None or on != off) else None
        dates = "-".join(x for x in (a, b) if x)
        t = " ".join(x for x in (dates, dh) if x is not None)
        if t:
            texts.append(t)
        ons += [on] if on else []
        offs += [off] if off else []
    return (min(ons) if ons else None, max(offs) if offs else None, ";".join(texts) or None)


def md(d):
    return f"{MONTHS[int(d[5:7]) - 1]} {d[8:10]}"


def test_packed_schedules_of_the_export(spark, scale):
    root, raw = scale
    want = sorted(((r.SyndicObjectID, *packed_schedule(r.OUVERTURE)) for r in raw if r.OUVERTURE is not None),
                  key=repr)
    got = sorted((tuple(r) for r in syndication.packed_hours_rows(spark, root).collect()), key=repr)
    assert got == want
