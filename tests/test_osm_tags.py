"""OSM tag stages checked against plain-Python readings of the same elements."""

from __future__ import annotations

import re

import pytest

from poiweave.plans import osm
from poiweave.sources.tables import read_table

WS = " \t\n\x0b\f\r\x00"
ADDRESS_PARTS = {"housenumber", "street", "city", "postcode", "country", "state", "place", "suburb", "district",
                 "province", "conscriptionnumber", "hamlet"}
LISTED = ["image", "email", "phone", "website", "contact:phone", "mobile", "contact:mobile", "contact:email",
          "contact:website", "cuisine", "route_ref", "produce", "product", "crop", "berries", "vegetables", "sport",
          "shoes", "vending", "seasonal", "clothes", "healthcare:speciality"]


def fold(tags):
    has_addr = any(k.startswith("addr:") for k in tags)
    out = {k: v for k, v in tags.items() if not k.startswith("contact:")}
    for k, v in tags.items():
        if not k.startswith("contact:"):
            continue
        x = k[len("contact:"):]
        if x in tags:
            continue
        if x in ADDRESS_PARTS:
            if not has_addr:
                out[f"addr:{x}"] = v
        else:
            out[x] = v
    return out


def split(tags):
    lists = {k: [p.strip(WS) for p in v.split(";") if p.strip(WS) != ""] for k, v in tags.items() if k in LISTED}
    scalars = {k: v for k, v in tags.items() if k not in LISTED}
    return lists, scalars


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root, spark):
    root = f"{data_root}/{request.param}"
    return root, read_table(spark, root, "osm_elements").collect()


def key(r):
    return (r[0], r[1], r[2])


def test_fold_contacts(spark, scale):
    root, raw = scale
    got = sorted(((r.elem_type, r.elem_id, r.version, sorted(r.tags.items()))
                  for r in osm.fold_contacts_rows(spark, root).collect()), key=repr)
    want = sorted(((r.elem_type, r.elem_id, r.version, sorted(fold(dict(r.tags)).items())) for r in raw), key=repr)
    assert got == want


def test_split_values(spark, scale):
    root, raw = scale
    got = sorted(((r.elem_type, r.elem_id, r.version, sorted(r.lists.items()), sorted(r.scalars.items()))
                  for r in osm.split_values_rows(spark, root).collect()), key=repr)
    want = []
    for r in raw:
        lists, scalars = split(fold(dict(r.tags)))
        want.append((r.elem_type, r.elem_id, r.version, sorted(lists.items()), sorted(scalars.items())))
    assert got == sorted(want, key=repr)


LINK_KEYS = {"facebook", "twitter", "instagram", "website", "contact:website", "image"}


def nest(tags):
    out = {}
    for p in ("addr", "ref", "source", "route"):
        m = {k[len(p) + 1:]: v for k, v in tags.items() if k.startswith(p + ":")}
        if p in ("ref", "source") and p in tags:
            m[""] = tags[p]
        out[p] = m or None
    return out


def test_nest_keys(spark, scale):
    root, raw = scale
    got = sorted(((r.elem_type, r.elem_id, r.version, *(sorted(m.items()) if m else None
                                                         for m in (r.addr, r.ref, r.source, r.route)))
                  for r in osm.nest_keys_rows(spark, root).collect()), key=repr)
    want = []
    for r in raw:
        _, scalars = split(fold(dict(r.tags)))
        n = nest({k: v for k, v in scalars.items() if k not in LINK_KEYS})
        want.append((r.elem_type, r.elem_id, r.version,
                     *(sorted(n[p].items()) if n[p] else None for p in ("addr", "ref", "source", "route"))))
    assert got == sorted(want, key=repr)


NAME_KEYS = ["name", "alt_name", "loc_name", "official_name"]


def resolve(tags):
    maps = {}
    for k in NAME_KEYS + ["description"]:
        m = {key[len(k) + 1:]: v for key, v in tags.items() if key.startswith(k + ":")}
        if k in tags:
            m = {s: v for s, v in m.items() if re.fullmatch(r"[a-z]{2}(-[A-Z]{2})?", s)}
            m.setdefault("fr-FR", tags[k])
        maps[k] = m
    locales = []
    for k in NAME_KEYS:
        for loc in maps[k]:
            if loc not in locales:
                locales.append(loc)
    name = {loc: next(maps[k][loc] for k in NAME_KEYS if loc in maps[k]) for loc in locales}

    def fr(m):
        m = dict(m)
        if "fr-FR" not in m and "fr" in m:
            m["fr-FR"] = m.pop("fr")
        if "fr" in m and m["fr"] == m.get("fr-FR"):
            del m["fr"]
        return m or None

    return fr(name), fr(maps["description"])


def test_resolve_names(spark, scale):
    root, raw = scale
    got = sorted(((r.elem_type, r.elem_id, r.version, sorted((r.name or {}).items()) or None,
                   sorted((r.description or {}).items()) or None)
                  for r in osm.resolve_names_rows(spark, root).collect()), key=repr)
    want = []
    for r in raw:
        _, scalars = split(fold(dict(r.tags)))
        name, desc = resolve(scalars)
        want.append((r.elem_type, r.elem_id, r.version, sorted((name or {}).items()) or None,
                     sorted((desc or {}).items()) or None))
    assert got == sorted(want, key=repr)


def test_merge_phone_street(spark, scale):
    root, raw = scale
    got = sorted(((r.elem_type, r.elem_id, r.version, r.phone, sorted((r.addr or {}).items()) or None)
                  for r in osm.merge_phone_street_rows(spark, root).collect()), key=repr)
    want = []
    for r in raw:
        lists, scalars = split(fold(dict(r.tags)))
        phone = (lists.get("phone") or []) + (lists.get("mobile") or [])
        addr = dict(nest({k: v for k, v in scalars.items() if k not in LINK_KEYS})["addr"] or {})
        addr.pop("full", None)
        parts = [addr.pop(k) for k in ("housenumber", "housename", "place", "unit", "street") if k in addr]
        if parts:
            addr["street"] = ", ".join(parts)
        want.append((r.elem_type, r.elem_id, r.version, phone or None, sorted(addr.items()) or None))
    assert got == sorted(want, key=repr)


CAPACITY_KEYS = ["capacity", "capacity:beds", "capacity:rooms", "capacity:persons", "capacity:caravans",
                 "capacity:cabins", "capacity:pitches", "capacity:disabled"]
UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def test_type_values(spark, scale):
    root, raw = scale
    got = sorted(((r.elem_type, r.elem_id, r.version, sorted((r.capacities or {}).items()) or None, r.mapillary,
                   r.panoramax, r.type, r.colour, r.length)
                  for r in osm.type_values_rows(spark, root).collect()), key=repr)
    want = []
    for r in raw:
        _, t = split(fold(dict(r.tags)))
        caps = {}
        for k in CAPACITY_KEYS:
            v = t.get(k)
            if v is not None and re.fullmatch(r"[0-9]+", v.strip(WS)) and int(v.strip(WS)) > 0:
                caps[k] = int(v.strip(WS))
        m = t.get("mapillary")
        mapillary = int(m) if m is not None and re.fullmatch(r"-?[0-9]+", m) and str(int(m)) == m else None
        p = t.get("panoramax")
        typ = t.get("type")
        length = t.get("length")
        want.append((r.elem_type, r.elem_id, r.version, sorted(caps.items()) or None, mapillary,
                     p if p is not None and re.fullmatch(UUID, p) else None,
                     None if typ == "multipolygon" else typ, t.get("colour") if typ == "route" else None,
                     length.strip(WS) if length is not None and length.endswith("m") else length))
    assert got == sorted(want, key=repr)


def test_trim_attributes(spark, scale):
    root, raw = scale
    got = {(r.elem_type, r.elem_id, r.version, tuple(sorted(r.tags.items())))
           for r in osm.trim_attributes_rows(spark, root).collect()}
    want = set()
    for r in raw:
        out = {}
        for k, v in sorted(r.tags.items(), key=lambda kv: kv[0].strip(WS) != kv[0]):
            out.setdefault(k.strip(WS), v.strip(WS) if isinstance(v, str) else v)
        want.add((r.elem_type, r.elem_id, r.version, tuple(sorted(out.items()))))
    assert got == want


TEMPLATES = {"facebook": "https://www.facebook.com/$1", "twitter": "https://twitter.com/$1",
             "instagram": "https://www.instagram.com/$1", "website": "$1", "contact:website": "$1", "image": "$1"}


def test_clean_links(spark, scale):
    from urllib.parse import quote

    def valid(u):
        host = (u.split("/") + ["", "", ""])[2]
        return u.startswith("https://") and "." in host and " " not in host

    root, raw = scale
    want = []
    for r in raw:
        lists, scalars = split(fold(dict(r.tags)))
        links = {}
        for k, tpl in TEMPLATES.items():
            vals = lists.get(k) if k in lists else ([scalars[k]] if k in scalars else None)
            out = [u for u in (v if v.startswith("http") else tpl.replace("$1", quote(v, safe="-_.!~*'();/?:@&=+$,[]"))
                               for v in (vals or [])) if valid(u)]
            if out:
                links[k] = out
        want.append((r.elem_type, r.elem_id, r.version, sorted(links.items())))
    got = [(r.elem_type, r.elem_id, r.version, sorted((r.links or {}).items()))
           for r in osm.clean_links_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
