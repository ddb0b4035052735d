"""OpenStreetMap tag normalisation, one narrow stage per function.

The stages run in this order and none of them shuffles:

1. ``fold_contacts``   ``contact:x`` into ``x`` (or ``addr:x``) without overwriting
2. ``split_values``    multi-valued keys into lists (``lists`` column)
3. ``clean_links``     social handles into profile URLs, only valid https links kept
4. ``nest_keys``       ``addr:*``, ``ref:*``, ``source:*``, ``route:*`` into maps
5. ``resolve_names``   name and description locale maps
6. ``merge_phone_street``  mobile numbers into phone, address parts into street
7. ``type_values``     capacities, mapillary, panoramax, type, colour, length

Each stage reads and writes columns of the same row: ``tags`` (the
remaining flat ``MAP<STRING,STRING>``) and ``lists``
(``MAP<STRING,ARRAY<STRING>>``), plus the typed columns it produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions.maps import (
    empty_string_map,
    entry,
    keys_in,
    keys_not_in,
    map_from_first,
    null_if_empty,
)
from poiweave.functions.text import strip_ws

# Address parts that a ``contact:`` prefix may carry.
ADDRESS_PARTS = [
    "housenumber", "street", "city", "postcode", "country", "state", "place", "suburb", "district",
    "province", "conscriptionnumber", "hamlet",
]

# Keys whose value is a ``;``-separated list.
MULTI_VALUED = [
    "image", "email", "phone", "website", "contact:phone", "mobile", "contact:mobile", "contact:email",
    "contact:website", "cuisine", "route_ref", "produce", "product", "crop", "berries", "vegetables", "sport",
    "shoes", "vending", "seasonal", "clothes", "healthcare:speciality",
]

# Link keys and the URL template a bare handle is put into ($1).
LINK_TEMPLATES = {
    "facebook": "https://www.facebook.com/$1",
    "twitter": "https://twitter.com/$1",
    "instagram": "https://www.instagram.com/$1",
    "website": "$1",
    "contact:website": "$1",
    "image": "$1",
}

NESTED_PREFIXES = ["addr", "ref", "source", "route"]
NAME_KEYS = ["name", "alt_name", "loc_name", "official_name"]
TEXT_KEYS = NAME_KEYS + ["description"]

CAPACITY_KEYS = [
    "capacity", "capacity:beds", "capacity:rooms", "capacity:persons", "capacity:caravans", "capacity:cabins",
    "capacity:pitches", "capacity:disabled",
]

LOCALE = r"^[a-z]{2}(-[A-Z]{2})?$"
UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def fold_contacts_expr(tags: Column) -> Column:
    keys = F.map_keys(tags)
    has_addr = F.exists(keys, lambda k: k.startswith("addr:"))
    parts = F.array(*[F.lit(p) for p in ADDRESS_PARTS])

    def move(e):
        x = F.regexp_replace(e["key"], "^contact:", "")
        renamed = (
            F.when(F.array_contains(keys, x), F.lit(None))
            .when(F.array_contains(parts, x), F.when(~has_addr, entry(F.concat(F.lit("addr:"), x), e["value"])))
            .otherwise(entry(x, e["value"]))
        )
        return F.when(e["key"].startswith("contact:"), renamed).otherwise(e)

    return map_from_first(F.transform(F.map_entries(tags), move))


def fold_contacts(df: DataFrame, tags: str = "tags") -> DataFrame:
    """``contact:x`` becomes ``x`` unless ``x`` exists; address parts become ``addr:x``.

    An address part is dropped instead when the row already has any
    ``addr:*`` key.  Rows without contact keys are unchanged.
    """
    return df.withColumn(tags, fold_contacts_expr(F.col(tags)))


def split_list(v: Column) -> Column:
    return F.filter(F.transform(F.split(v, ";"), strip_ws), lambda x: x != "")


def split_values(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Move multi-valued keys from ``tags`` to ``lists``, split on ``;``, trimmed, blanks dropped."""
    keys = MULTI_VALUED + list(extra_keys or [])
    return df.withColumns({
        "lists": F.transform_values(keys_in(F.col("tags"), keys), lambda k, v: split_list(v)),
        "tags": keys_not_in(F.col("tags"), keys),
    })


# Characters that a bare handle may keep as they are; the rest is
# percent-escaped (UTF-8 bytes for non-ASCII text).
_KEEP_ESCAPED = {
    "%2F": "/", "%3A": ":", "%3B": ";", "%3F": "?", "%40": "@", "%26": "&", "%3D": "=", "%24": "$",
    "%2C": ",", "%5B": "[", "%5D": "]", "%21": "!", "%7E": "~", "%27": "'", "%28": "(", "%29": ")",
    "%2A": "*",
}


def uri_escape(v: Column) -> Column:
    """Percent-escape characters outside URI syntax, as a URI parser's ``escape`` does."""
    s = F.url_encode(v)
    s = F.replace(s, F.lit("+"), F.lit("%20"))
    s = F.replace(s, F.lit("%2B"), F.lit("+"))
    for code, ch in _KEEP_ESCAPED.items():
        s = F.replace(s, F.lit(code), F.lit(ch))
    return s


def valid_https(url: Column) -> Column:
    host = F.get(F.split(url, "/"), 2)
    return url.startswith("https://") & host.contains(".") & ~host.contains(" ") & (host != "")


def to_link(key: str, v: Column) -> Column:
    template = LINK_TEMPLATES[key]
    prefix, _, suffix = template.partition("$1")
    built = F.concat(F.lit(prefix), uri_escape(v), F.lit(suffix))
    return F.when(v.startswith("http"), v).otherwise(built)


def _linker(key: str):
    return lambda v: to_link(key, v)


def clean_links(df: DataFrame) -> DataFrame:
    """Social handles to profile URLs; only valid ``https://`` links survive, in ``lists``.

    A link key left without any valid link is removed.
    """
    tags, lists = F.col("tags"), F.col("lists")
    fixed = []
    for key in LINK_TEMPLATES:
        vals = F.coalesce(lists[key], F.when(tags[key].isNotNull(), F.array(tags[key])))
        links = F.filter(F.transform(vals, _linker(key)), valid_https)
        fixed.append(F.when(F.size(links) > 0, entry(F.lit(key), links)))
    link_map = F.map_from_entries(F.filter(F.array(*fixed), lambda e: e.isNotNull()))
    keys = list(LINK_TEMPLATES)
    return df.withColumns({"lists": F.map_concat(keys_not_in(lists, keys), link_map), "tags": keys_not_in(tags, keys)})


def nest_keys(df: DataFrame) -> DataFrame:
    """``p:rest`` keys into map column ``p`` for ``addr``, ``ref``, ``source`` and ``route``.

    A bare ``ref`` or ``source`` goes under key ``""``; a bare ``addr`` or
    ``route`` is dropped.  Empty maps are null.
    """
    tags = F.col("tags")
    out = df
    for p in NESTED_PREFIXES:
        nested = _suffix_map(tags, p)
        if p in ("ref", "source"):
            bare = F.when(tags[p].isNotNull(), F.create_map(F.lit(""), tags[p])).otherwise(empty_string_map())
            # A key that ends in its colon also nests under ""; the bare key wins.
            nested = F.map_concat(bare, F.map_filter(nested, lambda k, v: (k != "") | tags[p].isNull()))
        out = out.withColumn(p, null_if_empty(nested))
    keep = F.map_filter(
        tags,
        lambda k, v: ~(F.array_contains(F.array(*[F.lit(p) for p in NESTED_PREFIXES]), k)
                       | F.exists(F.array(*[F.lit(p + ":") for p in NESTED_PREFIXES]), lambda q: k.startswith(q))),
    )
    return out.withColumn("tags", keep)


def _suffix_map(tags: Column, key: str) -> Column:
    sub = F.map_filter(tags, lambda k, v: k.startswith(key + ":"))
    return F.transform_keys(sub, lambda k, v: F.substring(k, F.lit(len(key) + 2), F.length(k)))


def resolve_names(df: DataFrame) -> DataFrame:
    """Name and description locale maps (``name``, ``description`` columns).

    With a bare value, suffixes that are not locales are dropped and
    ``fr-FR`` defaults to the bare value.  Each locale of any name map then
    takes the first of name, alt_name, loc_name, official_name that has it.
    Finally ``fr`` becomes ``fr-FR`` when that is absent, and is dropped when
    equal to it.

    Every intermediate map is its own column: the optimizer keeps a costly
    expression that is read several times in a separate projection instead
    of copying it into each reader.
    """
    tags = F.col("tags")
    staged = df
    for key in TEXT_KEYS:
        m = _suffix_map(tags, key)
        bare = tags[key]
        locales_only = F.map_filter(m, lambda k, v: k.rlike(LOCALE))
        with_default = F.when(
            locales_only["fr-FR"].isNull(), F.map_concat(locales_only, F.create_map(F.lit("fr-FR"), bare))
        ).otherwise(locales_only)
        staged = staged.withColumn(f"_m_{key}", F.when(bare.isNotNull(), with_default).otherwise(m))
    maps = {k: F.col(f"_m_{k}") for k in TEXT_KEYS}
    staged = staged.withColumn(
        "_locales", F.array_distinct(F.flatten(F.array(*[F.map_keys(maps[k]) for k in NAME_KEYS]))))
    locales = F.col("_locales")
    staged = staged.withColumn("_name", F.map_from_arrays(
        locales, F.transform(locales, lambda loc: F.coalesce(*[maps[k][loc] for k in NAME_KEYS]))))

    def fr_moved(m: Column) -> Column:
        return F.when(
            m["fr-FR"].isNull() & m["fr"].isNotNull(),
            F.map_concat(F.map_filter(m, lambda k, v: k != "fr"), F.create_map(F.lit("fr-FR"), m["fr"])),
        ).otherwise(m)

    def fr_dropped(moved: Column) -> Column:
        return null_if_empty(F.map_filter(moved, lambda k, v: ~((k == "fr") & (v == moved["fr-FR"]))))

    staged = staged.withColumn("_name_moved", fr_moved(F.col("_name"))) \
        .withColumn("_desc_moved", fr_moved(maps["description"]))
    prefixes = TEXT_KEYS
    rest = F.map_filter(
        tags,
        lambda k, v: ~(F.array_contains(F.array(*[F.lit(p) for p in prefixes]), k)
                       | F.exists(F.array(*[F.lit(p + ":") for p in prefixes]), lambda q: k.startswith(q))),
    )
    out = staged.withColumn("name", fr_dropped(F.col("_name_moved"))) \
        .withColumn("description", fr_dropped(F.col("_desc_moved")))
    for k in ("alt_name", "loc_name", "official_name"):
        out = out.withColumn(k, null_if_empty(maps[k]))
    out = out.withColumn("tags", rest)
    return out.drop(*[f"_m_{k}" for k in TEXT_KEYS], "_locales", "_name", "_name_moved", "_desc_moved")


def merge_phone_street(df: DataFrame) -> DataFrame:
    """``phone`` is phone then mobile numbers; ``addr.street`` gathers number, name, place, unit and street."""
    lists = F.col("lists")
    phone = F.concat(F.coalesce(lists["phone"], F.array().cast("array<string>")),
                     F.coalesce(lists["mobile"], F.array().cast("array<string>")))
    addr = F.col("addr")
    parts = ["housenumber", "housename", "place", "unit", "street"]
    street = F.concat_ws(", ", *[addr[p] for p in parts])
    rest = F.map_filter(addr, lambda k, v: ~F.array_contains(F.array(*[F.lit(p) for p in parts + ["full"]]), k))
    new_addr = F.when(
        addr.isNotNull(),
        null_if_empty(F.map_concat(rest, F.when(street != "", F.create_map(F.lit("street"), street))
                                   .otherwise(empty_string_map()))),
    )
    # One projection: every new column reads the incoming lists and addr.
    return df.withColumns({
        "phone": F.when(F.size(phone) > 0, phone),
        "lists": F.map_filter(lists, lambda k, v: ~k.isin("phone", "mobile")),
        "addr": new_addr,
    })


def type_values(df: DataFrame) -> DataFrame:
    """Typed capacity, mapillary, panoramax, type, colour and length columns; invalid values dropped."""
    tags = F.col("tags")
    caps = keys_in(tags, CAPACITY_KEYS)
    ints = F.transform_values(
        caps,
        lambda k, v: F.when(v.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.regexp_replace(strip_ws(v), r"^\+", "").try_cast("bigint")),
    )
    capacities = F.map_filter(ints, lambda k, v: v.isNotNull() & (v > 0))
    m = tags["mapillary"]
    mapillary = F.when(m.rlike(r"^(0|-?[1-9][0-9]*)$"), m.try_cast("bigint"))
    pano = tags["panoramax"]
    typ = tags["type"]
    length = tags["length"]
    drop = CAPACITY_KEYS + ["mapillary", "panoramax", "type", "colour", "length"]
    # One projection: every new column reads the incoming tags.
    return df.withColumns({
        "capacities": capacities,
        "mapillary": mapillary,
        "panoramax": F.when(pano.rlike(UUID), pano),
        "type": F.when(typ != "multipolygon", typ),
        "colour": F.when(typ == "route", tags["colour"]),
        "length": F.when(length.endswith("m"), strip_ws(length)).otherwise(length),
        "tags": keys_not_in(tags, drop),
    })


def normalize_tags(df: DataFrame, extra_list_keys: list[str] | None = None) -> DataFrame:
    """All seven stages in order."""
    return (
        df.transform(fold_contacts)
        .transform(lambda d: split_values(d, extra_list_keys))
        .transform(clean_links)
        .transform(nest_keys)
        .transform(resolve_names)
        .transform(merge_phone_street)
        .transform(type_values)
    )
