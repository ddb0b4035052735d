"""Packed provider fields to typed values: lists, codes, durations, lengths, capacities, steps, categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions.maps import let
from poiweave.functions.text import is_blank, lenient_double, strict_long, strip_ws


def unpack_fields(c: Column, part: int | None = None, sep: str = "#", part_sep: str = "|") -> Column:
    """Split a packed column on ``sep``; blanks and later repeats dropped, order kept.

    With ``part`` (0-based) each item is first cut on ``part_sep`` and only
    that part kept, then blanks and repeats are dropped again.  A null
    column gives an empty list.
    """
    # Parts keep their own spacing; only blank ones (empty or white space) are dropped.
    parts = F.filter(F.coalesce(F.split(c, "\\" + sep if sep in ".^$|?*+()[]{}" else sep),
                                F.array().cast("array<string>")), lambda x: ~is_blank(x))
    items = F.array_distinct(parts)
    if part is None:
        return items
    picked = F.transform(items, lambda x: F.get(F.split(x, "\\" + part_sep), part))
    return F.array_distinct(F.filter(picked, lambda x: ~is_blank(x)))


def literal_map(mapping: dict[str, str | None]) -> Column:
    """A map literal of a small code vocabulary (kept in the plan, no join needed)."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v).cast("string"))])


def recode(code: Column, vocabulary: dict[str, str | None]) -> tuple[Column, Column]:
    """(value, known) of a code looked up after trimming.

    ``known`` is false for a code absent from the vocabulary; a code mapped
    to null gives a null value but is known.  Strict callers reject rows
    whose code is not known; lenient ones just take the null.
    """
    m = literal_map(vocabulary)
    key = strip_ws(code)
    return m[key], F.map_contains_key(m, key)


def recode_table(df: DataFrame, column: str, vocabulary: DataFrame, strict: bool = True,
                 out: str = "value") -> DataFrame:
    """Recode ``column`` through a vocabulary table ``(code, value)``.

    The vocabulary is broadcast (it is a code list, bounded by the
    provider's code space).  Adds ``out`` and ``known``; in strict mode rows
    with an unknown, non-null code get ``known`` false for the caller to
    reject.
    """
    v = vocabulary.select(F.col("code").alias("_code"), F.col("value").alias(out), F.lit(True).alias("known"))
    j = df.withColumn("_code", strip_ws(F.col(column))).join(F.broadcast(v), "_code", "left")
    return j.withColumn("known", F.coalesce("known", F.col(column).isNull())).drop("_code")


# Travel modes of itinerary practices (provider label -> route mode).
PRACTICES = {
    "à pied": "hiking",
    "à vélo": "bicycle",
    "à VTT": "mtb",
    "à cheval": "horse",
    "en canoë": "canoe",
    "à VAE": "bicycle:electric",
    "en gravel": "bicycle:gravel",
    "en course à pied": "running",
    "en voiture": "car",
}

# Difficulty labels (provider label -> level).
DIFFICULTIES = {
    "Très facile": "easy",
    "Facile": "easy",
    "Moyenne": "normal",
    "Difficile": "hard",
    "Très difficile": "hard",
}

_DURATION = r"^(?:([0-9]+)jours?)?(?:([0-9]+)h)?(?:([0-9]+))?"


def duration_minutes(text: Column) -> Column:
    """``1 jour 2h30`` -> 1590, ``2h30`` -> 150, ``02:15`` -> 2 (only the leading number counts)."""
    s = F.lower(F.regexp_replace(text, " ", ""))

    def grp(i):
        return F.coalesce(F.nullif(F.regexp_extract(s, _DURATION, i), F.lit("")).cast("bigint"), F.lit(0))

    return F.when(text.isNotNull(), (grp(1) * 24 + grp(2)) * 60 + grp(3))


def route_length(distance: Column) -> Column:
    """Leading number of a length written with a decimal point or comma."""
    return lenient_double(F.regexp_replace(distance, ",", "."))


def route_entries(packed: Column, distance: Column, practices: dict[str, str] = PRACTICES,
                  difficulties: dict[str, str] = DIFFICULTIES) -> Column:
    """``practice|duration|difficulty`` entries (joined by ``#``) to one struct per mode.

    Returns ``ARRAY<STRUCT<mode, difficulty, duration_minutes, length>>`` in
    first-appearance order where the last entry of a mode wins; an entry
    with an unknown practice has a null ``mode`` (callers reject the row).
    """
    pm = literal_map(practices)
    dm = literal_map(difficulties)
    entries = F.transform(F.split(packed, "#"), lambda e: F.split(e, "\\|"))
    typed = F.transform(entries, lambda f: F.struct(
        pm[F.get(f, 0)].alias("mode"),
        dm[F.get(f, 2)].alias("difficulty"),
        duration_minutes(F.get(f, 1)).alias("duration_minutes"),
        route_length(distance).alias("length"),
    ))

    def first_of_mode(all_: Column) -> Column:
        return F.filter(all_, lambda e, i: ~F.exists(F.slice(all_, 1, i), lambda p: p["mode"] == e["mode"]))

    def merged(all_: Column) -> Column:
        return let(let(F.reverse(all_), first_of_mode), lambda last: F.transform(
            first_of_mode(all_), lambda e: F.get(F.filter(last, lambda l: l["mode"] == e["mode"]), 0)))

    return let(typed, merged)


def has_unknown_practice(packed: Column, practices: dict[str, str] = PRACTICES) -> Column:
    pm = literal_map(practices)
    return F.coalesce(F.exists(F.split(packed, "#"), lambda e: pm[F.get(F.split(e, "\\|"), 0)].isNull()), F.lit(False))


def route_metrics(df: DataFrame, id_col: str, packed: str, distance: str):
    """(routes, rejected): one row per input row and travel mode, and the rows with an unknown practice."""
    bad = has_unknown_practice(F.col(packed))
    good = df.where(~bad & F.col(packed).isNotNull())
    routes = good.select(F.col(id_col).alias("id"), F.explode(route_entries(F.col(packed), F.col(distance))).alias("r"))
    return routes.select("id", "r.*"), df.where(bad)


def explode_steps(df: DataFrame, id_col: str, packed: str, updated: str, layer: str) -> DataFrame:
    """Itinerary steps with coordinates, numbered from 0 after dropping those without.

    Step fields (``|``-separated): id, name, description, -, -, LON, LAT,
    image, caption, credit; blank fields are null.  Returns id
    ``<parent>.<layer>.<n>``, parent, n, name, description, lon, lat, image
    and updated_at (the parent's).  Filtering and numbering happen inside
    each row's own array, so the step table needs no shuffle.
    """
    def field(f, i):
        v = F.get(f, i)
        return F.when(~is_blank(v), v)

    parsed = F.transform(F.split(packed, "#"), lambda s: F.split(s, "\\|"))
    structs = F.transform(parsed, lambda f: F.struct(
        field(f, 0).alias("step_ref"), field(f, 1).alias("name"), field(f, 2).alias("description"),
        field(f, 5).alias("LON"), field(f, 6).alias("LAT"), field(f, 7).alias("image"),
    ))
    kept = F.filter(structs, lambda s: s["LON"].isNotNull() & s["LAT"].isNotNull())
    steps = df.select(id_col, updated, F.posexplode(kept).alias("n", "s"))
    return steps.select(
        F.concat_ws(".", F.col(id_col), F.lit(layer), F.col("n").cast("string")).alias("id"),
        F.col(id_col).alias("parent"), "n", "s.name", "s.description",
        lenient_double(F.col("s.LON")).alias("lon"), lenient_double(F.col("s.LAT")).alias("lat"),
        "s.image", F.col(updated).alias("updated_at"),
    )


def strict_capacity(c: Column) -> Column:
    """An integer read strictly: optional sign and digits only after trimming; zero kept."""
    return strict_long(c)


def fold_category_tags(labels: Column, vocabulary: dict[str, list[tuple[str, str]]]) -> Column:
    """Category labels to a tag map, merged in label order.

    ``vocabulary`` maps a label to ``(tag, value)`` pairs.  Values of one tag
    are unioned in order without repeats (``MAP<STRING, ARRAY<STRING>>``);
    callers that need a scalar take the last element.  Unknown labels are
    ignored.
    """
    m = F.create_map(*[
        x for label, pairs in vocabulary.items()
        for x in (F.lit(label), F.array(*[F.struct(F.lit(t).alias("tag"), F.lit(v).alias("value")) for t, v in pairs]))
    ])
    pairs = F.flatten(F.transform(labels, lambda l: F.coalesce(m[l], F.array().cast("array<struct<tag:string,value:string>>"))))
    tags = F.array_distinct(F.transform(pairs, lambda p: p["tag"]))
    return F.map_from_arrays(
        tags,
        F.transform(tags, lambda t: F.array_distinct(F.transform(F.filter(pairs, lambda p: p["tag"] == t), lambda p: p["value"]))),
    )
