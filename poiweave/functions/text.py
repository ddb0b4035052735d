"""Text helpers built only from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: space, tab, line feed,
# vertical tab, form feed, carriage return and NUL.
WS_CLASS = "[ \\t\\n\\x0B\\f\\r\\x00]"

_NUMERIC_PREFIX = r"^[+-]?[0-9]+(\.[0-9]+)?"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (see ``WS_CLASS``)."""
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for null or a text that is empty after stripping white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def nonblank(c: Column) -> Column:
    """The text, or null when it is blank."""
    return F.when(~is_blank(c), c)


def lenient_double(c: Column) -> Column:
    """Read a number the forgiving way: the longest leading numeric prefix, else 0.

    ``"12.5 km"`` gives 12.5, ``"0,95"`` gives 0 and ``"n.c."`` gives 0.
    Null and blank inputs give null.
    """
    s = strip_ws(c)
    prefix = F.regexp_extract(s, _NUMERIC_PREFIX, 0)
    return F.when(is_blank(c), F.lit(None).cast("double")).otherwise(
        F.when(prefix == "", F.lit(0.0)).otherwise(prefix.cast("double"))
    )


def strict_long(c: Column) -> Column:
    """An optional sign and decimal digits only (after trimming), else null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), F.regexp_replace(s, r"^\+", "").try_cast("bigint"))


def split_clean(c: Column, sep: str) -> Column:
    """Split on a literal separator, strip each part, drop blank parts; order and repeats kept."""
    parts = F.split(c, _quote(sep))
    return F.filter(F.transform(parts, strip_ws), lambda x: x != F.lit(""))


def split_distinct(c: Column, sep: str) -> Column:
    """Like ``split_clean`` but later repeats are dropped; null input gives an empty list."""
    return F.coalesce(F.array_distinct(split_clean(c, sep)), F.array().cast("array<string>"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


# English three-letter month names used by opening-hours texts.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_day(iso_date: Column) -> Column:
    """``yyyy-MM-dd`` to ``Mon DD`` (English month, two-digit day)."""
    months = F.array(*[F.lit(m) for m in MONTHS])
    m = F.substring(iso_date, 6, 2).try_cast("int")
    return F.concat(F.get(months, m - 1), F.lit(" "), F.substring(iso_date, 9, 2))


def dmy_to_iso(c: Column) -> Column:
    """``dd/MM/yyyy`` to ``yyyy-MM-dd``; anything else gives null."""
    return F.when(
        c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2)),
    )


# Latin letters with diacritics and the plain letters they fold to (same position).
ACCENTED = "àáâãäåāăąèéêëēĕėęěìíîïĩīĭįòóôõöøōŏőùúûüũūŭůűųýÿçćĉċčñńņňďđĝğġģĥħĵķĺļľłŕŗřśŝşšţťŧŵŷźżž"
PLAIN = "aaaaaaaaaeeeeeeeeeiiiiiiiiooooooooouuuuuuuuuuyycccccnnnnddgggghhjkllllrrrsssstttwyzzz"
# Ligatures that fold to two letters.
LIGATURES = {"œ": "oe", "æ": "ae", "Œ": "OE", "Æ": "AE", "ß": "ss"}


def fold_accents(c: Column) -> Column:
    """Remove diacritics from Latin letters (``é`` to ``e``, ``Ç`` to ``C``, ``œ`` to ``oe``)."""
    out = F.translate(c, ACCENTED + ACCENTED.upper(), PLAIN + PLAIN.upper())
    for lig, plain in LIGATURES.items():
        out = F.regexp_replace(out, lig, plain)
    return out


def layer_slug(label: Column) -> Column:
    """A layer name from a label: ``Salon de thé & café`` gives ``salon-de-the-and-cafe``."""
    s = strip_ws(F.regexp_replace(label, r"\s+", " "))
    s = F.regexp_replace(F.regexp_replace(s, " ", "-"), "&", "and")
    s = F.regexp_replace(fold_accents(s), r"[^\p{L}\p{N}_-]", "")
    return F.lower(F.regexp_replace(s, "-+", "-"))


def url_slug(label: Column) -> Column:
    """A detail-link slug: accents removed, quotes and signs deleted, other runs of symbols as ``-``."""
    s = F.regexp_replace(fold_accents(label), "[°«»/'\"’><®]", "")
    s = F.regexp_replace(F.lower(s), "[^a-z0-9_-]+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")
