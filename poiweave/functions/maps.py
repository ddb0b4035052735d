"""Map and array helpers shared by the attribute operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_wins(entries: Column) -> Column:
    """Drop entries whose key already appeared earlier in the array."""
    return let(entries, lambda all_: F.filter(all_, lambda e, i: ~F.exists(F.slice(all_, 1, i), lambda p: p["key"] == e["key"])))


def map_from_first(entries: Column) -> Column:
    """``map_from_entries`` that keeps the first entry of a repeated key instead of failing."""
    return F.map_from_entries(first_wins(F.filter(entries, lambda e: e.isNotNull() & e["key"].isNotNull())))


def entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def keys_in(m: Column, keys: list[str]) -> Column:
    arr = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(m, lambda k, v: F.array_contains(arr, k))


def keys_not_in(m: Column, keys: list[str]) -> Column:
    arr = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(m, lambda k, v: ~F.array_contains(arr, k))


def null_if_empty(m: Column) -> Column:
    return F.when(F.size(m) > 0, m)


def empty_string_map() -> Column:
    return F.create_map().cast("map<string,string>")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Inside higher-order functions the optimizer cannot share a repeated
    subexpression, so a costly value read several times would be computed
    each time; binding it to a variable computes it once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)
