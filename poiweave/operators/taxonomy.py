"""Category taxonomies: leaves, selector conditions, derived rules and labels, and classification.

A selector string such as ``["amenity"="restaurant"]["access"!="private"]``
is a run of bracketed conditions on raw tags:

``["k"]`` present, ``[!"k"]`` absent, ``["k"="v"]`` equal,
``["k"!="v"]`` not equal or absent, ``["k"~"re"]`` matches, ``["k"!~"re"]``
does not match or absent.

Classification joins elements to selectors on an *anchor* condition (the
first condition that needs the key to be present), evaluates the other
conditions on the element's own tags and never builds element-by-selector
pairs that cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONDITION = r'\[(!?)"([^"]*)"(?:(=|!=|~|!~)"([^"]*)")?\]'

# Largest selector table broadcast to the element scan.
MAX_BROADCAST_SELECTORS = 100_000


def leaf_name(super_id: Column, class_id: Column, subclass_id: Column) -> Column:
    """``super-class`` plus ``-sub`` when the subclass is set."""
    return F.concat_ws("-", super_id, class_id, subclass_id)


def taxonomy_leaves(ontology: DataFrame) -> DataFrame:
    """One row per leaf: first labels in table order, selectors in row order without repeats,
    sorted distinct extras, colour and icon of the first row.

    ``ontology`` rows are ordered by a ``row_no`` column when present, else
    by their position in the scan.
    """
    o = ontology if "row_no" in ontology.columns else ontology.withColumn("row_no", F.monotonically_increasing_id())
    o = o.withColumn("layer", leaf_name(F.col("super_id"), F.col("class_id"), F.col("subclass_id")))
    sel = (
        o.select("layer", "row_no", F.posexplode("osm_selector").alias("pos", "sel"))
        .groupBy("layer", "sel").agg(F.min(F.struct("row_no", "pos")).alias("o"))
        .groupBy("layer").agg(F.transform(F.array_sort(F.collect_list(F.struct("o", "sel"))), lambda x: x["sel"]).alias("selectors"))
    )
    base = o.groupBy("layer").agg(
        F.min_by("label_fr", F.when(F.col("label_fr").isNotNull(), F.col("row_no"))).alias("label_fr"),
        F.min_by("label_en", F.when(F.col("label_en").isNotNull(), F.col("row_no"))).alias("label_en"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("properties_extra")))).alias("extras"),
        F.min_by("color", "row_no").alias("color"),
        F.min_by("icon", "row_no").alias("icon"),
    )
    return base.join(sel, "layer", "left").select(
        "layer", "label_fr", "label_en",
        F.coalesce("selectors", F.array().cast("array<string>")).alias("selectors"),
        "extras", "color", "icon",
    )


def parse_conditions(selector: Column) -> Column:
    """A selector string to ``ARRAY<STRUCT<key, op, value>>`` with op in has, not_has, =, !=, ~, !~."""
    negs = F.regexp_extract_all(selector, F.lit(CONDITION), 1)
    keys = F.regexp_extract_all(selector, F.lit(CONDITION), 2)
    ops = F.regexp_extract_all(selector, F.lit(CONDITION), 3)
    vals = F.regexp_extract_all(selector, F.lit(CONDITION), 4)
    return F.transform(
        F.sequence(F.lit(0), F.size(keys) - 1),
        lambda i: F.struct(
            F.get(keys, i).alias("key"),
            F.when(F.get(ops, i) != "", F.get(ops, i))
            .when(F.get(negs, i) == "!", F.lit("not_has"))
            .otherwise(F.lit("has")).alias("op"),
            F.when(F.get(ops, i) != "", F.get(vals, i)).alias("value"),
        ),
    )


def selector_table(leaves: DataFrame) -> DataFrame:
    """(layer, selector_no, conditions, anchor_key, anchor_value) per selector of each leaf."""
    s = leaves.select("layer", F.posexplode("selectors").alias("selector_no", "selector"))
    s = s.withColumn("conditions", parse_conditions(F.col("selector")))
    positive = F.filter("conditions", lambda c: c["op"].isin("has", "=", "~"))
    anchor = F.get(positive, 0)
    return s.select(
        "layer", "selector_no", "selector", "conditions",
        F.coalesce(anchor["key"], F.lit("")).alias("anchor_key"),
        F.when(anchor["op"] == "=", anchor["value"]).alias("anchor_value"),
    )


def condition_holds(tags: Column, c: Column) -> Column:
    v = tags[c["key"]]
    matches = F.coalesce(F.regexp(v, c["value"]), F.lit(False))
    return (
        F.when(c["op"] == "has", v.isNotNull())
        .when(c["op"] == "not_has", v.isNull())
        .when(c["op"] == "=", F.coalesce(v == c["value"], F.lit(False)))
        .when(c["op"] == "!=", v.isNull() | (v != c["value"]))
        .when(c["op"] == "~", matches)
        .when(c["op"] == "!~", v.isNull() | ~matches)
        .otherwise(F.lit(False))
    )


def classify_by_selectors(elements: DataFrame, selectors: DataFrame, id_cols=("elem_type", "elem_id"),
                          tags: str = "tags") -> DataFrame:
    """(layer, *id_cols) for every element meeting all conditions of one of the layer's selectors.

    Elements are joined to selectors on the anchor key (and value for an
    equality anchor); selectors without a positive condition anchor on the
    empty key that every element carries once.  The selector side is
    broadcast when it has at most ``MAX_BROADCAST_SELECTORS`` rows.
    """
    el = elements.select(*id_cols, tags)
    keyed = el.select(
        *id_cols, tags,
        F.explode(F.concat(F.array(F.lit("")), F.map_keys(F.col(tags)))).alias("anchor_key"),
    )
    sel = selectors.select("layer", "conditions", "anchor_key", "anchor_value")
    n = sel.count()
    right = F.broadcast(sel) if n <= MAX_BROADCAST_SELECTORS else sel
    j = keyed.join(right, "anchor_key")
    j = j.where(F.col("anchor_value").isNull() | (F.col(tags)[F.col("anchor_key")] == F.col("anchor_value")))
    j = j.where(F.forall("conditions", lambda c: condition_holds(F.col(tags), c)))
    return j.select("layer", *id_cols).distinct()


def taxonomy_rules(leaves: DataFrame) -> DataFrame:
    """Per key of a non-negated condition (or an extra property): an enum of its ``=`` values, or null.

    ``type`` is ``string``; one row per key.
    """
    conds = selector_table(leaves).select(F.explode("conditions").alias("c")).select("c.*")
    pos = conds.where(F.col("op").isin("has", "=", "~")).select(
        "key", F.when(F.col("op") == "=", F.col("value")).alias("value")
    )
    extras = leaves.select(F.explode("extras").alias("key"), F.lit(None).cast("string").alias("value"))
    allk = pos.unionByName(extras)
    return allk.groupBy("key").agg(
        F.when(F.count("value") > 0, F.array_sort(F.collect_set("value"))).alias("enum")
    ).select("key", F.lit("string").alias("type"), "enum")


def taxonomy_translations(ontology: DataFrame, ignored=("name", "access", "ref")) -> DataFrame:
    """Labels lent by single-condition selectors: (key, value, locale, text).

    Conditions on ``ignored`` keys are dropped first; a selector left with one
    equality ``k=v`` gives ``(k, v)`` its leaf's labels.  When several leaves
    do, the last in (super_id, class_id, subclass_id nulls first) order wins.
    """
    o = ontology.select(
        "super_id", "class_id", "subclass_id", "label_fr", "label_en", F.explode("osm_selector").alias("sel")
    ).withColumn("conditions", parse_conditions(F.col("sel")))
    ign = F.array(*[F.lit(k) for k in ignored])
    o = o.withColumn("conditions", F.filter("conditions", lambda c: ~F.array_contains(ign, c["key"])))
    one = o.where((F.size("conditions") == 1) & (F.col("conditions")[0]["op"] == "="))
    one = one.select(
        F.col("conditions")[0]["key"].alias("key"), F.col("conditions")[0]["value"].alias("value"),
        F.struct(F.col("super_id"), F.col("class_id"), F.col("subclass_id").isNotNull().alias("has_sub"),
                 F.col("subclass_id")).alias("ord"),
        F.explode(F.array(
            F.struct(F.lit("fr-FR").alias("locale"), F.col("label_fr").alias("text")),
            F.struct(F.lit("en-US").alias("locale"), F.col("label_en").alias("text")),
        )).alias("l"),
    ).select("key", "value", "ord", "l.locale", "l.text")
    return one.where(F.col("text").isNotNull()).groupBy("key", "value", "locale").agg(
        F.max_by("text", "ord").alias("text")
    )
