from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F


def walk(schema, path=None):
    """Brute-force schema walk: (path, type, enum, required) of typed nodes below the root."""
    out = []
    req = set(schema.get("required") or [])
    children = [(k, v, k in req) for k, v in (schema.get("properties") or {}).items()]
    if isinstance(schema.get("additionalProperties"), dict):
        children.append(("*", schema["additionalProperties"], False))
    if isinstance(schema.get("items"), dict):
        children.append(("[]", schema["items"], False))
    for name, node, required in children:
        p = name if path is None else f"{path}.{name}"
        t = node.get("type")
        if isinstance(t, list):
            t = ",".join(sorted(t))
        if t is not None:
            enum = node.get("enum")
            out.append((p, t, sorted(str(e) for e in enum) if enum is not None else None, required))
        out.extend(walk(node, p))
    return out


def test_slugs(spark):
    # Made-up labels with accents, a ligature, quotes and signs.
    df = spark.createDataFrame([("Salon de thé  & café",), ("Œuvre «d'art» °1",)], "label STRING")
    from poiweave.functions.text import layer_slug, url_slug
    got = {r.label: (r.a, r.b) for r in df.select("label", layer_slug(F.col("label")).alias("a"),
                                                  url_slug(F.col("label")).alias("b")).collect()}
    assert got["Salon de thé  & café"] == ("salon-de-the-and-cafe", "salon-de-the-cafe")
    assert got["Œuvre «d'art» °1"] == ("oeuvre-dart-1", "oeuvre-dart-1")


def _rules(side):
    out = []
    for r in side:
        for bag, text in (("tags", r.tags_schema), ("natives", r.natives_schema)):
            for p, t, e, req in walk(json.loads(text)):
                out.append((r.source_name, r.layer, bag, p, t, e, req))
    return out
