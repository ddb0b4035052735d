from __future__ import annotations

import json

from pyspark.sql import functions as F

from poiweave.model import FEATURE_SCHEMA
from poiweave.operators.conflate import conflate_features, ranked


def _features(spark, rows):
    # Made-up features: (layer, id, key, tags as {k: v}).
    data = [(layer, fid, "2024-01-01", None, None, {k: v for k, v in tags.items()}, {}, None)
            for layer, fid, _, tags in rows]
    df = spark.createDataFrame(data, FEATURE_SCHEMA.replace("MAP<STRING, VARIANT>", "MAP<STRING, STRING>"))
    keys = {fid: k for _, fid, k, _ in rows}
    kmap = F.create_map(*[x for fid, k in keys.items() for x in (F.lit(fid), F.lit(k))])
    return df.select(
        "layer", "id", "updated_at", "source", "geometry",
        F.transform_values("tags", lambda k, v: v.cast("variant")).alias("tags"),
        F.create_map().cast("map<string,variant>").alias("natives"), "refs").withColumn("k", kmap[F.col("id")])


def test_first_input_wins_per_attribute(spark):
    a = _features(spark, [("L", "a1", "x", {"name": "A", "phone": "1"}), ("L", "a2", None, {"name": "lonely"})])
    b = _features(spark, [("M", "b1", "x", {"name": "B", "website": "w"}), ("M", "b2", "y", {"name": "only b"})])
    f = ranked([a.drop("k"), b.drop("k")], seq=F.lit(0))
    keys = a.select("id", "k").unionByName(b.select("id", "k"))
    f = f.join(keys, "id")
    got = {r.id: r for r in conflate_features(f, F.col("k")).collect()}
    assert set(got) == {"a1", "b2", "a2"}
    merged = got["a1"]
    tags = {k: str(v) for k, v in merged.tags.items()}
    assert merged.layer == "L" and merged.members == 2
    assert set(tags) == {"name", "phone", "website"}
    assert got["a2"].conflation_key is None and got["a2"].members == 1
    without = {r.id for r in conflate_features(f, F.col("k"), keep_keyless=False).collect()}
    assert without == {"a1", "b2"}


def test_conflation_is_idempotent(spark):
    a = _features(spark, [("L", "a1", "x", {"name": "A"}), ("L", "a3", "z", {"name": "C"})])
    f = ranked([a.drop("k")], seq=F.lit(0)).join(a.select("id", "k"), "id")
    once = conflate_features(f, F.col("k"))
    again = conflate_features(ranked([once.drop("conflation_key", "members")], seq=F.lit(0))
                              .join(a.select("id", "k"), "id"), F.col("k"))
    def norm(df):
        return sorted(tuple(r) for r in df.select("id", "layer", F.to_json("tags")).collect())

    assert norm(once) == norm(again)


def test_merge_is_shallow_and_keeps_partnerless_rows(spark):
    # Made-up features: the first input's addr wins whole; a keyed row without partner stays.
    a = _features(spark, [("L", "a1", "k", {"addr": '{"street":"1 rue A"}'})])
    b = _features(spark, [("M", "b1", "k", {"addr": '{"city":"Ville"}', "phone": '["05"]'}),
                          ("M", "b2", "solo", {"name": '"S"'})])
    f = ranked([a.drop("k"), b.drop("k")], seq=F.lit(0)).join(a.select("id", "k").unionByName(b.select("id", "k")), "id")
    got = {r.id: r for r in conflate_features(f, F.col("k")).collect()}
    assert set(got) == {"a1", "b2"}
    # Values are kept as the text they were given (the first input's whole addr, the second's phone).
    assert {k: json.loads(str(v)) for k, v in got["a1"].tags.items()} == {"addr": '{"street":"1 rue A"}',
                                                                         "phone": '["05"]'}
    assert got["b2"].members == 1 and got["b2"].layer == "M"
