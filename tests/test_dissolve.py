from __future__ import annotations

from pyspark.sql import functions as F

from poiweave.operators.dissolve import dissolve


def test_dissolve_keeps_common_attributes_and_unions_geometries(spark):
    # Made-up features: two overlapping lines and a repeated point in one group, a lone feature in another.
    rows = [
        ("L", "b", "2024-01-02", None, {"type": "LineString", "parts": [[[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]]},
         {"kind": '"x"', "name": '"B"'}, ["r1"], "g1"),
        ("L", "a", "2024-01-01", "src", {"type": "LineString", "parts": [[[2.0, 0.0], [1.0, 0.0]]]},
         {"kind": '"x"', "name": '"A"'}, ["r2"], "g1"),
        ("L", "c", "2023-05-05", None, {"type": "Point", "parts": [[[5.0, 5.0]]]}, {"kind": '"x"'}, None, "g1"),
        ("L", "d", "2022-01-01", None, {"type": "Point", "parts": [[[5.0, 5.0]]]}, {"kind": '"y"'}, ["r3"], "g2"),
    ]
    df = spark.createDataFrame(
        [(l, i, u, s, g, t, r, grp) for l, i, u, s, g, t, r, grp in rows],
        "layer STRING, id STRING, updated_at STRING, source STRING, "
        "geometry STRUCT<type: STRING, parts: ARRAY<ARRAY<ARRAY<DOUBLE>>>>, tags MAP<STRING,STRING>, "
        "refs ARRAY<STRING>, grp STRING")
    f = df.select("layer", "id", "updated_at", "source", "geometry",
                  F.transform_values("tags", lambda k, v: F.parse_json(v)).alias("tags"),
                  F.create_map().cast("map<string,variant>").alias("natives"), "refs", "grp")
    g = {r.group: r for r in dissolve(f, [F.col("grp")]).collect()}
    one = g['["g1"]']
    assert (one.id, one.updated_at, one.source, one.members) == ("a", "2024-01-02", "src", 3)
    assert {k: str(v) for k, v in one.tags.items()} == {"kind": '"x"'} and one.refs is None
    assert g['["g2"]'].refs == ["r3"]
    assert {s.type: s.parts for s in one.geometries} == {
        "LineString": [[[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]], "Point": [[[5.0, 5.0]]]}
    assert [s.type for s in g['["g2"]'].geometries] == ["Point"]
