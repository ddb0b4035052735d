from __future__ import annotations

from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.model import bag, to_features, vtext
from poiweave.operators.enrich import expand_isochrones


def test_zones_expand_features(spark):
    # Made-up features (one without geometry) and zones of two thresholds.
    df = spark.createDataFrame([("a", 1.0, 45.0), ("b", None, None)], "id STRING, lon DOUBLE, lat DOUBLE")
    feats = to_features(df, layer=F.lit("L"), id=F.col("id"), updated_at=F.lit("2024-01-01"),
                        geometry=G.point_or_null(F.col("lon"), F.col("lat")),
                        tags=bag({"name": vtext(F.lit("x"))}), natives=bag({"keep": vtext(F.lit("y"))}))
    square = {"type": "Polygon", "parts": [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]}
    zones = spark.createDataFrame([("a", 600, square), ("a", 300, square), ("b", 300, square)],
                                  "id STRING, threshold INT, geometry STRUCT<type: STRING, parts: "
                                  "ARRAY<ARRAY<ARRAY<DOUBLE>>>>")
    got = {r.id: r for r in expand_isochrones(feats, zones).collect()}
    assert set(got) == {"a,300", "a,600"}
    assert str(got["a,600"].tags["name"]) == '{"en-US":"10 minutes","fr-FR":"10 minutes"}'
    assert str(got["a,300"].tags["colour"]) != str(got["a,600"].tags["colour"])
    assert {k: str(v) for k, v in got["a,300"].natives.items()} == {"isochrones_thresolds": "300"}
    assert got["a,300"].geometry.type == "Polygon"
    plain = expand_isochrones(feats, zones, labelled=False).collect()
    assert sorted(r.id for r in plain) == ["a", "a"]
    assert all(set(r.natives) == {"keep", "isochrones_thresolds"} for r in plain)


def test_sheet_records_typed_by_column(spark):
    from poiweave.sources.sheets import sheet_features

    # Made-up sheet: numbers, a boolean, a choice list as JSON and as text, a text cell, a blank coordinate.
    records = spark.createDataFrame(
        [("1", {"lon": "1.5", "lat": "45", "n": "3", "ok": "true", "tags": '["a","b"]', "name": "Chez X"}),
         ("2", {"lon": "", "lat": "45", "n": "x", "ok": "no", "tags": "a, b", "name": None})],
        "id STRING, fields MAP<STRING,STRING>")
    columns = spark.createDataFrame([("lon", "Numeric", "Lon"), ("lat", "Numeric", "Lat"), ("n", "Int", "N"),
                                     ("ok", "Bool", "Ok"), ("tags", "ChoiceList", "Tags"), ("name", "Text", "Nom")],
                                    "col_id STRING, type STRING, label STRING")
    feats, rules, labels = sheet_features(records, columns, "sheet")
    got = {r.id: r for r in feats.collect()}
    n1 = {k: str(v) for k, v in got["1"].natives.items()}
    assert n1 == {"n": "3.0", "ok": "true", "tags": '["a","b"]', "name": '"Chez X"'}
    assert got["1"].geometry.type == "Point" and got["1"].updated_at == "1970-01-01"
    n2 = {k: str(v) for k, v in got["2"].natives.items()}
    assert n2 == {"ok": "false", "tags": '["a","b"]'} and got["2"].geometry is None
    assert {r.path: r.type for r in rules.collect()} == {"n": "number", "ok": "boolean", "tags": "array",
                                                         "name": "string"}
    assert labels.count() == 6
