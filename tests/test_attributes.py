from __future__ import annotations

from pyspark.sql import functions as F

from poiweave.functions.maps import entry, map_from_first
from poiweave.plans.osm import _first_entries


def _bags(spark, rows):
    # Made-up features: (id, tags, natives) with JSON-text values.
    df = spark.createDataFrame(rows, "id STRING, tags MAP<STRING,STRING>, natives MAP<STRING,STRING>")
    return df.select("id", F.lit("L").alias("layer"),
                     F.transform_values("tags", lambda k, v: F.parse_json(v)).alias("tags"),
                     F.transform_values("natives", lambda k, v: F.parse_json(v)).alias("natives"))


def _text(m):
    return {k: str(v) for k, v in (m or {}).items()}


def test_costly_entries_are_worked_out_once_per_row(spark, capsys):
    """Repeated keys are dropped without computing all entries again for each of them."""
    df = spark.createDataFrame([([("a", "x"), ("A", "y"), ("b", "z")],)], "m ARRAY<STRUCT<key: STRING, value: STRING>>")
    loud = F.transform("m", lambda e: entry(F.upper(e["key"]), e["value"]))
    for keep_first in (map_from_first, _first_entries):
        out = df.select(keep_first(loud).alias("m"))
        out.explain()
        assert capsys.readouterr().out.count("upper(") == 1
        assert out.first().m == {"A": "x", "B": "z"}
