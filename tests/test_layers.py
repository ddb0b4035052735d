from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.model import to_features
from poiweave.sources.layers import UndeclaredLayerError, published_manifest, read_layers, write_layers


def _features(spark, rows):
    # Made-up points: (layer, id).
    df = spark.createDataFrame(rows, "layer STRING, id STRING")
    return to_features(df, layer=F.col("layer"), id=F.col("id"), updated_at=F.lit("2024-01-01"),
                       geometry=G.point(F.lit(1.0), F.lit(45.0)))


def _layers(spark, rows):
    return spark.createDataFrame(rows, "layer STRING, internal BOOLEAN")


def test_every_declared_layer_is_written_and_counted(spark, tmp_path):
    out = str(tmp_path)
    m = write_layers(_features(spark, [("a", "1"), ("a", "2"), ("b/c", "3")]),
                     _layers(spark, [("a", False), ("b/c", True), ("empty", False)]), out)
    got = {r.layer: (r.n_features, r.internal, r.file_name) for r in m.collect()}
    assert got == {"a": (2, False, "a"), "b/c": (1, True, "b_c"), "empty": (0, False, "empty")}
    back = read_layers(spark, out)
    assert sorted((r.layer, r.id) for r in back.collect()) == [("a", "1"), ("a", "2"), ("b/c", "3")]
    assert [spark.read.parquet(f).count() for f in glob.glob(f"{out}/data/*/visibility=public/layer_file=empty")] == [0]


def test_undeclared_layer_is_refused(spark, tmp_path):
    with pytest.raises(UndeclaredLayerError):
        write_layers(_features(spark, [("a", "1"), ("zzz", "2")]), _layers(spark, [("a", False)]), str(tmp_path))


def test_partial_refresh_replaces_only_its_layers(spark, tmp_path):
    out = str(tmp_path)
    write_layers(_features(spark, [("a", "1"), ("b", "2")]), _layers(spark, [("a", False), ("b", False)]), out)
    write_layers(_features(spark, [("b", "3"), ("b", "4")]), _layers(spark, [("b", False)]), out,
                 only_declared=True)
    back = sorted((r.layer, r.id) for r in read_layers(spark, out).collect())
    assert back == [("a", "1"), ("b", "3"), ("b", "4")]
    manifest = {r.layer: r.n_features for r in published_manifest(spark, out).collect()}
    assert manifest == {"a": 1, "b": 2}


def test_refused_run_leaves_the_last_output(spark, tmp_path):
    out = str(tmp_path)
    write_layers(_features(spark, [("a", "1")]), _layers(spark, [("a", False)]), out)
    with pytest.raises(UndeclaredLayerError):
        write_layers(_features(spark, [("a", "2"), ("zzz", "3")]), _layers(spark, [("a", False)]), out)
    assert [(r.layer, r.id) for r in read_layers(spark, out).collect()] == [("a", "1")]


def test_partial_refresh_empties_a_layer(spark, tmp_path):
    out = str(tmp_path)
    write_layers(_features(spark, [("a", "1"), ("b", "2")]), _layers(spark, [("a", False), ("b", False)]), out)
    m = write_layers(_features(spark, [("b", "2")]).where("id = '9'"), _layers(spark, [("b", False)]), out,
                     only_declared=True)
    assert {r.layer: r.n_features for r in m.collect()} == {"a": 1, "b": 0}
    again = write_layers(_features(spark, [("b", "5")]), _layers(spark, [("b", False)]), out, only_declared=True)
    assert {r.layer: r.n_features for r in again.collect()} == {"a": 1, "b": 1}
    assert sorted((r.layer, r.id) for r in read_layers(spark, out).collect()) == [("a", "1"), ("b", "5")]
    write_layers(_features(spark, [("b", "5")]).where("id = '9'"), _layers(spark, [("b", False)]), out, only_declared=True)
    assert [(r.layer, r.id) for r in read_layers(spark, out).collect()] == [("a", "1")]


def test_files_per_layer_bounds_output_files(spark, tmp_path):
    out = str(tmp_path)
    rows = [("big", str(i)) for i in range(200)] + [("small", "x")]
    write_layers(_features(spark, rows).repartition(16), _layers(spark, [("big", False), ("small", False)]), out,
                 files_per_layer=3)
    files = [f for f in glob.glob(f"{out}/data/*/visibility=public/layer_file=big/*.parquet")]
    assert 1 <= len(files) <= 3
    assert read_layers(spark, out).count() == 201


def test_run_that_stops_midway_leaves_the_last_output(spark, tmp_path):
    out = str(tmp_path)
    write_layers(_features(spark, [("a", "1")]), _layers(spark, [("a", False)]), out)
    broken = _features(spark, [("a", "2"), ("a", "x")]).withColumn(
        "updated_at", F.when(F.col("id") == "x", F.raise_error(F.lit("stopped"))).otherwise(F.col("updated_at")))
    with pytest.raises(Exception, match="stopped"):
        write_layers(broken, _layers(spark, [("a", False)]), out)
    assert [(r.layer, r.id) for r in read_layers(spark, out).collect()] == [("a", "1")]


def test_failed_run_shows_its_undeclared_layers(spark, tmp_path):
    out = str(tmp_path)
    write_layers(_features(spark, [("a", "1")]), _layers(spark, [("a", False)]), out)
    m = write_layers(_features(spark, [("a", "2"), ("z/z", "3")]), _layers(spark, [("a", False)]), out, strict=False)
    assert {(r.layer, r.file_name, r.declared, r.n_features) for r in m.collect()} == {("a", "a", True, 1), ("z/z", "z_z", False, 1)}
    assert {r.layer: r.n_features for r in published_manifest(spark, out).collect()} == {"a": 1}
    assert [(r.layer, r.id) for r in read_layers(spark, out).collect()] == [("a", "1")]
