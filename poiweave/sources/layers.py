"""Publishing layers and reading them back.

``write_layers`` writes one output per declared layer, empty layers
included, as Parquet (default) or line-delimited GeoJSON, into a new folder
of the run.  What counts as published is said by the manifest alone: a table
whose latest version names, for every layer, the run that holds it.  A
version is one small file that appears at once, after its data.  A run that
stops earlier, or fails, leaves the layers of the version before readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.model import FEATURE_SCHEMA
from poiweave.session import written

MANIFEST_COLUMNS = ["layer", "file_name", "internal", "folder", "declared", "n_features"]
MANIFEST_SCHEMA = ("layer STRING, file_name STRING, internal BOOLEAN, folder STRING, declared BOOLEAN, n_features BIGINT, "
                   "visibility STRING, run STRING, version BIGINT, failed BOOLEAN")


def file_name(layer_col):
    return F.regexp_replace(layer_col, "/", "_")


class UndeclaredLayerError(ValueError):
    pass


def geojson_text() -> Column:
    """The GeoJSON text of a feature row."""
    props = F.to_json(F.struct(
        F.col("id"), F.col("updated_at"), F.col("source"),
        F.col("tags"), F.col("natives"), F.col("refs"),
    ))
    return F.concat(
        F.lit('{"type":"Feature","geometry":'), F.coalesce(G.geojson(F.col("geometry")), F.lit("null")),
        F.lit(',"properties":'), props, F.lit("}"),
    )


def geojson_lines(features: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per feature (``value`` column)."""
    return features.select(geojson_text().alias("value"), "layer")


UNDECLARED = "undeclared"
PARTITIONS = ["visibility", "layer_file"]


def _folder(spark: SparkSession, path: str) -> tuple:
    """The file system of a path and the path as its object."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    """All versions of the manifest under ``path``."""
    files, folder = _folder(spark, f"{path}/manifest")
    if not files.exists(folder):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def published_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The layers that are published under ``path`` now: the rows of the latest version that didn't fail."""
    versions = _manifest(spark, path).where("NOT failed")
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(latest))


def _copy_empty(spark: SparkSession, fmt: str, folders: list[str]) -> None:
    """Give every folder the same empty file, written once."""
    schema = FEATURE_SCHEMA if fmt == "parquet" else "value STRING"
    spark.createDataFrame([], schema).coalesce(1).write.format(fmt).save(folders[0])
    files, first = _folder(spark, folders[0])
    copy, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders[1:]:
        copy(files, first, files, _folder(spark, folder)[1], False, conf)


def write_layers(features: DataFrame, layers: DataFrame, path: str, fmt: str = "parquet",
                 strict: bool = True, only_declared: bool = False, files_per_layer: int | None = None) -> DataFrame:
    """Publish the features of each declared layer under ``path``; returns the manifest.

    Features are written once, below ``data/run=<id>``, and counted from what was written.  Features of a layer missing
    from ``layers`` fail the run: they are put aside under ``visibility=undeclared``, the manifest records the run as
    failed, and what was published before stays.  In strict mode ``UndeclaredLayerError`` is raised then, otherwise the
    failed run's manifest is returned, undeclared layers included.  With ``only_declared`` the declared layers replace
    only themselves, those that are now empty included, and every other layer stays published (a partial refresh);
    otherwise they replace all layers.  One run at a time may publish to a ``path``.

    By default every task writes the layers it holds (no shuffle, but up to
    one file per task and layer).  ``files_per_layer`` instead shuffles rows
    on the layer and a hash of the id into that many buckets: each layer
    gets at most that many files, and a layer holding most rows is still
    spread over that many tasks.
    """
    spark = features.sparkSession
    if fmt not in ("parquet", "geojsonseq"):
        raise ValueError(f"unknown format {fmt}")
    version = (_manifest(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    run = uuid.uuid4().hex
    folder = f"{path}/data/run={run}"
    declared = layers.where(F.col("layer").isNotNull()).groupBy("layer").agg(
        F.coalesce(F.bool_or("internal"), F.lit(False)).alias("internal"))
    # Written first, so that its true size decides how features join it.
    places = written(declared.select(
        "layer", "internal",
        F.when(F.col("internal"), F.lit("internal")).otherwise(F.lit("public")).alias("visibility"),
        file_name(F.col("layer")).alias("layer_file"),
    ), "layers")
    placed = features.join(places.drop("internal"), "layer", "left").withColumns({
        "visibility": F.coalesce("visibility", F.lit(UNDECLARED)), "layer_file": F.coalesce("layer_file", file_name(F.col("layer")))})
    if files_per_layer:
        bucket = F.pmod(F.xxhash64("id"), F.lit(files_per_layer))
        placed = placed.repartition(*[F.col(c) for c in PARTITIONS], bucket)
    kind, out = ("parquet", placed.select(*features.columns, *PARTITIONS)) if fmt == "parquet" else (
        "text", placed.select(geojson_text().alias("value"), *PARTITIONS))
    out.write.format(kind).partitionBy(*PARTITIONS).save(folder)
    schema = f"{'layer' if fmt == 'parquet' else 'value'} STRING, visibility STRING, layer_file STRING"
    counts = spark.read.schema(schema).format(kind).load(folder).groupBy(*PARTITIONS).agg(
        F.count("*").alias("n_features"), F.first("layer" if fmt == "parquet" else "layer_file").alias("own_name"))

    # The manifest has one row per layer, so it may pass through the driver.
    rows = places.join(counts, PARTITIONS, "full").select(
        F.coalesce("layer", "own_name").alias("layer"), F.col("layer_file").alias("file_name"),
        F.coalesce("internal", F.lit(False)).alias("internal"),
        F.when(F.col("internal"), F.lit("internal/")).otherwise(F.lit("")).alias("folder"),
        (F.col("visibility") != UNDECLARED).alias("declared"), F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"),
        "visibility", F.lit(run).alias("run")).collect()
    empty = [f"{folder}/visibility={r.visibility}/layer_file={r.file_name}" for r in rows if not r.n_features]
    if empty:
        _copy_empty(spark, kind, empty)
    bad = [r.layer for r in rows if not r.declared]
    if only_declared and not bad:
        own = {(r.visibility, r.file_name) for r in rows}
        rows += [r[:8] for r in published_manifest(spark, path).collect() if (r.visibility, r.file_name) not in own]
    state = spark.createDataFrame([(*r, version, bool(bad)) for r in rows], MANIFEST_SCHEMA)
    # One file, so that the version is there in full or not at all.
    state.coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    if bad and strict:
        raise UndeclaredLayerError(f"features in undeclared layers: {sorted(map(str, bad))}")
    return state.select(MANIFEST_COLUMNS)


def published_data(spark: SparkSession, path: str) -> DataFrame:
    """The features of all published Parquet layers under ``path``, with their ``visibility`` and ``layer_file``."""
    schema = f"{FEATURE_SCHEMA}, run STRING, visibility STRING, layer_file STRING"
    state = published_manifest(spark, path).select("run", "visibility", F.col("file_name").alias("layer_file"))
    folders = [f"{path}/data/run={r.run}" for r in state.select("run").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema).drop("run")
    data = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders)
    return data.join(state, ["run", *PARTITIONS], "left_semi").drop("run")


def read_layers(spark: SparkSession, path: str, native_keys: list[str] | None = None) -> DataFrame:
    """Read published Parquet layers back (canonical features).

    When a layer exists both as public and internal output the internal
    copy wins.  ``native_keys`` keeps only those natives.
    """
    data = published_data(spark, path)
    internal_layers = published_manifest(spark, path).where("visibility = 'internal' AND n_features > 0").select("layer")
    public_only = data.where(F.col("visibility") == "public").join(internal_layers, "layer", "left_anti")
    f = data.where(F.col("visibility") == "internal").unionByName(public_only).select(FEATURE_SCHEMA_COLUMNS)
    if native_keys is not None:
        keys = F.array(*[F.lit(k) for k in native_keys])
        f = f.withColumn("natives", F.map_filter("natives", lambda k, v: F.array_contains(keys, k)))
    return f


FEATURE_SCHEMA_COLUMNS = ["layer", "id", "updated_at", "source", "geometry", "tags", "natives", "refs"]


def write_catalog(layers: DataFrame, path: str, rules: DataFrame | None = None,
                  translations: DataFrame | None = None, selectors: DataFrame | None = None) -> None:
    """Write the catalog sidecars as JSON: metadata, rules, labels and selectors."""
    layers.write.mode("overwrite").json(f"{path}/metadata")
    for name, df in (("rules", rules), ("translations", translations), ("selectors", selectors)):
        if df is not None:
            df.write.mode("overwrite").json(f"{path}/{name}")
