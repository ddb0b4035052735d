"""Refreshing published outputs: the whole project, a subset of layers, and cached enrichments.

Outputs are replaced without a window in which readers see half a run:

* a full refresh writes every job into a new run folder and then points
  ``CURRENT`` at it (a one-line file written beside and renamed into place);
* a partial refresh overwrites only the partitions of the layers it
  recomputes (Spark's dynamic partition overwrite commits them together);
* the enrichment cache is versioned the same way as a full refresh.

Nothing is deleted: earlier runs stay in their folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.operators import catalog as C
from poiweave.operators.geocode import reverse_geocode
from poiweave.operators.quality import geometry_status
from poiweave.operators.validate import check_attributes
from poiweave.plans import catalog, feeds, osm, syndication, tourism, transit
from poiweave.session import run_dir, work_dir, written
from poiweave.sources.layers import published_manifest, read_layers, write_layers
from poiweave.sources.tables import read_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def point_current(spark: SparkSession, root_out: str, run: str) -> None:
    """Make ``<root_out>/CURRENT`` name ``run``: written to a fresh file, then renamed over the old pointer."""
    fs, _, jvm = _fs(spark, root_out)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root_out}/.CURRENT-{uuid.uuid4().hex}")
    stream = fs.create(tmp, True)
    stream.write(bytearray(run.encode("utf-8")))
    stream.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{root_out}/CURRENT")
    if not fs.rename(tmp, target):
        # Local and object stores refuse to rename over a file: move the old pointer aside first.
        old = jvm.org.apache.hadoop.fs.Path(f"{root_out}/.CURRENT-replaced-{uuid.uuid4().hex}")
        fs.rename(target, old)
        if not fs.rename(tmp, target):
            raise RuntimeError(f"could not publish {root_out}/CURRENT")


def current_run(spark: SparkSession, root_out: str) -> str | None:
    """The run folder ``CURRENT`` names, or None before the first run."""
    fs, _, jvm = _fs(spark, root_out)
    target = jvm.org.apache.hadoop.fs.Path(f"{root_out}/CURRENT")
    if not fs.exists(target):
        return None
    return spark.read.text(f"{root_out}/CURRENT").first().value.strip()


# ---------------------------------------------------------------- reading back

def canonical_feature_rows(spark: SparkSession, root: str, out_dir: str | None = None,
                           native_keys: tuple[str, ...] = ("ref_provider", "type_code")) -> DataFrame:
    """Published layers read back with their bags and refs; an internal copy of a layer wins over the public one.

    Publishes the transit job, then republishes its stop layer as internal
    into the same folder, so both copies exist; reading back keeps the
    internal one.
    """
    base = out_dir or run_dir(spark, "published")
    transit.gtfs_transit_layers(spark, root, out_dir=base, job="canonical")
    path = f"{base}/canonical"
    published = read_layers(spark, path)
    stops = published.where(F.col("layer").endswith("-stop")).withColumn(
        "natives", F.map_concat("natives", F.create_map(F.lit("type_code"), F.lit("stop").cast("variant"))))
    internal = stops.select("layer").distinct().select("layer", F.lit(True).alias("internal"))
    write_layers(stops, internal, path, only_declared=True)
    back = read_layers(spark, path, native_keys=list(native_keys))
    return back.select("layer", "id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                       F.size("tags").alias("n_tags"), F.to_json("natives").alias("natives_json"),
                       F.size(F.coalesce("refs", F.array())).alias("n_refs"))


# ---------------------------------------------------------------- full refresh

def project_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                    as_of: str = "2025-06-01") -> DataFrame:
    """Run every job into a new run folder, merge the catalog, revalidate public layers, then switch ``CURRENT``.

    Returns per job and layer the published count and the number of
    attribute errors found by the project-wide revalidation.
    """
    base = out_dir or work_dir(spark) + "/poiweave/project"
    run = f"runs/{uuid.uuid4().hex}"
    folder = f"{base}/{run}"
    transit.gtfs_transit_layers(spark, root, out_dir=folder)
    osm.osm_poi_layers(spark, root, out_dir=folder)
    syndication.syndication_layers(spark, root, out_dir=folder)
    tourism.tourism_layers(spark, root, out_dir=folder)
    feeds.trek_layer(spark, root, out_dir=folder)
    feeds.agenda_event_layer(spark, root, as_of=as_of, out_dir=folder)
    catalog.catalog_publish(spark, root, out_dir=folder)
    jobs = ["littoral", "osm", "syndication", "tourism", "treks", "agenda"]
    sidecars = read_table(spark, root, "layer_sidecars")
    rules = written(C.schema_rules(sidecars), "rules")
    published = None
    for job in jobs:
        f = read_layers(spark, f"{folder}/{job}").withColumn("job", F.lit(job))
        published = f if published is None else published.unionByName(f)
    public = published.join(C.merge_catalogs(sidecars).where("internal").select("layer"), "layer", "left_anti")
    findings = check_attributes(public, rules).where(F.col("severity") == "error")
    findings.write.mode("overwrite").parquet(f"{folder}/revalidation")
    point_current(spark, base, run)
    counts = published.groupBy("job", "layer").agg(F.count(F.lit(1)).alias("published"))
    errors = spark.read.parquet(f"{folder}/revalidation").groupBy("layer").agg(
        F.countDistinct("id").alias("features_with_errors"))
    return counts.join(errors, "layer", "left").select(
        "job", "layer", "published", F.coalesce("features_with_errors", F.lit(0)).alias("features_with_errors"))


# ---------------------------------------------------------------- partial refresh

def refresh_osm_layers(spark: SparkSession, root: str, out: str, leaves: list[str] | None = None,
                       prefixes: list[str] | None = None) -> DataFrame:
    """Recompute the OSM job for some taxonomy leaves and replace only their layers under ``out``.

    The leaves are chosen by name or prefix; other layers already published
    under ``out`` are untouched.  A run stopped midway leaves the previous
    layers in place (partitions are committed together), so rerunning the
    same call resumes it.  Features fail and pass the geometry check exactly as
    in the full job.  Returns the manifest rows of the refreshed layers.
    """
    chosen = F.lit(False)
    for name in leaves or []:
        chosen = chosen | (F.col("layer") == name)
    for prefix in prefixes or []:
        chosen = chosen | F.col("layer").startswith(prefix)
    feats, leaf_table = osm.osm_poi_features(spark, root, chosen=chosen)
    picked = leaf_table.select("layer").distinct()
    declared = picked.select("layer", F.create_map(F.lit("fr-FR"), F.col("layer")).alias("name"),
                             F.lit(None).cast("string").alias("attribution"), F.lit(False).alias("internal"))
    subset = feats.join(picked, "layer", "left_semi").withColumn("_status", geometry_status(F.col("geometry")))
    good, _ = osm.split_by_geometry(subset)
    manifest = write_layers(good, declared, out, only_declared=True)
    return manifest.join(picked, "layer", "left_semi")


def partial_layer_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the OSM job, then refresh only its hosting leaves; returns the manifest after the refresh."""
    base = out_dir or run_dir(spark, "published")
    osm.osm_poi_layers(spark, root, out_dir=base)
    refresh_osm_layers(spark, root, f"{base}/osm", prefixes=["hosting-"])
    return published_manifest(spark, f"{base}/osm").select("layer", "n_features")


# ---------------------------------------------------------------- enrichment cache

CACHE_SCHEMA = ("row_hash STRING, settings_hash STRING, computed_at STRING, postcode STRING, city STRING, "
                "street STRING, locality STRING, addr_id BIGINT, credit STRING")


def enrichment_cache_refresh(spark: SparkSession, root: str, cache_dir: str | None = None,
                             as_of: str = "2025-06-01T00:00:00", ttl_days: int = 30,
                             max_distance: float = 500.0) -> DataFrame:
    """Reverse-geocode OSM nodes, reusing cached results that are still fresh.

    A row's cache key is a hash of the inputs the lookup reads (position
    and address tags) plus a hash of the settings; entries older than
    ``ttl_days`` before ``as_of`` are stale.  Only misses are looked up; the
    cache (hits and new results, including rows the lookup left unchanged)
    is written as a new version and ``CURRENT`` is switched to it.
    Returns the enriched rows with a ``cached`` flag.
    """
    base = cache_dir or work_dir(spark) + "/poiweave/cache/reverse_geocode"
    settings = F.sha2(F.lit(f"reverse_geocode|max_distance={max_distance}"), 256)
    e = read_table(spark, root, "osm_elements").where(
        (F.col("elem_type") == "node") & F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & ~((F.col("lon") == 0) & (F.col("lat") == 0)))
    t = F.col("tags")
    pts = e.select("elem_type", "elem_id", "version", "lon", "lat", t["addr:postcode"].alias("postcode"),
                   t["addr:city"].alias("city"), t["addr:street"].alias("street"), t["addr:place"].alias("place"))
    pts = pts.withColumn("row_hash", F.sha2(F.to_json(F.struct("lon", "lat", "postcode", "city", "street", "place")),
                                            256)).withColumn("settings_hash", settings)
    previous = current_run(spark, base)
    fresh_after = F.date_format(F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(ttl_days)),
                                "yyyy-MM-dd'T'HH:mm:ss")
    if previous:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(f"{base}/{previous}").where(
            F.col("computed_at") >= fresh_after)
    else:
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    keys = ["row_hash", "settings_hash"]
    distinct_rows = pts.dropDuplicates(keys)
    misses = distinct_rows.join(cache, keys, "left_anti")
    found = reverse_geocode(misses, read_table(spark, root, "addresses"), max_distance,
                            ("row_hash", "settings_hash"))
    computed = misses.select(*keys).join(found, keys, "left").select(
        *keys, F.lit(as_of).alias("computed_at"), "postcode", "city", "street", "locality", "addr_id", "credit")
    run = f"runs/{uuid.uuid4().hex}"
    cache.unionByName(computed).write.parquet(f"{base}/{run}")
    point_current(spark, base, run)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(f"{base}/{run}")
    hit_keys = cache.select(*keys, F.lit(True).alias("cached"))
    out = pts.select("elem_type", "elem_id", "version", *keys).join(stored, keys).join(hit_keys, keys, "left")
    return out.where(F.col("credit").isNotNull()).select(
        "elem_type", "elem_id", "version", "postcode", "city", "street", "locality", "addr_id", "credit",
        F.coalesce("cached", F.lit(False)).alias("cached"))
