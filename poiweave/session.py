"""Session helpers: the shared work folder used to cut lineage and stage outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return spark.conf.get("spark.master", "").startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local session without one, a fresh folder under the system temp
    directory is registered as the checkpoint dir; a cluster session must
    name a shared folder itself.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if d and not current:
        # The setting was given after the context started: register it so checkpoint() writes there.
        spark.sparkContext.setCheckpointDir(d)
    d = d or current
    if d:
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="poiweave-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/poiweave/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back, so later steps neither recompute nor lose it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")
