"""Tables written once to the cluster's shared folder, so that later steps neither recompute them nor lose them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from poiweave.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet below `spark.checkpoint.dir` and read it back; lost executors can't take it away."""
    path = f"{run_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
