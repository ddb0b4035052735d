"""Set operators: appending layers and removing identical records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_layers(f: DataFrame, appends: dict[str, list[str]] | DataFrame) -> DataFrame:
    """Concatenate input layers into output layers; duplicates stay.

    ``appends`` maps an output layer to its input layers, or is a table
    ``(layer, source_layer)``.  One input may feed several outputs; the
    result has ``source_layer`` naming the input layer of each row.  The
    mapping is a small catalog and is broadcast.
    """
    spark = f.sparkSession
    if not isinstance(appends, DataFrame):
        appends = spark.createDataFrame(
            [(out, src) for out, srcs in appends.items() for src in srcs], "layer STRING, source_layer STRING")
    src = f.withColumnRenamed("layer", "source_layer")
    return src.join(F.broadcast(appends), "source_layer")


def distinct_records(raw: DataFrame, record: str, order_cols: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Remove wholly identical records, keeping the first by ``order_cols``.

    Two records are identical when their JSON values are equal regardless of
    object key order: ``record`` must be a JSON text column, and records are
    compared on a canonical form (object keys sorted).  Adds ``copies``,
    the number of occurrences.
    """
    group_cols = group_cols or []
    canon = F.to_json(F.parse_json(F.col(record)))
    keyed = raw.withColumn("_canon", canon)
    first = F.min(F.struct(*[F.col(c) for c in order_cols], F.col(record).alias("_rec")))
    agg = keyed.groupBy(*group_cols, "_canon").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select(*group_cols, *[F.col(f"_first.{c}").alias(c) for c in order_cols],
                      F.col("_first._rec").alias(record), "copies")
