"""Delimited exports and SQL results to Point features.

Both map a flat table the same way: the id is the id columns joined by
``,`` (null as empty), a missing timestamp becomes ``1970-01-01``, blank
coordinates give no geometry and other coordinates are read leniently
(numeric prefix, else 0).  The remaining columns go to natives (default)
or tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from poiweave.functions import geometry as G
from poiweave.functions.text import is_blank, lenient_double
from poiweave.model import bag, to_features, vtext

EPOCH = "1970-01-01"


def read_delimited(spark: SparkSession, path: str, sep: str = ",", quote: str = '"',
                   null_value: str | None = None, schema: str | None = None) -> DataFrame:
    """Read a delimited file (gzip or bzip2 compressed files are read as is) with a header."""
    r = spark.read.option("header", True).option("sep", sep).option("quote", quote)
    if null_value is not None:
        r = r.option("nullValue", null_value)
    if schema:
        r = r.schema(schema)
    return r.csv(path)


def point_columns(df: DataFrame, id_cols: list[str], lon: str, lat: str, timestamp: str | None) -> DataFrame:
    """Adds id, updated_at, lon_read, lat_read, has_geometry and null_island to a flat table."""
    def read(c: str):
        # Numeric columns are taken as they are; text is read leniently (a
        # double printed as text may use an exponent, which text rules misread).
        if isinstance(df.schema[c].dataType, NumericType):
            return F.col(c).cast("double")
        return lenient_double(F.col(c))

    missing = is_blank(F.col(lon).cast("string")) | is_blank(F.col(lat).cast("string"))
    x = F.when(~missing, read(lon))
    y = F.when(~missing, read(lat))
    ts = F.coalesce(F.col(timestamp).cast("string"), F.lit(EPOCH)) if timestamp else F.lit(EPOCH)
    return df.select(
        "*",
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in id_cols]).alias("_id"),
        ts.alias("_updated_at"),
        x.alias("_lon"),
        y.alias("_lat"),
    ).withColumn("_has_geometry", F.col("_lon").isNotNull() & F.col("_lat").isNotNull()).withColumn(
        "_null_island", (F.col("_lon") == 0) & (F.col("_lat") == 0)
    )


def table_features(df: DataFrame, layer: str, id_cols: list[str], lon: str, lat: str,
                   timestamp: str | None = None, into: str = "natives") -> DataFrame:
    """Map a flat table to features (S01/S02 mapping).

    Id columns stay in the bag as well; every other column except the
    coordinates and timestamp becomes a text attribute of ``into``.
    """
    p = point_columns(df, id_cols, lon, lat, timestamp)
    skip = {lon, lat, timestamp}
    attrs = bag({c: vtext(F.col(c).cast("string")) for c in df.columns if c not in skip})
    return to_features(
        p, layer=F.lit(layer), id=F.col("_id"), updated_at=F.col("_updated_at"),
        geometry=G.point_or_null(F.col("_lon"), F.col("_lat")),
        tags=attrs if into == "tags" else None, natives=attrs if into == "natives" else None,
    )


def csv_features(spark: SparkSession, path: str, layer: str, id_cols: list[str], lon: str, lat: str,
                 timestamp: str | None = None, sep: str = ",", quote: str = '"', null_value: str | None = None,
                 into: str = "natives") -> DataFrame:
    """Read a delimited file and map it to Point features."""
    raw = read_delimited(spark, path, sep, quote, null_value)
    return table_features(raw, layer, id_cols, lon, lat, timestamp, into)


def sql_features(spark: SparkSession, query_or_df, layer: str, id_cols: list[str], lon: str, lat: str,
                 timestamp: str | None = None, into: str = "natives") -> DataFrame:
    """Map the result of a Spark SQL query (or a DataFrame) to Point features."""
    df = spark.sql(query_or_df) if isinstance(query_or_df, str) else query_or_df
    return table_features(df, layer, id_cols, lon, lat, timestamp, into)
