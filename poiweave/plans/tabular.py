"""Flat tables and SQL results mapped to Point features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.operators.address_search import geocode
from poiweave.sources.delimited import sql_features
from poiweave.sources.tables import read_table

# The query whose result becomes features: one row per municipality record of the address register.
MUNICIPALITIES_QUERY = "SELECT * FROM {addresses} WHERE kind = 'municipality'"


def sql_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Municipality records as Point features: id ``citycode,postcode``, no timestamp, city as name."""
    result = spark.sql(MUNICIPALITIES_QUERY, addresses=read_table(spark, root, "addresses"))
    f = sql_features(spark, result, "municipalities", ["citycode", "postcode"], "lon", "lat")
    pos = F.get(F.get(F.col("geometry.parts"), 0), 0)
    return f.select("id", "updated_at", F.get(pos, 0).alias("lon"), F.get(pos, 1).alias("lat"),
                    F.try_variant_get(F.col("natives")["city"], "$", "string").alias("name"))


# Check SQL (DuckDB dialect) of the municipality features, used by the tests.
SQL_FEATURES_SQL = """
SELECT concat_ws(',', coalesce(CAST(citycode AS VARCHAR), ''), coalesce(CAST(postcode AS VARCHAR), '')) AS id,
       '1970-01-01' AS updated_at,
       CASE WHEN trim(CAST(lon AS VARCHAR)) = '' OR trim(CAST(lat AS VARCHAR)) = '' THEN NULL ELSE lon END AS lon,
       CASE WHEN trim(CAST(lon AS VARCHAR)) = '' OR trim(CAST(lat AS VARCHAR)) = '' THEN NULL ELSE lat END AS lat,
       city AS name
FROM addresses WHERE kind = 'municipality'
"""


def geocode_address_rows(spark: SparkSession, root: str, min_score: float = 0.7) -> DataFrame:
    """Records of the syndication export, each in its latest version, located from their postal address."""
    at = F.coalesce(F.try_to_timestamp("Updated"), F.to_timestamp(F.lit("1970-01-01")))
    wanted = F.struct(F.col("AD1").alias("street"), F.col("AD3").alias("hamlet"), F.col("CP").alias("postcode"),
                      F.col("COMMUNE").alias("city"))
    latest = read_table(spark, root, "tour_records").groupBy(F.col("SyndicObjectID").alias("id")).agg(
        F.max_by(wanted, F.struct(at, F.col("Updated"))).alias("address"))
    return geocode(latest.select("id", "address.*"), read_table(spark, root, "addresses"), min_score)
