"""Reverse geocoding: the address nearest to a position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.operators.spatial import nearest_within


def unique_address_points(addresses: DataFrame) -> DataFrame:
    """Addresses without repeats; several addresses on one point keep the smallest id.

    Ties in distance always go to the smallest id, so only that address of
    a shared point can ever win.
    """
    a = addresses.dropDuplicates(["addr_id"])
    return a.groupBy("lon", "lat").agg(F.min("addr_id").alias("addr_id"))


def reverse_geocode(points: DataFrame, addresses: DataFrame, max_distance: float = 500.0,
                    key=("elem_type", "elem_id", "version")) -> DataFrame:
    """Complete postcode, city and street of points from the nearest address.

    ``points`` carries the key columns, ``lon``, ``lat`` and the current
    ``postcode``, ``city``, ``street`` and ``place``.  Points that already
    have postcode, city and a street or place are skipped.  Each distinct
    position is looked up once.  Returns one row per changed point: key,
    postcode, city, street, locality, addr_id, credit.
    """
    key = list(key)
    todo = points.where(
        ~(F.col("postcode").isNotNull() & F.col("city").isNotNull()
          & (F.col("street").isNotNull() | F.col("place").isNotNull()))
    )
    spots = todo.select("lon", "lat").distinct().withColumn("spot", F.struct("lon", "lat"))
    near = nearest_within(spots, unique_address_points(addresses), max_distance, ["spot"])
    addr = addresses.dropDuplicates(["addr_id"]).select(
        "addr_id", F.col("postcode").alias("a_postcode"), F.col("city").alias("a_city"),
        F.col("street").alias("a_street"), F.col("locality").alias("a_locality"),
    )
    hit = near.join(addr, "addr_id").select(
        F.col("spot.lon").alias("lon"), F.col("spot.lat").alias("lat"),
        "addr_id", "a_postcode", "a_city", "a_street", "a_locality",
    )
    j = todo.join(hit, ["lon", "lat"])
    own_street = F.col("street").isNotNull() | F.col("place").isNotNull()
    return j.select(
        *key,
        F.col("a_postcode").alias("postcode"),
        F.col("a_city").alias("city"),
        F.when(own_street, F.col("street")).otherwise(F.col("a_street")).alias("street"),
        F.when(own_street, F.lit(None).cast("string")).otherwise(F.col("a_locality")).alias("locality"),
        "addr_id",
        F.when(own_street, F.lit("addr:postcode,addr:city")).otherwise(F.lit("addr")).alias("credit"),
    )
