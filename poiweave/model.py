"""The feature table and the blank rule.

features: layer, id, updated_at, source, geometry, tags, natives, refs

``tags`` and ``natives`` are ``MAP<STRING, VARIANT>`` so that a value keeps
its JSON type (``1`` and ``"1"`` differ) while the bag stays a plain Spark
map.  Blank values (null, false, blank text, empty list or map) are never
stored at the top level of a bag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions.geometry import GEOMETRY
from poiweave.functions.text import is_blank

BAG = "MAP<STRING, VARIANT>"
FEATURE_COLUMNS = ["layer", "id", "updated_at", "source", "geometry", "tags", "natives", "refs"]
FEATURE_SCHEMA = (
    f"layer STRING, id STRING, updated_at STRING, source STRING, geometry {GEOMETRY}, "
    f"tags {BAG}, natives {BAG}, refs ARRAY<STRING>"
)
REJECT_SCHEMA = "layer STRING, id STRING, stage STRING, reason STRING, path STRING, value STRING"


def vtext(c: Column) -> Column:
    """A text value, or null when blank."""
    return F.when(~is_blank(c), c.cast("string").cast("variant"))


def vnum(c: Column) -> Column:
    return F.when(c.isNotNull(), c.cast("variant"))


def vbool(c: Column) -> Column:
    """True is kept; false and null are blank."""
    return F.when(c, F.lit(True).cast("variant"))


def vlist(c: Column) -> Column:
    """A list without blank elements, or null when nothing is left."""
    kept = F.filter(c, lambda x: ~is_blank(x.cast("string")))
    return F.when(F.size(kept) > 0, F.to_variant_object(kept))


def vtexts(c: Column) -> Column:
    """A map of texts (a locale map, an address) without blank values, or null when empty."""
    kept = F.map_filter(c, lambda k, v: ~is_blank(v))
    return F.when(F.size(kept) > 0, F.to_variant_object(kept))


def bag(entries: dict[str, Column]) -> Column:
    """A ``MAP<STRING, VARIANT>`` of the non-null entries."""
    if not entries:
        return empty_bag()
    m = F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), v.cast("variant"))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def empty_bag() -> Column:
    return F.create_map().cast(BAG)


def bag_json(c: Column) -> Column:
    """JSON text of a bag, ``{}`` when null."""
    return F.coalesce(F.to_json(c), F.lit("{}"))


def to_features(
    df: DataFrame,
    *,
    layer: Column,
    id: Column,
    updated_at: Column,
    geometry: Column,
    tags: Column | None = None,
    natives: Column | None = None,
    refs: Column | None = None,
    source: Column | None = None,
) -> DataFrame:
    """Project any DataFrame onto the feature schema."""
    return df.select(
        layer.cast("string").alias("layer"),
        id.cast("string").alias("id"),
        updated_at.cast("string").alias("updated_at"),
        (source if source is not None else F.lit(None)).cast("string").alias("source"),
        geometry.cast(GEOMETRY).alias("geometry"),
        (tags if tags is not None else empty_bag()).alias("tags"),
        (natives if natives is not None else empty_bag()).alias("natives"),
        (refs if refs is not None else F.lit(None)).cast("array<string>").alias("refs"),
    )


def empty_features(spark) -> DataFrame:
    return spark.createDataFrame([], FEATURE_SCHEMA)


def empty_rejects(spark) -> DataFrame:
    return spark.createDataFrame([], REJECT_SCHEMA)


def rejects(df: DataFrame, *, layer: Column, id: Column, stage: str, reason: Column,
            path: Column | None = None, value: Column | None = None) -> DataFrame:
    """Project refused rows onto the rejects schema."""
    return df.select(
        layer.cast("string").alias("layer"),
        id.cast("string").alias("id"),
        F.lit(stage).alias("stage"),
        reason.cast("string").alias("reason"),
        (path if path is not None else F.lit(None)).cast("string").alias("path"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )
