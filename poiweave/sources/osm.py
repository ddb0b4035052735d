"""OpenStreetMap elements to features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions import geometry as G

# Tags that only carry extraction hints and are removed from features.
HELPER_TAGS = ["osm_type"]


def osm_id(elem_type: Column, elem_id: Column, tags: Column) -> Column:
    """Typed id: the initial of ``osm_type`` (or of the element type) then the number, as ``n123``."""
    kind = F.coalesce(tags["osm_type"], elem_type)
    return F.concat(F.substring(kind, 1, 1), elem_id.cast("string"))


def osm_geometry(df_cols) -> Column:
    """First available geometry: own position, centre, a relation's lines, a way's vertex list."""
    lon, lat, center, nodes, etype = df_cols
    positions = F.transform(nodes, lambda p: G.position(p["lon"], p["lat"]))
    has_nodes = nodes.isNotNull() & (F.size(nodes) > 0)
    return (
        F.when(lon.isNotNull() & lat.isNotNull(), G.point(lon, lat))
        .when(center.isNotNull() & center["lon"].isNotNull() & center["lat"].isNotNull(),
              G.point(center["lon"], center["lat"]))
        .when((etype == "relation") & has_nodes, G.multi_line(F.array(positions)))
        .when((etype == "way") & has_nodes, G.line(positions))
        .otherwise(G.null_geometry())
    )


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` (fractions dropped)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def osm_features(elements: DataFrame) -> DataFrame:
    """Elements with ``id``, ``geometry``, ``updated_at`` and helper tags removed.

    Keeps ``elem_type``, ``elem_id``, ``version`` and ``tags`` (a flat map)
    for the tag normalisation stages that follow.
    """
    c = F.col
    geom = osm_geometry((c("lon"), c("lat"), c("center"), c("nodes"), c("elem_type")))
    return elements.select(
        "elem_type", "elem_id", "version",
        osm_id(c("elem_type"), c("elem_id"), c("tags")).alias("id"),
        geom.alias("geometry"),
        utc_text(c("edited_at")).alias("updated_at"),
        F.map_filter("tags", lambda k, v: ~k.isin(*HELPER_TAGS)).alias("tags"),
    )
