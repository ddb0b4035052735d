"""Explicit schemas of the landed input tables and a reader that applies them.

Reading with a declared schema keeps types stable across files (a partition
value such as ``007`` stays text) and lets Spark prune columns and push
filters into the Parquet scan without sampling files first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiweave.session import table_path

POS = "STRUCT<lon: DOUBLE, lat: DOUBLE>"

SCHEMAS: dict[str, str] = {
    "gtfs_stops": "stop_id STRING, stop_code STRING, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE, "
    "location_type INT, parent_station STRING, wheelchair_boarding INT",
    "gtfs_routes": "route_id STRING, agency_id STRING, route_short_name STRING, route_long_name STRING, "
    "route_desc STRING, route_type INT, route_color STRING, route_text_color STRING",
    "gtfs_trips": "trip_id STRING, route_id STRING, service_id STRING, trip_headsign STRING, "
    "direction_id INT, shape_id STRING",
    "gtfs_stop_times": "trip_id STRING, stop_sequence INT, stop_id STRING, arrival_time STRING, "
    "departure_time STRING, pickup_type INT, drop_off_type INT, shape_dist_traveled DOUBLE",
    "gtfs_shapes": "shape_id STRING, shape_pt_sequence INT, shape_pt_lat DOUBLE, shape_pt_lon DOUBLE, "
    "shape_dist_traveled DOUBLE",
    "osm_elements": f"elem_id BIGINT, elem_type STRING, version INT, edited_at TIMESTAMP_NTZ, lon DOUBLE, "
    f"lat DOUBLE, center {POS}, nodes ARRAY<{POS}>, tags MAP<STRING, STRING>",
    "addresses": "addr_id BIGINT, kind STRING, housenumber STRING, street STRING, locality STRING, "
    "postcode STRING, city STRING, citycode STRING, lon DOUBLE, lat DOUBLE, label STRING",
    "admin_areas": f"area_id BIGINT, rel_id BIGINT, name STRING, admin_level INT, rings ARRAY<ARRAY<{POS}>>",
    "tour_records": ", ".join(
        f"{c} STRING"
        for c in (
            "SyndicObjectID Updated ObjectTypeName TYPE NOMOFFRE AD1 AD1SUITE AD3 CP COMMUNE LON LAT "
            "GmapLongitude GmapLatitude TEL MAIL URL FACEBOOK PHOTO OUVERTURE DATESDEBUT DATESFIN CUISINE "
            "CLAS CAPA DISTANCE ITITEMPSDIF ETAPE DOCGPX DESCRIPTIF"
        ).split()
    ),
    "feed_pages": "feed STRING, page_no INT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, body STRING",
    "ontology": "super_id STRING, class_id STRING, subclass_id STRING, label_fr STRING, label_en STRING, "
    "osm_selector ARRAY<STRING>, properties_extra ARRAY<STRING>, color STRING, icon STRING",
    "published_features": "feature_no BIGINT, source STRING, src_rank INT, layer STRING, id STRING, "
    "updated_at STRING, geometry STRING, tags STRING, natives STRING",
    "travel_zones": f"feature_no BIGINT, threshold INT, ring ARRAY<{POS}>",
    "export_records": "record_no BIGINT, export STRING, record STRING",
    "class_graph": "class_id STRING, parent_ids ARRAY<STRING>, labels MAP<STRING, STRING>",
    "layer_sidecars": "source_name STRING, layer STRING, src_rank INT, name MAP<STRING, STRING>, "
    "attribution STRING, report_issue_url_template STRING, report_issue_values MAP<STRING, STRING>, "
    "tags_schema STRING, natives_schema STRING, i18n STRING, internal BOOLEAN",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
