from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from poiweave.plans import transit
from tests.oracle import duck, same

GTFS = list(transit.GTFS_TABLES)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_route_rows_match_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = transit.route_feature_rows(spark, root)
    got = got.select("id", "ref", "name", "description", "colour", "text_colour", F.array_sort("shape_ids"),
                     "n_lines", "n_positions", F.array_sort("refs")).collect()
    want = duck(root, transit.ROUTE_FEATURES_SQL, GTFS)
    assert same(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_stop_rows_match_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = transit.stop_feature_rows(spark, root)
    got = got.select("id", "name", "lon", "lat", F.array_sort("route_ref"), F.array_sort("refs")).collect()
    want = duck(root, transit.STOP_FEATURES_SQL, GTFS)
    assert same(got, want)


def test_published_layers_are_the_two_layers(spark, sf001, out_dir):
    pub = transit.gtfs_transit_layers(spark, sf001, out_dir=out_dir)
    first = sorted(pub.collect())
    routes = transit.route_feature_rows(spark, sf001).count()
    stops = transit.stop_feature_rows(spark, sf001).count()
    counts = {}
    for r in first:
        counts[r.layer] = counts.get(r.layer, 0) + 1
    assert counts == {"littoral-shape": routes, "littoral-stop": stops}
    assert {r.updated_at for r in first} == {"1970-01-01"}
    # A rerun replaces the job's layers and gives the same rows.
    again = transit.gtfs_transit_layers(spark, sf001, out_dir=out_dir)
    assert sorted(again.collect()) == first
    rejects = spark.read.parquet(f"{out_dir}/littoral/rejects")
    assert {r.reason for r in rejects.collect()} <= {"null_island_geometry"}


def test_repeated_rows_change_nothing(spark, tmp_path):
    # Made-up feed: one route, one shape, two trips, one repeated stop_times row.
    mk = spark.createDataFrame
    root = str(tmp_path)
    mk([("s1", "A", "Gare ", 45.0, 1.0, 0, None, None), ("s1", "A", "Gare ", 45.0, 1.0, 0, None, None),
        ("s2", "B", "Port", 45.1, 1.1, 0, None, None), ("s0", "Z", "Nowhere", 0.0, 0.0, 0, None, None)],
       "stop_id STRING, stop_code STRING, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE, location_type INT, "
       "parent_station STRING, wheelchair_boarding INT").write.parquet(f"{root}/gtfs_stops.parquet")
    mk([("r1", "ag", "1", "Ligne 1", " ", 3, "ff0000", None)],
       "route_id STRING, agency_id STRING, route_short_name STRING, route_long_name STRING, route_desc STRING, "
       "route_type INT, route_color STRING, route_text_color STRING").write.parquet(f"{root}/gtfs_routes.parquet")
    mk([("t1", "r1", "w", "Port", 0, "sh1"), ("t2", "r1", "w", "Gare", 1, "sh1")],
       "trip_id STRING, route_id STRING, service_id STRING, trip_headsign STRING, direction_id INT, shape_id STRING"
       ).write.parquet(f"{root}/gtfs_trips.parquet")
    mk([("t1", 10, "s1", "8:00:00", "8:00:00", 0, 0, None), ("t1", 10, "s1", "8:00:00", "8:00:00", 0, 0, None),
        ("t1", 20, "s2", "25:10:00", None, 0, 0, None), ("t2", 10, "s0", None, None, 0, 0, None),
        ("t2", 20, "ghost", None, None, 0, 0, None)],
       "trip_id STRING, stop_sequence INT, stop_id STRING, arrival_time STRING, departure_time STRING, "
       "pickup_type INT, drop_off_type INT, shape_dist_traveled DOUBLE").write.parquet(f"{root}/gtfs_stop_times.parquet")
    mk([("sh1", 2, 45.1, 1.1, None), ("sh1", 1, 45.0, 1.0, None), ("sh1", 1, 45.0, 1.0, None)],
       "shape_id STRING, shape_pt_sequence INT, shape_pt_lat DOUBLE, shape_pt_lon DOUBLE, shape_dist_traveled DOUBLE"
       ).write.parquet(f"{root}/gtfs_shapes.parquet")
    r = transit.route_feature_rows(spark, root).collect()
    assert len(r) == 1 and r[0].id == "r1" and r[0].n_positions == 2 and r[0].description is None
    assert sorted(r[0].refs) == ["s0", "s1", "s2"]
    stops = {x.id: x for x in transit.stop_feature_rows(spark, root).collect()}
    assert set(stops) == {"s1", "s2"}
    assert stops["s1"].name == "Gare" and stops["s1"].refs == ["r1"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_rows_dangling_refs_and_manifest_match_sql(spark, data_root, scale, tmp_path):
    root = f"{data_root}/{scale}"
    got = transit.gtfs_transit_layers(spark, root, out_dir=str(tmp_path)).collect()
    assert same(got, duck(root, transit.TRANSIT_LAYERS_SQL, GTFS))
    assert same(transit.transit_dangling_refs(spark, root).collect(), duck(root, transit.DANGLING_REFS_SQL, GTFS))
    assert same(transit.transit_manifest(spark, root).collect(),
                duck(root, transit.LAYER_MANIFEST_SQL, GTFS + ["layer_sidecars"]))
