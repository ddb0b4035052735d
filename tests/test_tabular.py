from __future__ import annotations

import pytest

from poiweave.plans import tabular
from tests.oracle import duck, same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sql_features_match_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = tabular.sql_feature_rows(spark, root).collect()
    assert same(got, duck(root, tabular.SQL_FEATURES_SQL, ["addresses"]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_csv_features_match_sql(spark, data_root, scale):
    from poiweave.plans import syndication

    root = f"{data_root}/{scale}"
    got = syndication.csv_feature_rows(spark, root).collect()
    assert same(got, duck(root, syndication.CSV_FEATURES_SQL, ["tour_records"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["lodging_capacities", "unpack_fields", "recode_codes"])
def test_export_fields_match_sql(spark, data_root, scale, name):
    from poiweave.plans import syndication

    query = {"lodging_capacities": syndication.capacity_rows, "unpack_fields": syndication.unpack_rows,
             "recode_codes": syndication.recode_rows}[name]
    sql = getattr(syndication, name.upper() + "_SQL")
    root = f"{data_root}/{scale}"
    assert same(query(spark, root).collect(), duck(root, sql, ["tour_records"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_osm_features_match_sql(spark, data_root, scale):
    from poiweave.plans import osm

    root = f"{data_root}/{scale}"
    assert same(osm.osm_feature_rows(spark, root).collect(), duck(root, osm.OSM_FEATURES_SQL, ["osm_elements"]))
