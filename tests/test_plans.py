"""Plan shape of the main queries: no Python evaluation, no Cartesian products, scans prune columns."""

from __future__ import annotations

import pytest

from poiweave.plans import feeds, osm, syndication, transit

QUERIES = {
    "gtfs_route_features": transit.route_feature_rows,
    "gtfs_stop_features": transit.stop_feature_rows,
    "osm_features": osm.osm_feature_rows,
    "classify_by_selectors": osm.classify_rows,
    "within_areas": osm.within_areas_rows,
    "reverse_geocode_features": osm.reverse_geocode_rows,
    "feed_page_audit": feeds.feed_page_audit,
    "extract_contacts": feeds.extract_contact_rows,
    "cdt50_features": syndication.cdt50_feature_rows,
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, name):
    df = QUERIES[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = transit.stop_feature_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # stop_times carries arrival/departure times and flags the stop layer never reads.
    assert "arrival_time" not in plan and "pickup_type" not in plan
