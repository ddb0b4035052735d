from __future__ import annotations

import pytest

from poiweave.plans import osm
from tests.oracle import duck, rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_reverse_geocode_matches_brute_force_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = osm.reverse_geocode_rows(spark, root).collect()
    want = duck(root, osm.REVERSE_GEOCODE_SQL, ["osm_elements", "addresses"])
    # Rows are not keyed (repeated input rows repeat), so compare them as multisets.
    assert rows(got) == rows(want)
