"""The place register against a plain reading of its rules."""

from __future__ import annotations

import json
import math

import pytest

from poiweave.operators.components import connected_groups
from poiweave.plans import places
from poiweave.plans.places import far_groups, place_numbers

FEATURES = "feature_no LONG, layer STRING, registry STRING, lon DOUBLE, lat DOUBLE"


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(70)] + [(7, 3), (90, 80), (80, 95), (90, 80)]])
def test_connected_groups(spark, links):
    found = {r.node: r.component for r in connected_groups(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert found == ({**{i: 0 for i in range(71)}, 90: 80, 80: 80, 95: 80} if len(links) > 2 else {})


def test_places_merge_but_chains_of_neighbours_do_not(spark):
    # Made-up places; 0.001 degrees of latitude are 111 metres.
    rows = [(1, "a", "k", 0.0, 45.0), (2, "a", None, 0.0, 45.001), (3, "a", None, 0.0, 45.0015), (4, "a", "k", 9.0, 9.0),  # far apart
            (5, "a", "p", 1.0, 45.0), (6, "a", None, 1.0, 45.001), (7, "a", "p", None, None),  # three sources of one place
            (8, "a", "x", 2.0, 45.0), (9, "a", None, 2.0, 45.0), (10, "a", "y", 2.0, 45.0),  # two keys
            (11, "a", None, 3.0, 45.0), (12, "a", None, 3.0, 45.0015), (13, "a", None, 3.0, 45.003),  # a chain of neighbours
            (14, "b", "p", 1.0, 45.0), (15, "b", None, 1.0, 45.0)]
    pairs = [(1, 2), (2, 3), (5, 6), (8, 9), (9, 10), (11, 12), (12, 13)]
    found = place_numbers(spark.createDataFrame(rows, FEATURES), spark.createDataFrame(pairs, "a LONG, b LONG"))
    assert {r.feature_no: r.place_no for r in found.collect()} == {
        1: 1, 2: 2, 3: 3, 4: 1, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, 13: 13, 14: 14, 15: 15}


def test_farthest_positions_count(spark):
    # Made-up groups: the farthest two of the first are 320 metres apart, though all are within 200 of the smallest position.
    rows = [(1, 0.0, 0.0), (1, 0.001, 0.0014), (1, 0.001, -0.0015), (2, 0.0, 0.0), (2, 0.001, 0.0015), (3, 5.0, 5.0), (4, 0.0, 0.0), (4, 1.0, 0.0)]
    found = far_groups(spark.createDataFrame(rows, "component LONG, lon DOUBLE, lat DOUBLE"), 300.0)
    assert {r.component for r in found.collect()} == {1, 4}


def _filled(v) -> bool:
    return not (v is None or v is False or v in ([], {}) or (isinstance(v, str) and not v.strip()))
