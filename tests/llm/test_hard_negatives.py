"""Hard negatives against sorting all scores."""

import random

import pytest

from poiweave.llm import hard_negatives
from poiweave.llm.hard_negatives import cells_by_bound, mine_hard_negatives

SCHEMA = "id LONG, label STRING, vector ARRAY<LONG>"


def _plain(rows: list[tuple], anchors: list[tuple], positives: int, negatives: int, low: int, high: int) -> list[tuple]:
    out = []
    for a, label, q in anchors:
        scored = sorted((-sum(x * y for x, y in zip(q, v, strict=True)), i, other == label) for i, other, v in rows if i != a)
        for minus, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [(-s, i) for s, i, same in scored if not same and low * -minus <= 100 * -s <= high * -minus]
            out += [(a, p, rank, i, -minus, s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0, 3])
def test_negatives_equal_sorted_scores(spark, monkeypatch, spread):
    """Scattered vectors, then vectors in tight groups, where searches end early. Small blocks make several of each."""
    monkeypatch.setattr(hard_negatives, "SMALL_BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = random.Random(spread)
    centres = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(8)]
    near = lambda i: [x + rng.randint(-spread, spread) for x in centres[i % 8]] if spread else [rng.randint(-60, 60) for _ in range(6)]
    rows = [(i, rng.choice("aaabc"), near(i)) for i in range(500)] + [(i, rng.choice("ab"), [20] * 6) for i in range(600, 660)]
    odd = [(None, "a", [1] * 6), (700, None, [60] * 6), (701, "a", None), (702, "a", [1, None, 1, 1, 1, 1]), (703, "a", [])]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = mine_hard_negatives(table, table.where("id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == _plain(rows, [r for r in rows if r[0] % 10 == 0], 5, 3, 50, 95)


def test_few_rows_repeated_rows_and_other_columns(spark):
    rows = [(1, "a", [10, 0]), (2, "a", [10, 0]), (2, "a", [10, 0]), (3, "b", [9]), (4, "b", [-9, 0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "id AS place", "id AS lows", "'x' AS part")
    found = mine_hard_negatives(table, table.where("id = 1"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 3, 100, 90)] * 2
    assert mine_hard_negatives(table, table.where("id = 9")).count() == 0
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_cells_come_by_falling_bound():
    import numpy as np

    first, second = np.array([1.0, 5.0, 3.0]), np.array([0.0, 4.0])
    visited = list(cells_by_bound(first, second))
    assert [b for b, _, _ in visited] == sorted((a + b for a in first for b in second), reverse=True)
    assert {(i, j) for _, i, j in visited} == {(i, j) for i in range(3) for j in range(2)}
