"""Vector codes against assigning every part to every entry."""

import random

import numpy as np

from poiweave.llm.vector_codes import CellCache, decode_vectors, encode_vectors, fit_codebooks


def _plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, dict]:
    """Codebooks and (code, error) per id, comparing every part with every entry."""
    rows = sorted(rows)
    size = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[list(cut(v, p)) for _, v in rows[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v, p: min((away(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for _, v in rows:
                own[nearest(v, p)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(vs) for c in zip(*vs, strict=True)] if vs else e for vs, e in zip(own, books[p], strict=True)]
    found = {i: [nearest(v, p) for p in range(parts)] for i, v in rows}
    return books, {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_a_full_comparison(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-90, 90) for _ in range(8)]) for i in range(0, 900, 3)] + [(i, [7] * 8) for i in range(1000, 1100)]
    odd = [(1, None), (2, []), (4, [1, None, 1, 1, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "id LONG, vector ARRAY<LONG>").selectExpr("*", "'x' AS code", "id AS row", "id % 3 AS label")
    books = fit_codebooks(table, parts=4, entries=12, rounds=2)
    wanted_books, wanted = _plain(rows, 4, 12, 2)
    assert [b.tolist() for b in books] == wanted_books
    codes = encode_vectors(table, books)
    assert codes.columns == ["id", "row", "label", "code", "error"]
    assert {r.id: (bytes(r.code), r.error) for r in codes.collect()} == wanted
    read = {r.id: r.vector for r in decode_vectors(codes, books).collect()}
    assert all(sum((a - b) ** 2 for a, b in zip(v, read[i], strict=True)) == wanted[i][1] for i, v in rows)


def test_nearest_entries_with_a_full_cache_and_shared_hashes():
    rng = np.random.default_rng(2)
    entries, points = rng.integers(-50, 50, (20, 3)), rng.integers(-90, 90, (3000, 3))
    distances = ((points[:, None] - entries[None]) ** 2).sum(2)
    cache = CellCache(entries, cells=10)
    for part in (slice(0, 1000), slice(1000, 3000), slice(0, 3000)):
        places, found = cache.nearest(points[part])
        assert (places == distances[part].argmin(1)).all() and (found == distances[part].min(1)).all()
    cache.corners += 1  # as if other cells had the same hashes
    assert (cache.nearest(points)[0] == distances.argmin(1)).all()


def test_empty_and_odd_tables(spark):
    schema = "id LONG, vector ARRAY<LONG>"
    empty = spark.createDataFrame([], schema)
    assert fit_codebooks(empty) == [] and encode_vectors(empty, []).count() == 0
    rows = spark.createDataFrame([(None, [9, 9, 9]), (5, [1, 2, 3]), (5, [1, 2, 3]), (6, [1, 2])], schema)
    books = fit_codebooks(rows, parts=2, entries=1, rounds=0)
    assert [b.tolist() for b in books] == [[[1]], [[2, 3]]]
    assert sorted((r.id or 0, r.error) for r in encode_vectors(rows, books).collect()) == [(0, 149), (5, 0), (5, 0)]
