"""Near duplicates against a comparison of all pairs."""

import random
import tracemalloc

import numpy as np
import plain
import pyarrow as pa
import pytest

from poiweave.llm import near_duplicates as near_duplicates_module
from poiweave.llm.components import connected_components
from poiweave.llm.near_duplicates import near_duplicates, without_near_duplicates


def _made_up_texts() -> list[tuple]:
    """Texts of made-up words: originals, exact copies and copies with more and more words replaced."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([20, 80, 300]))] + (passage if rng.random() < 0.5 else [])
        for edits in (0, 0, 1, 2, 3, 5, 8, 12):
            text = list(base)
            for at in rng.sample(range(len(base)), min(edits, len(base))):
                text[at] = word()
            rows.append(" ".join(text))
    rows += ["", " \n ", "one two", "One\tTWO", "one two three", "a b c d e", "a b c d e", " ".join(["same"] * 5000)]
    rng.shuffle(rows)
    return [(i * 3, text) for i, text in enumerate(rows)]


def test_components_equal_a_comparison_of_all_pairs(spark):
    rows = _made_up_texts()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    wanted = plain.near_duplicates(rows)
    sizes = {i: len(plain.shingles(t)) for i, t in rows}
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", 1), (2, None, 1), (3, "a b c d e f", 1), (3, "a b c d e f", 1), (4, "a b c d e f", 1)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, kept INT").selectExpr("*", "'x' AS judged", "1 AS n")
    found = sorted(near_duplicates(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [
        (None, None, True), (2, 2, True), (3, 3, True), (3, 3, True), (4, 3, False)
    ]
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 3]


def test_many_short_half_similar_texts_in_small_blocks(spark, monkeypatch):
    """Made-up texts of a common passage and an own end: most don't link with their centre, some link with each other."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_TEXTS", 40)
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage, ends = [word() for _ in range(30)], [[word() for _ in range(14)] for _ in range(40)]
    rows = [(i, " ".join([*passage, *ends[i % 40], *([word()] if i % 3 else [])])) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert {r.doc_id: r.component_id for r in found.collect()} == plain.near_duplicates(rows)


def test_memory_of_a_block_of_short_texts():
    """Two full blocks of made-up short texts, half of each text common to all."""
    rng = np.random.default_rng(1)
    n = 2 * near_duplicates_module.BLOCK_TEXTS
    sets = np.concatenate([np.tile(np.arange(5), (n, 1)), rng.integers(10, 1 << 60, (n, 5))], 1)
    block = pa.table({"node": np.arange(n), "open": np.arange(n) % 2 == 0, "shingles": pa.array(list(sets))})
    tracemalloc.start()
    assert near_duplicates_module._block_comparer(75)(block).num_rows == 0
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0


def test_landed_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    wanted = plain.near_duplicates([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == wanted


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)] + [(7, 3), (90, 80), (80, 95), (90, 80)]])
def test_connected_components(spark, links):
    found = connected_components(spark.createDataFrame(links, "a LONG, b LONG"), "a", "b").collect()
    wanted = {**{i: 0 for i in range(41)}, 90: 80, 80: 80, 95: 80} if len(links) > 2 else {}
    assert {r.node: r.component for r in found} == wanted and len(found) == len(wanted)
