from __future__ import annotations

from pyspark.sql import functions as F

from poiweave.operators.hierarchy import class_descendants, group_criteria


def test_descendants_with_several_parents_and_a_cycle(spark):
    # Made-up class graph: D has parents B and C, E is under D, F and G form a cycle below E.
    edges = spark.createDataFrame(
        [("B", "A"), ("C", "A"), ("D", "B"), ("D", "C"), ("E", "D"), ("F", "E"), ("G", "F"), ("F", "G"), ("X", "Z")],
        "child STRING, parent STRING")
    labels = spark.createDataFrame([("D", {"fr-FR": "Dé"})], "class STRING, labels MAP<STRING,STRING>")
    got = {r["class"]: r for r in class_descendants(edges, labels, "A").collect()}
    assert set(got) == {"B", "C", "D", "E", "F", "G"}
    assert got["D"].depth == 2 and got["D"].path == ["A", "B", "D"] and got["D"].parents == ["B", "C"]
    assert got["D"].labels == {"fr-FR": "Dé"}
    assert got["G"].path == ["A", "B", "D", "E", "F", "G"]


def test_graph_with_millions_of_paths(spark):
    # Made-up graph of 22 levels with two classes each, both below both of the level before: 2^21 paths lead to the last.
    edges = [(f"{i}{c}", f"{i - 1}{p}" if i else "top") for i in range(22) for c in "ab" for p in ("ab" if i else "a")]
    labels = spark.createDataFrame([], "class STRING, labels MAP<STRING,STRING>")
    found = {r["class"]: r for r in class_descendants(spark.createDataFrame(edges, "child STRING, parent STRING"), labels, "top").collect()}
    assert len(found) == 44 and found["21b"].depth == 22 and found["21b"].parents == ["20a", "20b"]
    assert found["21b"].path == ["top", *(f"{i}a" for i in range(21)), "21b"]


def test_criteria_grouped_by_parent_code(spark):
    # Made-up thesaurus and coded labels.
    thes = spark.createDataFrame(
        [("06.04.01", "Schémas"), ("06.04.01.01", "Classement hôtelier"), ("06.04.01.01.02", "2 étoiles"),
         ("06.04.01.01.03", "3 étoiles"), ("02.01", "Catégories"), ("02.01.05", "Hôtel")], "code STRING, label STRING")
    codes = spark.createDataFrame([("r1", 0, "02.01.05"), ("r1", 1, "06.04.01.01.03"), ("r1", 2, "06.04.01.01.02"),
                                   ("r2", 0, "9.02.01.05")], "id STRING, n INT, code STRING")
    got = sorted((r.id, r.key, r.labels) for r in group_criteria(codes, thes).collect())
    assert got == [("r1", "categories_hotel", ["Hôtel"]),
                   ("r1", "schemas_classement_hotelier", ["3 étoiles", "2 étoiles"]),
                   ("r2", "categories_hotel", ["Hôtel"])]
