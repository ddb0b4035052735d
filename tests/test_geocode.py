from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from poiweave.operators.address_search import geocode, match_names, trigrams


def test_geocode_levels_and_reasons(spark):
    # Made-up address register and records to locate.
    addresses = spark.createDataFrame([
        (1, "housenumber", "12", "Rue des Écoles", None, "33000", "Bordeaux", "33063", -0.57, 44.84,
         "12 Rue des Écoles 33000 Bordeaux"),
        (2, "street", None, "Rue des Écoles", None, "33000", "Bordeaux", "33063", -0.571, 44.841,
         "Rue des Écoles 33000 Bordeaux"),
        (3, "municipality", None, None, None, "33000", "Bordeaux", "33063", -0.58, 44.85, "Bordeaux"),
        (4, "locality", None, None, "Le Bourg", "40000", "Mont", "40192", -0.5, 43.9, "Le Bourg 40000 Mont"),
        (5, "municipality", None, None, None, "40000", "Mont", "40192", -0.49, 43.89, "Mont"),
        (1, "housenumber", "12", "Rue des Écoles", None, "33000", "Bordeaux", "33063", -0.57, 44.84,
         "12 Rue des Écoles 33000 Bordeaux"),
    ], "addr_id BIGINT, kind STRING, housenumber STRING, street STRING, locality STRING, postcode STRING, "
       "city STRING, citycode STRING, lon DOUBLE, lat DOUBLE, label STRING")
    rows = spark.createDataFrame([
        ("a", "12 rue des ecoles", None, "33000", "BORDEAUX"),
        ("b", "99 Rue des Écoles", None, "33000", "Bordeaux"),
        ("c", "1 impasse inconnue", None, "33000", "Bordeaux"),
        ("d", None, "Le Bourg", "40000", "Mont"),
        ("e", None, None, None, None),
        ("f", "3 chemin vert", None, "99999", "Nulle part"),
    ], "id STRING, street STRING, hamlet STRING, postcode STRING, city STRING")
    got = {r.id: r for r in geocode(rows, addresses).collect()}
    assert (got["a"].level, got["a"].addr_id, got["a"].reason) == ("housenumber", 1, None)
    assert (got["b"].level, got["b"].addr_id, got["b"].reason) == ("street", 2, None)
    assert (got["c"].level, got["c"].reason) == ("municipality", "bad_level_of_detail")
    assert (got["d"].level, got["d"].addr_id) == ("locality", 4)
    assert got["e"].reason == "without_addr" and got["f"].reason == "no_result"
    assert got["a"].score >= 0.7 and got["a"].lon == -0.57
    assert all((r.lon is None) == (r.addr_id is None) == (r.reason is not None) for r in got.values())


STREETS = ["rue des pins", "rue des bois", "chemin du lavoir", "avenue de la forge", "allee du chateau", "impasse des cedres",
           "quai du port", "route de la source", "place de l eglise", "boulevard des vignes", "rue du moulin"]


def test_streets_are_found_despite_a_wrong_letter(spark):
    """Made-up requests: every street with each of its last word's letters replaced in turn, and one that doesn't exist."""
    register = spark.createDataFrame([("1", "street", s) for s in STREETS] + [("2", "street", "rue des pins")], "postcode STRING, level STRING, name STRING")
    typed = {s[:i] + "x" + s[i + 1 :]: s for s in STREETS for i in range(s.rindex(" ") + 1, len(s)) if len(s) - s.rindex(" ") > 5}
    asked = spark.createDataFrame([("1", "street", t) for t in [*typed, "rue inconnue"]], register.schema)
    found = {r.name: r for r in match_names(asked, register).collect()}
    assert {t: found[t].found for t in typed} == typed
    assert min(found[t].score for t in typed) >= 0.7
    assert "rue inconnue" not in found or found["rue inconnue"].score < 0.7


def test_rare_trigrams_find_every_name_with_enough_in_common(spark):
    """Random names; a plain comparison of all pairs tells which ones share two fifths of the weight."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ba", "ko", "li", "mu", "re"]) for _ in range(rng.randint(1, 4)))
    names = sorted({" ".join(word() for _ in range(rng.randint(1, 3))) for _ in range(150)})
    asked, register = names[::3], names[1::3] + names[2::3]
    table = lambda rows: spark.createDataFrame([("1", "street", n) for n in rows], "postcode STRING, level STRING, name STRING")
    grams = {r.name: set(r.grams) for r in table(names).select("name", trigrams(F.col("name")).alias("grams")).collect()}
    weight = lambda g: math.log(1 + len(register) / max(1, sum(g in grams[n] for n in register)))
    total = lambda gs: sum(map(weight, gs))
    partners = {a for a in asked if any(total(grams[a] & grams[n]) >= 0.4 * total(grams[a]) for n in register)}
    assert partners <= {r.name for r in match_names(table(asked), table(register)).collect()}
