"""Forward geocoding: postal addresses located through an address table, typing errors included.

Streets, hamlets and towns are searched by the letter trigrams of their words. A trigram weighs the more the fewer names
hold it, so `lavoir` counts for more than `rue du`. Only a name's rarest trigrams look for candidates: as many as it takes
for the others to hold less than a minimum share of the weight. A candidate that shares that much can't be missed, and
nothing is compared with a whole town.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiweave.functions.text import fold_accents, strip_ws

# Kinds of a match, from most to least precise, and whether it locates a feature well enough.
MATCH_LEVELS = {"housenumber": True, "street": True, "locality": True, "municipality": False}
MIN_SHARED = 0.4
NUMBER = r"^\s*([0-9]+\s*(?:(?:bis|ter|quater|[a-z])\b)?)"


def normalized(c: Column) -> Column:
    """Lower case, accents folded, runs of other characters as one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(fold_accents(c)), "[^a-z0-9]+", " "))


def _number(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), r"\s", "")


def trigrams(name: Column) -> Column:
    """The distinct trigrams of every word, with the word's edges as blanks."""
    of_word = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.substr(F.concat(F.lit(" "), w, F.lit(" ")), i, F.lit(3)))
    words = F.filter(F.split(name, " "), lambda w: w != "")
    return F.array_distinct(F.flatten(F.transform(words, of_word)))


def _weighted_words(names: DataFrame, words: DataFrame, n_names: Column) -> DataFrame:
    """`names` with `words`, each word with its rarity among the names of the register."""
    each = names.select("name").distinct().select("name", F.explode(F.filter(F.split("name", " "), lambda w: w != "")).alias("word"))
    rarity = F.log(1 + n_names / F.coalesce("holders", F.lit(1)))
    return names.join(each.join(words, "word", "left").groupBy("name").agg(
        F.collect_list(F.struct("word", rarity.alias("weight"))).alias("words")), "name")


def likeness(a: str, b: str) -> Column:
    """How much of each name's weight the other one's words cover, the smaller of both.

    One wrong letter costs a little. Words that differ in more than half of their letters don't cover each other.
    """
    def covered(x: str, y: str) -> str:
        alike = "1 - levenshtein(w.word, v.word) / greatest(length(w.word), length(v.word))"
        best = f"array_max(transform({y}, v -> if({alike} < 0.5, 0, {alike})))"
        total = f"aggregate({x}, 0D, (t, w) -> t + w.weight)"
        return f"aggregate(transform({x}, w -> w.weight * {best}), 0D, (t, v) -> t + v) / {total}"

    return F.expr(f"least({covered(a, b)}, {covered(b, a)})")


def match_names(asked: DataFrame, register: DataFrame, min_shared: float = MIN_SHARED) -> DataFrame:
    """The most similar name of the register for each asked one of the same `postcode` and `level`.

    Both tables hold distinct `postcode`, `level` and `name` (normalized, not empty). Returns these three, `found` and
    `score` from 0 to 1, ties to the smaller name. Every name that shares at least `min_shared` of the asked name's trigram
    weight is considered. Asked names without such a partner have no row.
    """
    key = ["postcode", "level"]
    texts = register.select("name").distinct()
    n_names = texts.count()
    gram = F.explode(trigrams(F.col("name"))).alias("gram")
    grams = texts.select(gram).groupBy("gram").agg(F.count("*").alias("holders"))
    words = texts.select(F.explode(F.array_distinct(F.split("name", " "))).alias("word")).groupBy("word").agg(
        F.count("*").alias("holders"))
    weight = F.log(1 + F.lit(n_names) / F.coalesce("holders", F.lit(1)))
    of_text = asked.select("name").distinct().select("name", gram).join(grams, "gram", "left").withColumn("weight", weight)
    from_common = Window.partitionBy("name").orderBy("weight", "gram")
    rare = of_text.withColumn("rest", F.sum("weight").over(from_common)).withColumn(
        "total", F.sum("weight").over(Window.partitionBy("name"))).where(F.col("rest") >= min_shared * F.col("total"))
    searched = asked.join(rare.select("name", "gram"), "name")
    index = register.select(*key, F.col("name").alias("found"), gram)
    pairs = searched.join(index, [*key, "gram"]).select(*key, "name", "found").distinct()
    own = _weighted_words(asked.select("name").distinct(), words, F.lit(n_names)).withColumnRenamed("words", "own")
    other = _weighted_words(texts, words, F.lit(n_names)).select(F.col("name").alias("found"), F.col("words").alias("other"))
    scored = pairs.join(own, "name").join(other, "found").select(*key, "name", "found", likeness("own", "other").alias("score"))
    best = F.max_by(F.struct("found", "score"), F.struct("score", *_descending("found"))).alias("best")
    return scored.groupBy(*key, "name").agg(best).select(*key, "name", "best.*")


def _descending(text: str) -> list[Column]:
    """Sort keys under which the smaller text is the greater one."""
    return [F.transform(F.split(text, ""), lambda c: -F.ascii(c))]


def geocode(features: DataFrame, addresses: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Locate rows from their address by matching an address table.

    ``features`` carries ``id``, ``street`` (with its house number), ``hamlet``, ``postcode`` and ``city``. Street, hamlet
    and town are each matched with the most similar name of their postcode. Of the matches that reach ``min_score``, the
    most precise one counts: house number, street, locality, then municipality, which is too coarse to be accepted.

    Returns one row per row of ``features``: id, level, score, lon, lat, addr_id and reason. The reason is null for located
    rows, which alone have a position, else ``without_addr``, ``no_result``, ``bad_level_of_detail`` or ``low_score``.
    """
    asked = features.select(
        "id", strip_ws(F.col("postcode")).alias("postcode"), _number(F.regexp_extract(F.lower("street"), NUMBER, 1)).alias("number"),
        F.map_from_arrays(F.array(F.lit("street"), F.lit("locality"), F.lit("municipality")), F.array(
            normalized(F.regexp_replace(F.lower("street"), NUMBER, "")), normalized(F.col("hamlet")), normalized(F.col("city")))).alias("names"))
    parts = asked.select("id", "postcode", "number", F.explode("names").alias("level", "name")).where("name <> ''")
    places = addresses.select(
        strip_ws(F.col("postcode")).alias("postcode"), "addr_id", "kind", "lon", "lat", _number(F.col("housenumber")).alias("number"),
        F.when(F.col("kind") == "housenumber", "street").otherwise(F.col("kind")).alias("level"),
        normalized(F.when(F.col("kind") == "locality", F.col("locality")).when(F.col("kind") == "municipality", F.col("city"))
                   .otherwise(F.col("street"))).alias("found")).where("found <> ''")
    names = match_names(parts.select("postcode", "level", "name").distinct(),
                        places.select("postcode", "level", F.col("found").alias("name")).distinct())
    matched = parts.join(names, ["postcode", "level", "name"])

    at = F.min(F.struct("addr_id", "lon", "lat")).alias("at")
    by_name = places.where("kind <> 'housenumber'").groupBy("postcode", "level", "found").agg(at)
    by_number = places.where("kind = 'housenumber' AND number <> ''").groupBy("postcode", "level", "found", "number").agg(at)
    found = matched.join(by_name, ["postcode", "level", "found"]).select("id", "level", "score", "at").unionByName(
        matched.join(by_number, ["postcode", "level", "found", "number"]).select("id", F.lit("housenumber").alias("level"), "score", "at"))

    order = F.create_map(*[F.lit(x) for i, level in enumerate(MATCH_LEVELS) for x in (level, -i)])
    enough = F.col("score") >= min_score
    best = found.groupBy("id").agg(F.max_by(
        F.struct("level", "score", "at"), F.struct(enough, F.when(enough, order[F.col("level")]), "score", order[F.col("level")])).alias("best"))
    accepted = [level for level, fine in MATCH_LEVELS.items() if fine]
    has_address = F.exists(F.map_values("names"), lambda name: F.coalesce(name != "", F.lit(False)))
    reason = (F.when(~has_address & (F.coalesce("postcode", F.lit("")) == ""), "without_addr").when(F.col("best").isNull(), "no_result")
              .when(F.col("best.score") < min_score, "low_score")
              .when(~F.col("best.level").isin(accepted), "bad_level_of_detail"))
    located = lambda c: F.when(F.col("reason").isNull(), F.col(f"best.at.{c}")).alias(c)
    return asked.join(best, "id", "left").withColumn("reason", reason).select(
        "id", "best.level", "best.score", located("lon"), located("lat"), located("addr_id"), "reason")
