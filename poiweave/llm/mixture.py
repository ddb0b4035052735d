"""Mixing sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiweave.llm.columns import unused
from poiweave.llm.staging import staged

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 20
_BLANKS = "\\x20\\x09-\\x0D"


def n_words(text) -> F.Column:
    """Number of runs of other characters than blanks and line breaks; 0 for a null text."""
    trimmed = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"^[{_BLANKS}]+|[{_BLANKS}]+$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{_BLANKS}]+"))).cast("long")


def source_targets(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_REPEATS
) -> DataFrame:
    """One row per source with `source_size` in words and `target`, the words that the mix should take from it.

    The sources, by code point and null last, get the weights in turn. They share `share` times all words by weight. No
    target exceeds `most` times its source's size; what is left over goes to the other sources by weight. So each
    target is the smaller one of its limit and weight * level, with one level for all sources. Sources enter in the
    order in which a rising level meets their limits; the first that stays under its limit fixes the level, which is also
    the highest one found from there on.
    """
    sizes = documents.select("source", n_words(F.col("text")).alias("size")).groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("bound", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return (
        sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("bound", F.col("limit") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.when(F.col("bound") > F.col("left") / F.col("open"), F.col("left") / F.col("open")))
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size",
                F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Say how many copies of each document the mix takes.

    A source's repetition rate is its target over its size. Each document is taken floor(rate) times, and once more
    with a probability of the remaining fraction, drawn from a hash of the seed, the doc_id and the text. Reruns and
    other partitionings give the same mix.

    Returns all columns of `documents` and `size`, `source_size`, `target` and `copies`, which replace input columns
    of those names. Null texts have no words; documents of a source without any words are not taken. Repeated rows
    are drawn alike. A null source is a source of its own.
    """
    added = ["size", "source_size", "target", "copies"]
    documents = documents.drop(*added)
    of = unused("of", documents)
    targets = staged(source_targets(documents, weights, share, most), "mixture").withColumnRenamed("source", of)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)
    return (
        documents.join(targets, documents["source"].eqNullSafe(targets[of]), "left")
        .withColumn("size", n_words(F.col("text")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
        .select(*documents.columns, *added)
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as `mix_sources` takes it, with the columns of `documents`."""
    packed = documents.select("doc_id", "text", "source", F.struct("*").alias("document"))
    mixed = mix_sources(packed, **options).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
