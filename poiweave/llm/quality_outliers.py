"""Documents whose text statistics lie far from those of their language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiweave.llm.staging import staged
from poiweave.llm.words import slices, split_words, window_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Share of a group that the covariance is taken from, passes of refinement and the least rows of a group.
CORE = 0.75
STEPS = 4
MIN_ROWS = 100
#: Squared distance beyond which a text is an outlier: a normal vector of five parts exceeds it once in 10^9 times.
CUTOFF = 50.0
#: Least standard deviation of each transformed statistic, so that a part that never varies can't reject everything.
FLOORS = (0.3, 0.3, 0.5, 0.4, 0.5)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LEAD = (np.arange(256) & 0xC0) != 0x80


def _repeat_words(windows: np.ndarray) -> int:
    """Words that lie in a window found twice or more."""
    _, place, n = np.unique(windows, return_inverse=True, return_counts=True)
    if len(n) == len(windows):
        return 0
    covered = np.zeros(len(windows) + WINDOW, np.int64)
    repeated = np.flatnonzero(n[place] > 1)
    covered[repeated] += 1
    np.subtract.at(covered, repeated + WINDOW, 1)
    return int((np.cumsum(covered) > 0).sum())


def _dup_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measurer(names: list[str]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                words = split_words(texts)
                windows = window_hashes(words.hashes, WINDOW)
                solid = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(solid, words.starts, 1)
                np.subtract.at(solid, words.ends, 1)
                inside = np.cumsum(solid)[:-1] > 0
                total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offsets])
                spans = list(zip(words.bounds[:-1], words.bounds[1:], strict=True))
                new = {
                    "n_words": np.diff(words.bounds),
                    "word_chars": total(inside & _LEAD[words.data]),
                    "n_symbols": total(_SYMBOL[words.data]),
                    "n_dup_lines": [_dup_lines(t) for t in texts.to_pylist()],
                    "n_repeat_words": [_repeat_words(windows[a : b - WINDOW + 1]) if b - a > WINDOW else 0 for a, b in spans],
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[n], pa.int64()) if n in new else part.column(n) for n in names], names
                )

    return measure


def text_statistics(documents: DataFrame) -> DataFrame:
    """Measure every whole `text` and return the other columns with `STATISTICS`. A null text has no words."""
    documents = documents.drop(*STATISTICS).withColumn("text", F.col("text").cast("string"))
    others = [f for f in documents.schema.fields if f.name != "text"]
    schema = T.StructType([*others, *(T.StructField(s, T.LongType()) for s in STATISTICS)])
    return documents.mapInArrow(_measurer(schema.names), schema)


def _vector() -> F.Column:
    """Statistics on scales where ordinary texts spread about evenly around a centre."""
    n_words = F.greatest("n_words", F.lit(1))
    return F.array(
        F.log(n_words),
        F.col("word_chars") / n_words,
        F.log1p(100 * F.col("n_symbols") / n_words),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.log1p(100 * F.col("n_repeat_words") / n_words),
    )


def _inverses(sums: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each pool from its sums; the floors keep the matrix invertible."""
    size = len(FLOORS)
    for frame in sums:
        out = []
        for pool, n, first, second in frame.itertuples(index=False):
            centre = np.array(first) / n
            spread = np.array(second).reshape(size, size) / n - np.outer(centre, centre)
            out.append((pool, centre.tolist(), np.linalg.inv(spread + np.diag(np.square(FLOORS))).ravel().tolist()))
        yield pd.DataFrame(out, columns=["pool", "centre", "inverse"])


def _distances(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each point in the shape of its pool."""
    size = len(FLOORS)
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    distance = sum(gap[i] * gap[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))
    return points.join(shapes, "pool").withColumn("distance", distance).drop("centre", "inverse")


def _shapes(points: DataFrame) -> DataFrame:
    size = len(FLOORS)
    x = [F.col("x")[i] for i in range(size)]
    return points.groupBy("pool").agg(
        F.count("*").alias("n"), F.array(*(F.sum(a) for a in x)).alias("first"),
        F.array(*(F.sum(a * b) for a in x for b in x)).alias("second"),
    ).mapInPandas(_inverses, "pool STRING, centre ARRAY<DOUBLE>, inverse ARRAY<DOUBLE>")


def quality_outliers(documents: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Judge documents by fixed rules and by their distance from the bulk of their language and source.

    Fixed rules refuse texts with fewer than 10 words or with over 20% of their words in repeated windows. The others
    are points of transformed statistics. Each pool's centre and covariance come from the three quarters of its points
    that lie closest, found by repeated passes from the medians on (minimum covariance determinant). A point whose
    squared distance, scaled by the pool's median, exceeds `cutoff` is an outlier. Every pass is an aggregation per
    pool, so a pool of any size is spread over many tasks. A language and source with under 100 points joins the pool
    of its language's small groups, and a language with under 100 such points a common pool; if that has too few
    as well, its texts are compared with all documents. A table with under 100 points in all has no bulk to compare with,
    so its texts are kept.

    Returns the columns of `documents` but `text`, the statistics, `base_failed`, `distance` (null where base_failed
    or without a pool) and `kept`; input columns of those names are replaced. Null languages and sources are values.
    """
    others = documents.drop("text", "base_failed", "distance", "kept", *STATISTICS).columns
    packed = documents.select("text", "lang", "source", F.struct(*(f"`{c}`" for c in others)).alias("document"))
    measured = staged(
        text_statistics(packed).withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        ).withColumn("x", _vector()),
        "quality",
    )
    group = F.to_json(F.struct("lang", "source"))
    language = F.to_json(F.struct("lang"))
    sizes = measured.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    pools = sizes.withColumn("pool", F.when(F.col("n") >= MIN_ROWS, group).otherwise(language))
    for wider in ("all", "every document"):
        counts = pools.groupBy("pool").agg(F.sum("n").alias("in_pool"))
        pools = pools.join(counts, "pool").withColumn(
            "pool", F.when(F.col("in_pool") >= MIN_ROWS, F.col("pool")).otherwise(F.lit(wider))
        ).drop("in_pool")
    pools = staged(
        pools.select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), "pool", F.col("n").alias("in_n")),
        "quality",
    )
    total, left_over = pools.agg(F.sum("in_n"), F.max(F.col("pool") == "every document")).first()
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    pooled = measured.join(pools, same, "left").drop("in_lang", "in_source", "in_n")
    points = pooled.where("NOT base_failed").select("pool", "x")
    if left_over:
        both = F.array_distinct(F.array("pool", F.lit("every document")))
        points = points.select(F.explode(both).alias("pool"), "x") if total >= MIN_ROWS else points.limit(0)
    points = staged(points, "quality")
    size = len(FLOORS)
    middle = [F.percentile_approx(F.col("x")[i], 0.5) for i in range(size)]
    shapes = staged(
        points.groupBy("pool").agg(F.array(*middle).alias("centre")).withColumn(
            "inverse", F.array(*(F.lit(float(i == j) / FLOORS[i] ** 2) for i in range(size) for j in range(size)))
        ),
        "quality",
    )
    for _ in range(STEPS):
        near = _distances(points, shapes)
        reach = staged(near.groupBy("pool").agg(F.percentile_approx("distance", CORE).alias("reach")), "quality")
        shapes = staged(_shapes(near.join(reach, "pool").where("distance <= reach")), "quality")
    # The median of a squared distance in five normal dimensions is 4.35.
    scale = _distances(points, shapes).groupBy("pool").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / 4.35, F.lit(1.0)).alias("scale")
    )
    shapes = staged(shapes.join(scale, "pool"), "quality")
    size = len(FLOORS)
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    distance = sum(gap[i] * gap[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))
    return (
        pooled.join(shapes, "pool", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), distance / F.col("scale")))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))
        .select("document.*", *STATISTICS, "base_failed", "distance", "kept")
    )
