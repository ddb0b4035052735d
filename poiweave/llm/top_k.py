"""Exact search for the k best inner products by refining score histograms, without sorting or keeping all scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiweave.llm.staging import staged

BLOCK_ROWS = 8192
BUCKETS = 256
_CHUNK = 256


def _matrix(table: pa.Table, largest: int) -> np.ndarray:
    """The vectors as floats wide enough to hold every inner product exactly."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    dims = len(flat) // max(1, table.num_rows)
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return flat.reshape(table.num_rows, dims).astype(kind)


def _scores(queries: pa.Table, vectors: pa.Table, largest: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Integer scores of some queries at a time; a query's own rows score below every real score."""
    left, right = _matrix(queries, largest), _matrix(vectors, largest).T
    own, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
    for start in range(0, len(own), _CHUNK):
        rows = slice(start, start + _CHUNK)
        found = (left[rows] @ right).astype(np.int64)
        found[own[rows][:, None] == ids[None, :]] = -largest - 1
        yield rows, found


def _histogram(largest: int, width: int, step: int) -> Callable:
    """Count each query's scores in steps of its current range, from the top until the block alone has enough."""

    def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, lows, needs = (queries.column(c).to_numpy() for c in ("id", "low", "need"))
        n = width // step
        out = []
        for rows, found in _scores(queries, vectors, largest):
            place = (found - lows[rows][:, None]) // step
            inside = (place >= 0) & (place < n)
            flat = (place + np.arange(len(found))[:, None] * n)[inside]
            counts = np.bincount(flat, minlength=len(found) * n).reshape(-1, n)[:, ::-1]
            missing = np.cumsum(counts, 1) - counts < needs[rows][:, None]
            row, bucket = np.nonzero((counts > 0) & missing)
            out.append((ids[rows][row], n - 1 - bucket, counts[row, bucket]))
        columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in zip(*out, strict=True)]
        return pa.table(dict(zip(("id", "bucket", "n"), (pa.array(c, pa.int64()) for c in columns), strict=True)))

    return count


def _selection(largest: int) -> Callable:
    """All scores above each query's kth value, and of those equal to it as many as are needed, smallest id first."""

    def select(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, lows, needs = (queries.column(c).to_numpy() for c in ("id", "low", "need"))
        order = np.argsort(vectors.column("id").to_numpy(), kind="stable")
        vectors = vectors.take(pa.array(order))
        others = vectors.column("id").to_numpy()
        out = []
        for rows, found in _scores(queries, vectors, largest):
            tied = found == lows[rows][:, None]
            tied &= np.cumsum(tied, 1) <= needs[rows][:, None]
            row, column = np.nonzero((found > lows[rows][:, None]) | tied)
            out.append((ids[rows][row], others[column], found[row, column]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns), strict=True)))

    return select


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each query, ties to the smaller id.

    Both tables have `id` (long) and `vector` (an array of integers). Returns `query_id`, `rank` from 1, `vec_id` and
    `score`. Every query meets every row but those with its own id, in blocks that are spread over the cluster. Each
    pass counts scores in 256 steps of a range per query and goes on with the step that holds its kth value, until that
    value is exact; two or three passes are usual. Only scores that belong to the result leave their block.

    Rows with a null id or vector, a null component or an empty vector take no part. Only vectors of equal length are
    compared. Repeated rows are separate results; a repeated query is asked once, with its smallest vector. A query
    with fewer than k partners gets all of them.
    """
    usable = "id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    typed = [F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")]
    vectors = staged(vectors.select(typed).where(usable).withColumn("dims", F.size("vector")), "top_k")
    queries = staged(
        queries.select(typed).where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
        .withColumn("dims", F.size("vector")),
        "top_k",
    )
    highest = F.max(F.expr("aggregate(vector, 0L, (m, x) -> greatest(m, abs(x)))"))
    (n, top, dims), (m, query_top) = vectors.agg(F.count("*"), highest, F.max("dims")).first(), queries.agg(
        F.count("*"), highest
    ).first()
    largest = int((top or 0) * (query_top or 0) * (dims or 0))
    parts, query_parts = -(-n // BLOCK_ROWS) or 1, -(-m // BLOCK_ROWS) or 1
    key = ["dims", "query_part", "part"]

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    rows = spread(vectors, "part", parts, "query_part", query_parts).groupBy(key)

    def met(state: DataFrame, function: Callable, schema: str) -> DataFrame:
        asked = spread(queries.join(state, "id"), "query_part", query_parts, "part", parts)
        return asked.groupBy(key).cogroup(rows).applyInArrow(function, schema)

    # A power of two, so that the steps of every pass end where its range does.
    width = 1 << (2 * largest).bit_length()
    state = queries.select("id", F.lit(-largest).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    from_top = Window.partitionBy("id").orderBy(F.desc("bucket"))
    while width > 1:
        step = max(1, width // BUCKETS)
        counts = met(state, _histogram(largest, width, step), "id LONG, bucket LONG, n LONG")
        reached = (
            counts.groupBy("id", "bucket").agg(F.sum("n").alias("n"))
            .withColumn("total", F.sum("n").over(from_top))
            .join(state, "id").where("total >= need AND total - n < need")
            .select("id", (F.col("low") + F.col("bucket") * step).alias("next_low"),
                    (F.col("need") - F.col("total") + F.col("n")).alias("next_need"))
        )
        state = staged(
            state.join(reached, "id", "left").select(
                "id", F.coalesce("next_low", "low").alias("low"), F.coalesce("next_need", "need").alias("need")
            ),
            "top_k",
        )
        width = step
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met(state, _selection(largest), "query_id LONG, vec_id LONG, score LONG")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
