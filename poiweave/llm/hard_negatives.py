"""Hard negatives: rows of other labels that score a little below an anchor's positives, found exactly.

Every vector is cut into halves, each half has a small codebook, and a pair of half codes is a cell. For an anchor, no row
of a cell scores above the sum of its two half bounds: the product with the half's centre plus the half's radius times the
anchor's length. A heap walks through the cells from the highest bound down. It stops as soon as no cell left can still
change one of the windows of scores that the anchor asks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiweave.llm.staging import staged
from poiweave.llm.words import tidy

CELLS_PER_HALF = 16
SAMPLE_ROWS = 4096
BLOCK_VALUES = 1 << 20
SMALL_BLOCK_ROWS = 2048
ANCHOR_BLOCK = 2048
WAVE_ROWS = 2048


def half_codebook(points: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of a few clusters of the points; they only decide how many cells a search visits."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(cells, len(centres))).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(points - c, axis=1) for c in centres], 1)


def _matrix(vectors: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(kind)


def _indexer(codebooks: list[np.ndarray]) -> Callable:
    """An Arrow function that adds each half's code and its distance from that code's centre."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            middle = codebooks[0].shape[1]
            columns = []
            for half, book in zip((vectors[:, :middle], vectors[:, middle:]), codebooks, strict=True):
                away = _distances(half, book)
                code = away.argmin(1)
                columns += [pa.array(code, pa.int64()), pa.array(away[np.arange(len(code)), code])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             ["id", "label", "vector", "first", "first_away", "second", "second_away"])

    return index


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of half codes by falling sum of their bounds. A heap holds only the border of the visited pairs."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    high, low = first[rows].tolist(), second[columns].tolist()
    heap = [(-high[0] - low[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(rows[i]), int(columns[j])
        if j + 1 < len(low):
            heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(high):
            heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))


class _Windows:
    """The best k rows of each score window so far, ties to the smaller id."""

    def __init__(self, lows: list[int], highs: list[int], k: int):
        self.k, self.highs = k, highs
        self.open = [i for i, (low, high) in enumerate(zip(lows, highs, strict=True)) if low <= high]
        self.least = list(lows)
        self.best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in self.open}

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i in self.open:
            fits = (scores >= self.least[i]) & (scores <= self.highs[i])
            if not fits.any():
                continue
            found, names = np.concatenate([self.best[i][0], scores[fits]]), np.concatenate([self.best[i][1], ids[fits]])
            if len(found) > self.k:
                above = found >= np.partition(found, -self.k)[-self.k]
                found, names = found[above], names[above]
            order = np.lexsort((names, -found))[: self.k]
            self.best[i] = found[order], names[order]
            if len(order) == self.k:
                self.least[i] = int(found[order[-1]])

    def certified(self, bound: float) -> bool:
        """Whether rows that score at most `bound` can't change any window."""
        return all(bound < self.least[i] for i in self.open)


class _Block:
    """Rows of one block, sorted by cell, with the radius of each half code."""

    def __init__(self, rows: pa.Table, codebooks: list[np.ndarray], kind: type):
        first, second = (rows.column(c).to_numpy() for c in ("first", "second"))
        cell = first * len(codebooks[1]) + second
        order = np.argsort(cell, kind="stable")
        self.vectors = _matrix(rows.column("vector"), kind)[order]
        self.ids = rows.column("id").to_numpy()[order]
        names = rows.column("label").combine_chunks().dictionary_encode()
        self.names, self.labels = names.dictionary, names.indices.to_numpy()[order]
        cells, starts, counts = np.unique(cell[order], return_index=True, return_counts=True)
        self.runs = {divmod(int(c), len(codebooks[1])): (int(s), int(s + n)) for c, s, n in zip(cells, starts, counts, strict=True)}
        self.codebooks, self.radii, self.codes = codebooks, [], []
        for codes, away in ((first, "first_away"), (second, "second_away")):
            used, place = np.unique(codes, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, rows.column(away).to_numpy())
            self.codes.append(used)
            self.radii.append(radius)

    def search(self, anchor: np.ndarray, own_id: int, own_label: int, same: bool, windows: _Windows) -> None:
        """Visit cells from the highest bound down until every window is certain."""
        middle = self.codebooks[0].shape[1]
        centres, slack = [], []
        for half, book, used, radius in zip((anchor[:middle], anchor[middle:]), self.codebooks, self.codes, self.radii, strict=True):
            half = half.astype(float)
            centres.append(book[used] @ half)
            # Rounding must never lower a bound below a real score.
            slack.append(np.linalg.norm(half) * radius * (1 + 1e-9) + 1e-9 * np.abs(centres[-1]) + 1e-6)
        highest = max((windows.highs[i] for i in windows.open), default=0)
        waiting, size = [], 0
        for bound, i, j in cells_by_bound(centres[0] + slack[0], centres[1] + slack[1]):
            if windows.certified(bound):
                break
            run = self.runs.get((int(self.codes[0][i]), int(self.codes[1][j])))
            # All rows of a cell may lie above every window.
            if run is None or centres[0][i] + centres[1][j] - slack[0][i] - slack[1][j] > highest:
                continue
            waiting.append(np.arange(*run))
            size += run[1] - run[0]
            if size >= WAVE_ROWS:
                self._score(np.concatenate(waiting), anchor, own_id, own_label, same, windows)
                waiting, size = [], 0
        if waiting:
            self._score(np.concatenate(waiting), anchor, own_id, own_label, same, windows)

    def _score(self, rows: np.ndarray, anchor: np.ndarray, own_id: int, own_label: int, same: bool, windows: _Windows) -> None:
        rows = rows[((self.labels[rows] == own_label) == same) & (self.ids[rows] != own_id)]
        windows.add((self.vectors[rows] @ anchor).astype(np.int64), self.ids[rows])


def _searcher(codebooks: list[np.ndarray], same: bool, k: int, largest: int) -> Callable:
    """Search one block of rows for the windows of one block of anchors."""
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "place", "id", "score")])

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return schema.empty_table()
        block, found = _Block(rows, codebooks, kind), []
        vectors = _matrix(anchors.column("vector"), kind)
        labels = pc.fill_null(pc.index_in(anchors.column("label"), value_set=block.names), -1).to_pylist()
        asked = zip(*(anchors.column(c).to_pylist() for c in ("id", "lows", "highs")), labels, vectors, strict=True)
        for own_id, lows, highs, label, vector in asked:
            windows = _Windows(lows, highs, k)
            block.search(vector, own_id, label, same, windows)
            for place, (scores, ids) in windows.best.items():
                found.append(np.stack([np.full(len(ids), own_id), np.full(len(ids), place), ids, scores]))
        columns = np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return search


def _usable(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window below the positive.

    Both tables have `id` (long), `label` and `vector` (an array of integers); scores are inner products. An anchor's
    positives are the `positives` highest scores among other ids of its label. A negative has another label and scores
    between `low_percent` and `high_percent` of the positive. Returns `anchor_id`, `positive_id`, `rank` from 1,
    `negative_id`, `positive_score` and `negative_score`, at most `negatives` rows a pair; ties go to the smaller id.

    The result is exact. Half codebooks are fitted on the 4,096 rows with the smallest id hashes, but every row is indexed,
    and a search ends only when its cells' bounds prove it complete. Blocks of anchors meet blocks of rows, so no task holds
    more than a block of each, however common a label or a vector is.

    Rows with a null id, label or vector, a null component or an empty vector take no part. Shorter vectors count as
    filled up with zeros. Repeated rows are separate results; a repeated anchor is asked once, with its smallest label and
    vector. An anchor without partners has no rows, and an empty table gives an empty result.
    """
    rows, asked = _usable(vectors), _usable(anchors)
    highest = F.max(F.expr("aggregate(vector, 0L, (m, x) -> greatest(m, abs(x)))"))
    size = [F.count("*"), highest, F.max(F.size("vector"))]
    (n, top, dims), (m, asked_top, asked_dims) = rows.agg(*size).first(), asked.agg(*size).first()
    dims = max(2, dims or 0, asked_dims or 0)
    largest = (top or 0) * (asked_top or 0) * dims + 1
    filled = F.expr(f"concat(vector, array_repeat(0L, {dims} - size(vector)))")
    rows = rows.withColumn("vector", filled)
    asked = staged(
        asked.withColumn("vector", filled).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
        .select("id", "own.label", "own.vector"),
        "hard_negatives",
    )
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE_ROWS).toArrow()
    points = _matrix(sample.column("vector")) if sample.num_rows else np.zeros((1, dims))
    codebooks = [half_codebook(half, CELLS_PER_HALF) for half in (points[:, : dims // 2], points[:, dims // 2 :])]

    block = max(1, BLOCK_VALUES // dims)
    spread = min(-(-n // SMALL_BLOCK_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    parts, asked_parts = max(1, -(-n // block), spread), -(-m // ANCHOR_BLOCK) or 1
    indexed = staged(
        rows.mapInArrow(
            tidy(_indexer(codebooks)),
            "id LONG, label STRING, vector ARRAY<LONG>, first LONG, first_away DOUBLE, second LONG, second_away DOUBLE",
        ),
        "hard_negatives",
    )

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    blocks = dealt(indexed, "part", parts, "asked_part", asked_parts).groupBy("asked_part", "part")

    def best(windows: DataFrame, same: bool, k: int) -> DataFrame:
        """The k best rows of every window of every anchor, over all blocks."""
        found = (
            dealt(windows, "asked_part", asked_parts, "part", parts).groupBy("asked_part", "part").cogroup(blocks)
            .applyInArrow(_searcher(codebooks, same, k, largest), "anchor_id LONG, place LONG, id LONG, score LONG")
        )
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everything = asked.select("*", F.array(F.lit(-largest)).alias("lows"), F.array(F.lit(largest)).alias("highs"))
    pairs = staged(
        best(everything, True, positives).select(
            "anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        "hard_negatives",
    )
    # Integer limits: the least and greatest score with low * positive <= 100 * score <= high * positive.
    low = F.expr(f"-((-{low_percent} * positive_score - pmod(-{low_percent} * positive_score, 100)) div 100)")
    high = F.expr(f"({high_percent} * positive_score - pmod({high_percent} * positive_score, 100)) div 100")
    windows = (
        pairs.groupBy(F.col("anchor_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("windows"))
        .join(asked, "id").select("id", "label", "vector", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    )
    return best(windows, False, negatives).join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
