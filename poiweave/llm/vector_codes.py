"""Product quantisation: integer vectors as one byte per part, with nearest entries looked up through memoised grid cells.

A part falls into a cell of a coarse grid. An entry whose smallest distance to the cell's box exceeds another entry's
largest one can't be nearest to any point of the box. The entries left are remembered for the cell, and only those are
compared exactly with its points. Neighbouring vectors share cells, so most parts meet a few entries instead of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.llm.words import mix, tidy

PARTS = 16
ENTRIES = 64
ROUNDS = 2
CHUNK_ROWS = 4096
CACHED_CELLS = 1 << 14


def part_bounds(dims: int, parts: int) -> list[tuple[int, int]]:
    """First and last place of each part; where dims is no multiple of parts, sizes differ by one."""
    edges = [i * dims // parts for i in range(parts + 1)]
    return list(zip(edges[:-1], edges[1:], strict=True))


class CellCache:
    """Finds the nearest of some entries for many points, remembering per grid cell which entries can be nearest."""

    def __init__(self, entries: np.ndarray, cells: int = CACHED_CELLS):
        self.entries = entries
        self.side = max(1, int(entries.std())) if entries.size else 1
        self.limit = cells
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.corners = np.zeros((self.limit + CHUNK_ROWS, self.entries.shape[1]), np.int64)
        self.possible = np.zeros((self.limit + CHUNK_ROWS, len(self.entries)), bool)

    def undominated(self, corners: np.ndarray) -> np.ndarray:
        """For each box, given by its lowest corner, the entries that may be nearest to one of its points."""
        low = corners[:, None, :] - self.entries[None, :, :]
        high = low + self.side - 1
        least = np.maximum(np.maximum(low, -high), 0)
        most = np.maximum(np.abs(low), np.abs(high))
        return (least**2).sum(2) <= (most**2).sum(2).min(1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and squared distance of each point's nearest entry, ties to the lower place; at most CHUNK_ROWS points."""
        corners = points // self.side * self.side
        keys = np.zeros(len(points), np.uint64)
        for column in corners.T.astype(np.uint64):
            keys = mix(keys + column)
        keys, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.slots) > self.limit:
            self._forget()
        new = [i for i, key in enumerate(keys.tolist()) if key not in self.slots]
        if new:
            start = len(self.slots)
            self.slots.update(zip(keys[new].tolist(), range(start, start + len(new)), strict=True))
            self.corners[start : start + len(new)] = corners[first[new]]
            self.possible[start : start + len(new)] = self.undominated(corners[first[new]])
        slots = np.array([self.slots[key] for key in keys.tolist()])
        places, distances = self._compare(points, self.possible[slots], cell)
        # Two cells may share a hash. Points of the one that isn't remembered are compared with all entries.
        strange = np.flatnonzero((self.corners[slots][cell] != corners).any(1))
        if len(strange):
            every = np.ones((1, len(self.entries)), bool)
            places[strange], distances[strange] = self._compare(points[strange], every, np.zeros(len(strange), int))
        return places, distances

    def _compare(self, points: np.ndarray, possible: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare each point with the possible entries of its cell."""
        _, entries = np.nonzero(possible)
        counts = possible.sum(1)
        starts, lengths = (np.cumsum(counts) - counts)[cell], counts[cell]
        offsets = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(points)), lengths)
        entry = entries[np.arange(len(owner)) + np.repeat(starts - offsets, lengths)]
        distances = ((points[owner] - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(distances, offsets)
        hits = np.flatnonzero(distances == best[owner])
        return entry[hits[np.searchsorted(owner[hits], np.arange(len(points)))]], best


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(codebooks: list[np.ndarray], dims: int) -> Callable:
    """An Arrow function that assigns every part and returns the task's counts and sums per entry and component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        totals = [np.zeros_like(book) for book in codebooks]
        for _, vectors in _matrices(batches, dims):
            for part, (low, high) in enumerate(part_bounds(dims, len(codebooks))):
                places, _ = caches[part].nearest(vectors[:, low:high])
                counts[part] += np.bincount(places, minlength=len(counts[part]))
                np.add.at(totals[part], places, vectors[:, low:high])
        for part, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            columns = [np.full(total.size, part), entry, place, counts[part][entry], total.reshape(-1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["part", "entry", "place", "n", "total"])

    return add_up


def _encoder(codebooks: list[np.ndarray], dims: int) -> Callable:
    """An Arrow function that gives each vector its code and its squared distance from what the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in codebooks]
        for batch, vectors in _matrices(batches, dims):
            codes = np.zeros((len(vectors), len(codebooks)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            for part, (low, high) in enumerate(part_bounds(dims, len(codebooks))):
                codes[:, part], distances = caches[part].nearest(vectors[:, low:high])
                errors += distances
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)],
                ["row", "code", "error"],
            )

    return encode


def _typed(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has components and no null among them, with all other columns packed into one."""
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("vector", "code", "error")]
    return vectors.select(
        F.struct(*others).alias("row"), F.col("vector").cast("array<long>").alias("vector")
    ).where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")


def fit_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[np.ndarray]:
    """Learn one codebook per part from all integer vectors, each an array of up to `entries` rows of components.

    Reads `id` and `vector`. The vectors with the smallest ids give the first entries; rows without an id come last, and
    equal ids are ordered by their vectors. Each round assigns every part to its nearest entry and moves the entry to the
    mean of its parts, rounded down. An entry without parts stays. Only vectors as long as the first one take part. Only
    sums per entry reach the driver. The table is read once per round and once more, so stage one that is costly to make.
    An empty table gives an empty list.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook holds 1 to 256 entries")
    usable = _typed(vectors.select("id", "vector"))
    first = usable.orderBy(F.col("row.id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return []
    dims = len(first[0].vector)
    seeds = np.array([r.vector for r in first if len(r.vector) == dims], np.int64)
    codebooks = [seeds[:, low:high].copy() for low, high in part_bounds(dims, parts)]
    usable = usable.where(F.size("vector") == dims).select("vector")
    for _ in range(rounds):
        sums = usable.mapInArrow(tidy(_sums(codebooks, dims)), "part LONG, entry LONG, place LONG, n LONG, total LONG")
        found = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
        for r in found.collect():
            codebooks[r.part][r.entry, r.place] = r.total // r.n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Replace `vector` by `code` (one byte per part) and `error`, the squared distance lost, a long.

    Other columns stay, except input columns named `code` or `error`. Rows whose vector is null, empty, holds a null or
    has another length than the codebooks are left out. Components and codebooks are integers below 2^28 in size, so that
    distances are exact. Repeated rows are encoded alike; an empty table or no codebooks give an empty result.
    """
    dims = sum(book.shape[1] for book in codebooks)
    typed = _typed(vectors).where(F.size("vector") == dims)
    row = typed.schema["row"].dataType.simpleString()
    return typed.mapInArrow(tidy(_encoder(codebooks, dims)), f"row {row}, code BINARY, error LONG").select("row.*", "code", "error")


def decode_vectors(codes: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Add `vector`, the entries that `code` names, one after another; a null code gives a null vector."""
    pieces = [
        F.element_at(F.lit(book.tolist()), F.conv(F.hex(F.substring("code", part + 1, 1)), 16, 10).cast("int") + 1)
        for part, book in enumerate(codebooks)
    ]
    return codes.withColumn("vector", F.concat(*pieces))
