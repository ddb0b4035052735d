"""Near-duplicate documents: MinHash candidates from tensored tables, confirmed on the full shingle sets.

Tensored tables form each table key from one entry of a first and one of a second, small collection of hashes. Two
collections of 24 entries give 576 tables of 8 minhashes each for the price of 192 minhashes instead of 4,608. Two
texts at the threshold of 0.75 miss each other in all tables about once in 5,000 times, and more similar ones far less
often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.llm.columns import unused
from poiweave.llm.components import connected_components
from poiweave.llm.staging import staged
from poiweave.llm.words import FOLD_CASE, mix, slices, split_words, tidy, window_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COLLECTION = 24
ROWS_PER_HALF = 4
BLOCK_SHINGLES = 100_000
BLOCK_TEXTS = 2_000
BITMAP_BITS = 1 << 26
_BLOCK = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; texts shorter than a shingle count as one shingle."""
    words = split_words(texts, FOLD_CASE)
    windows = window_hashes(words.hashes, width)
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= width:
            yield np.unique(windows[start : end - width + 1])
        elif end > start:
            yield window_hashes(words.hashes[start:end], int(end - start))
        else:
            yield np.zeros(0, np.uint64)


def _sketcher(width: int, collection: int, rows: int) -> Callable:
    """An Arrow function from texts to set sizes, set fingerprints and the entries of both hash collections."""
    rng = np.random.default_rng(5)
    flips = rng.integers(0, 1 << 32, 2 * collection * rows, np.uint32)[:, None]
    factors = rng.integers(0, 1 << 32, 2 * collection * rows, np.uint32)[:, None] | np.uint32(1)

    def halves(shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(len(flips), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(short), _BLOCK):
            hashed = short[None, start : start + _BLOCK] ^ flips
            hashed *= factors
            np.minimum(low, hashed.min(1), out=low)
        total = np.arange(2 * collection, dtype=np.uint64)
        for column in low.reshape(2 * collection, rows).T:
            total = mix(total + column)
        return total

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                sizes = np.array([len(s) for s in sets], np.int64)
                prints = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).astype(np.int64).reshape(-1, 2)
                entries = np.array([halves(s) if len(s) else [] for s in sets if len(s)], np.uint64)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * 2 * collection)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes),
                        pa.array(prints[:, 0]),
                        pa.array(prints[:, 1]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(entries.reshape(-1).astype(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "halves"],
                )

    return sketch


def _bit(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))


def _bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of fixed size (8 MB) with the hashes of all keys set; it may let other keys through, but misses none."""
    bits = keys.select(_bit(key).alias("bit"))
    marks = bits.groupBy(F.floor(F.col("bit") / 8).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, int(bit % 8))")).alias("mark")
    )
    found = marks.toArrow()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    bitmap[found.column("byte").to_numpy()] = found.column("mark").to_numpy()
    return bitmap


def _set_reader(width: int, bitmap: np.ndarray) -> Callable:
    """An Arrow function from texts to their shingle sets, for the documents that the bitmap lets through."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            wanted = (bitmap[bits // 8] >> (bits % 8).astype(np.uint8)) & 1
            batch = batch.filter(pa.array(wanted.astype(bool)))
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), shingles], ["node", "shingles"])

    return read


def _stars(classes: DataFrame, collection: int) -> DataFrame:
    """Pair every text with the centre of each table key that it shares with others.

    An entry that no other text has can't be part of a shared key. Dropping those first leaves keys only for texts
    that have near copies or long common passages. The centre is the text with the most shared entries.
    """
    # Dealt out by entry once, for counting and for filtering.
    halves = classes.select("node", F.posexplode("halves").alias("at", "half")).repartition("half")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    own = staged(
        halves.join(shared, "half", "left_semi")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(F.col("at") < collection, F.col("half"))).alias("firsts"),
            F.collect_list(F.when(F.col("at") >= collection, F.col("half"))).alias("seconds"),
        )
        .withColumn("weight", F.size("firsts") + F.size("seconds")),
        "near_duplicates",
    )
    members = (
        own.select("node", "weight", "seconds", F.explode("firsts").alias("first"))
        .select("node", "weight", "first", F.explode("seconds").alias("second"))
        .select(F.xxhash64("first", "second").alias("key"), "node", "weight")
    )
    centres = (
        members.groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("node")).alias("minus"))).alias("centre"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", (-F.col("centre.minus")).alias("centre"))
    )
    return members.join(centres, "key").where("node <> centre").select("centre", "node").distinct()


def _confirmed(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare every text with its centres on the full sets."""
    # Both joins find the sets dealt out by their node.
    sets = sets.repartition("node")
    centre = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("inner"))
    both = (F.size("inner") + F.size("shingles")).cast("long")
    common = F.size(F.array_intersect("inner", "shingles")).cast("long")
    return (
        stars.join(centre, "centre")
        .join(sets, "node")
        .select("centre", "node", F.size("shingles").alias("size"),
                ((100 + percent) * common >= percent * both).alias("linked"))
    )


def _block_comparer(percent: int) -> Callable:
    """An Arrow function that links the open texts of a block pair with its other texts.

    It returns only links that join two groups of the block, so never more than it has texts.
    """

    def compare(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        is_open = block.column("open").to_numpy(zero_copy_only=False)
        lists = block.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        _, shingle, n = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(nodes)), sizes)
        common_ones = np.cumsum(n > 1) - 1
        used = n[shingle] > 1
        shingle, owner = common_ones[shingle[used]], owner[used]
        order = np.argsort(shingle, kind="stable")
        shingle, owner = shingle[order], owner[order]
        common = np.zeros((int(is_open.sum()), len(nodes)), np.float32)
        for start in range(0, int(common_ones[-1]) + 1 if len(n) else 0, _BLOCK):
            low, high = np.searchsorted(shingle, [start, start + _BLOCK])
            held = np.zeros((len(nodes), _BLOCK), np.float32)
            held[owner[low:high], shingle[low:high] - start] = 1
            common += held[is_open] @ held.T
        rows = np.flatnonzero(is_open)
        linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[rows][:, None] + sizes[None, :])
        group = {}

        def root(x: int) -> int:
            while group.setdefault(x, x) != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        found = []
        for i, j in zip(*np.nonzero(linked), strict=True):
            a, b = root(int(nodes[rows[i]])), root(int(nodes[j]))
            if a != b:
                group[a] = b
                found.append((int(nodes[rows[i]]), int(nodes[j])))
        return pa.table({"centre": pa.array([a for a, _ in found], pa.int64()),
                         "node": pa.array([b for _, b in found], pa.int64())})

    return compare


def _rest(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of one centre where the centre itself is no link: each such text against all others.

    Large clusters are cut into blocks of bounded content and number of texts. Every pair of blocks is one group of its own, so no
    task holds a whole cluster.
    """
    clusters = (
        compared.groupBy("centre")
        .agg(F.count("*").alias("n"), F.bool_and("linked").alias("settled"), F.sum("size").alias("content"))
        .where("n > 1 AND NOT settled")
        .select("centre", F.ceil(F.greatest(F.col("content") / BLOCK_SHINGLES, F.col("n") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    )
    members = compared.join(clusters, "centre").select(
        "centre", "node", "linked", F.expr("int(pmod(xxhash64(node), blocks))").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    # Block pair (row, column) meets the open texts of its row with all texts of its column. Where both are the same
    # block, each text comes once.
    columns = members.select("centre", "node", F.col("other").alias("row"), F.col("own").alias("column"),
                             (~F.col("linked") & (F.col("own") == F.col("other"))).alias("open"))
    rows = members.where("NOT linked AND own <> other").select(
        "centre", "node", F.col("own").alias("row"), F.col("other").alias("column"), F.lit(True).alias("open"))
    return (
        columns.union(rows)
        .join(sets, "node")
        .groupBy("centre", "row", "column")
        .applyInArrow(_block_comparer(percent), "centre LONG, node LONG")
    )


def near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    collection: int = COLLECTION,
    rows: int = ROWS_PER_HALF,
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` / 100 or more.

    Reads `doc_id` and `text`; other columns are ignored. Returns for each row `doc_id`, `n_shingles`, `component_id`
    (the smallest doc_id reachable over links) and `kept` (whether the row is that document).

    Equal sets are collapsed first, so any number of exact copies costs one candidate. Texts that share a table key are
    compared with one centre instead of each other. Only those that it doesn't link are compared with the others.

    Texts that are null or hold no word are linked with nothing. Rows without a doc_id take no part: they get no
    component and are kept. Repeated rows share a component, and rows that share an id but not a text are grouped by
    their texts. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = staged(
        texts.mapInArrow(
            tidy(_sketcher(width, collection, rows)),
            "doc_id LONG, n_shingles LONG, set_a LONG, set_b LONG, halves ARRAY<LONG>",
        ),
        "near_duplicates",
    )
    classes = staged(
        marks.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b", "halves")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "near_duplicates",
    )
    stars = staged(_stars(classes, collection), "near_duplicates")
    wanted = stars.select("node").union(stars.select("centre")).distinct().withColumnRenamed("node", "doc_id")
    # Few documents have candidates. Filtering them where their texts are read keeps the other texts out of the shuffle.
    reader = _set_reader(width, _bitmap(wanted, "doc_id"))
    some = texts.where("doc_id IS NOT NULL").withColumn("bit", _bit("doc_id")).mapInArrow(
        reader, "node LONG, shingles ARRAY<LONG>"
    )
    # The few other sets that the bitmap lets through meet no candidate below.
    sets = staged(some, "near_duplicates")
    compared = staged(_confirmed(stars, sets, percent), "near_duplicates")
    links = compared.where("linked").select("centre", "node").union(_rest(compared, sets, percent))
    groups = (
        classes.join(connected_components(links, "centre", "node"), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    )
    return marks.join(staged(groups, "near_duplicates"), ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The rows of `documents` with one row left of each group of near duplicates.

    Rows without a doc_id stay. Of rows that repeat both doc_id and text one stays; rows that share only their id stay
    together as long as one of them is its group's first.
    """
    judged = unused("judged", documents)
    marks = near_duplicates(documents, **options).where("doc_id IS NOT NULL")
    ids = staged(
        marks.groupBy(F.col("doc_id").alias(judged)).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
        .where("n > 1 OR NOT kept"),
        "near_duplicates",
    )
    same = documents["doc_id"].cast("long")
    left = documents.join(ids.where("NOT kept"), same == ids[judged], "left_anti")
    repeated = ids.where("kept").select(judged)
    if repeated.isEmpty():
        return left
    once = left.join(repeated, same == repeated[judged], "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, same == repeated[judged], "left_anti").union(once)
