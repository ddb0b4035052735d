"""Lines that recur across documents, dropped everywhere but in one document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiweave.llm.columns import unused
from poiweave.llm.staging import staged
from poiweave.llm.words import SPACES, slices

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_BLANKS = SPACES.decode()


def _line_hash(line: str, min_chars: int) -> bytes | None:
    """A 128-bit hash of the normalised line, or None where it is too short to count."""
    key = line.strip(_BLANKS)
    if len(key) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.encode().lower())


def _hasher(min_chars: int) -> Callable:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [
                    {h for line in (text or "").split("\n") if (h := _line_hash(line, min_chars))}
                    for text in part.column("text").to_pylist()
                ]
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner)), pa.array([h for f in found for h in f], pa.binary())],
                    ["doc_id", "line"],
                )

    return hashes


def _rebuilder(min_chars: int, text: str, drops: str, names: list[str]) -> Callable:
    """An Arrow function that puts the remaining lines of each text together again and counts the others."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts, n_lines, n_dropped = [], [], []
                for body, dropped in zip(part.column(text).to_pylist(), part.column(drops).to_pylist(), strict=True):
                    lines = (body or "").split("\n")
                    gone = set(dropped or ())
                    kept = [x for x in lines if _line_hash(x, min_chars) not in gone] if gone else lines
                    texts.append("\n".join(kept))
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                new = {text: pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                       "n_dropped": pa.array(n_dropped, pa.int64())}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part.column(n) for n in names], names)

    return rebuild


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop lines found in `min_documents` or more documents, except in the document with the largest doc_id.

    Lines are compared without blanks at their ends and with A-Z as a-z. Lines under `min_chars` characters always
    stay. Only hashes of lines are shuffled and counted; each text is then cut once, in its own task.

    Returns all columns of `documents` with the new `text`, and `n_lines` and `n_dropped`, which replace input columns
    of those names. A null text counts as one empty line and comes back empty. Rows that share a doc_id count as one
    document. Rows without a doc_id never count and never hold the line that stays.
    """
    documents = documents.drop("n_lines", "n_dropped")
    drops, owner = unused("dropped_lines", documents), unused("dropped_from", documents)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = staged(texts.mapInArrow(_hasher(min_chars), "doc_id LONG, line BINARY"), "line_dedup")
    frequent = staged(
        lines.where("doc_id IS NOT NULL").groupBy("line", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("holder"))
        .where(F.col("n") >= min_documents).select("line", "holder"),
        "line_dedup",
    )
    dropped = (
        lines.join(frequent, "line").where("doc_id IS NULL OR doc_id <> holder")
        .groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("line").alias(drops))
    )
    names = [*documents.columns, "n_lines", "n_dropped"]
    schema = T.StructType([
        *(T.StructField("text", T.StringType()) if f.name == "text" else f for f in documents.schema.fields),
        T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
    ])
    same = documents["doc_id"].cast("long").eqNullSafe(dropped[owner])
    return documents.join(dropped, same, "left").drop(owner).mapInArrow(
        _rebuilder(min_chars, "text", drops, names), schema
    )
