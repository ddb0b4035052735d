"""Token counts of whole texts without keeping the tokens."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from poiweave.llm.words import slices, tidy

VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 21
_PIECES = 1 << 19
_KNOWN = 300_000
#: Unicode white space, as the tokenizer's split pattern sees it.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def default_vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(model: str):
    """A tokenizer from the content of its file, on one thread, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(text: str) -> Iterator[list[str]]:
    """A text cut before all white space that follows other text, in lists of bounded length."""
    if len(text) <= _PIECES:
        yield PIECE.findall(text)
    else:
        found = (m.group() for m in PIECE.finditer(text))
        while some := list(itertools.islice(found, _PIECES)):
            yield some


def _counter(model: str, names: list[str]) -> Callable:
    """An Arrow function that adds UTF-8 bytes and tokens per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        known: dict[str, int] = {}

        def add(held: list[tuple[int, list[str]]], totals: list[int]) -> None:
            every = set().union(*(pieces for _, pieces in held))
            if len(known) > _KNOWN:
                known.clear()
            new = list(every - known.keys())
            for start in range(0, len(new), 1024):
                some = new[start : start + 1024]
                lengths = map(len, tokenizer.encode_batch_fast(some, add_special_tokens=False))
                known.update(zip(some, lengths, strict=True))
            for i, pieces in held:
                totals[i] += sum(map(known.__getitem__, pieces))

        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                totals, held, size = [0] * len(texts), [], 0
                for i, text in enumerate(texts):
                    for pieces in _pieces(text):
                        held.append((i, pieces))
                        size += len(pieces)
                        if size > _PIECES:
                            add(held, totals)
                            held, size = [], 0
                add(held, totals)
                new = {"n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                       "n_tokens": pa.array(totals, pa.int64())}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part.column(n) for n in names], names)

    return count


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of every whole `text`.

    `vocabulary` is the path of a tokenizers file on the machine that runs the driver program. Its content, a few MB,
    travels with the function. Texts are encoded in batches of about equal bytes. A text may be cut before white space
    that follows other text: no token spans such a place, and no rule of the split pattern looks back over it. So every
    text becomes a list of pieces, and pieces that recur are encoded once. Strings of special tokens inside texts count
    as the tokenizer's default has it.

    Returns all columns of `documents`; input columns named like the new ones are replaced. A null text has 0 of both.
    """
    documents = documents.drop("n_bytes", "n_tokens").withColumn("text", documents["text"].cast("string"))
    model = Path(vocabulary or default_vocabulary(VOCABULARY)).read_text(encoding="utf-8")
    added = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    schema = T.StructType([*documents.schema.fields, *added])
    return documents.mapInArrow(tidy(_counter(model, schema.names)), schema)
