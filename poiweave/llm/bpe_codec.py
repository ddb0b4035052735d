"""Encoding texts to BPE token ids through a lexicon of the corpus's frequent words, and decoding them."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiweave.llm.lexicon import Lexicon
from poiweave.llm.staging import staged
from poiweave.llm.token_counts import PIECE, SPACE, default_vocabulary, load_tokenizer
from poiweave.llm.words import slices, tidy

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 200_000
SLICE_BYTES = 1 << 21
_WORD = re.compile(f"[^{SPACE}]+")
#: Python's split() takes these four for white space, the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def frequent_words(documents: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts: those with at least the least count that no more than n words have.

    The least count comes from a table of how many words have each count. So n bounds what reaches the driver, and no
    task sorts the words.
    """
    words = documents.select(F.explode(F.split(F.col("text").cast("string"), "[\\x09-\\x0D ]+")).alias("word"))
    counts = staged(words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "lexicon")
    from_top = Window.orderBy(F.desc("n"))
    enough = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("total", F.sum("words").over(from_top))
    least = enough.where(F.col("total") <= n).agg(F.min("n")).first()[0]
    return [] if least is None else counts.where(F.col("n") >= least).select("word").toArrow().column(0).to_pylist()


def _ids(tokenizer, words: list[str]) -> list[list[int]]:
    """Ids of each word, a few at a time: the tokenizer's results are large."""
    parts = (words[i : i + 1024] for i in range(0, len(words), 1024))
    return [e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]


def _keeps_blanks(tokenizer) -> bool:
    """Whether white space enters the ids, so that a word's ids depend on what stands before it.

    Either way, a text must encode like its pieces, or the lexicon can't serve the vocabulary.
    """
    probe = "two words  here\n and\tthere "
    whole = tokenizer.encode(probe, add_special_tokens=False).ids
    for keeps, pieces in ((False, probe.split()), (True, PIECE.findall(probe))):
        if whole == list(chain.from_iterable(_ids(tokenizer, pieces))):
            return keeps
    raise ValueError("this vocabulary has tokens that span words")


def _encoder(model: str, lexicon_file: str, names: list[str], keeps_blanks: bool) -> Callable:
    """An Arrow function that adds the token ids of each text."""

    def cut(text: str) -> list[str]:
        if keeps_blanks:
            return PIECE.findall(text)
        return _WORD.findall(text) if _SEPARATORS.search(text) else text.split()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        lexicon = Lexicon.load(SparkFiles.get(lexicon_file))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [cut(t or "") for t in part.column("text").to_pylist()]
                number: dict[str, int] = {}
                for words in texts:
                    number.update(dict.fromkeys(words))
                distinct = list(number)
                number = dict(zip(distinct, range(len(distinct)), strict=True))
                place = lexicon.places(distinct)
                unseen = np.flatnonzero(place < 0)
                merged = _ids(tokenizer, [distinct[i] for i in unseen])
                # Ids of the lexicon and of the merged words in one array, and where each distinct word's ids lie in it.
                base = len(lexicon.ids)
                ids = np.concatenate([lexicon.ids, np.fromiter(chain.from_iterable(merged), np.int64)])
                ends = base + np.cumsum([0] + [len(m) for m in merged])
                start, stop = lexicon.ends[place], lexicon.ends[np.minimum(place + 1, len(lexicon.ends) - 1)]
                start[unseen], stop[unseen] = ends[:-1], ends[1:]
                order = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64)
                length = (stop - start)[order]
                total = np.cumsum(length)
                flat = ids[np.arange(int(total[-1]) if len(total) else 0) + np.repeat(start[order] - total + length, length)]
                bounds = np.concatenate([[0], total])[np.cumsum([0] + [len(words) for words in texts])]
                new = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([new if n == "ids" else part.column(n) for n in names], names)

    return encode


def _decoder(model: str, names: list[str]) -> Callable:
    """An Arrow function that adds the decoded text of each row's ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column("ids").cast(pa.large_list(pa.int32())).fill_null([])
                if tokenizer.decoder is None:  # then decoding is nothing but joining tokens
                    held = pa.LargeListArray.from_arrays(ids.offsets, tokens.take(ids.values))
                    new = pc.binary_join(held.cast(pa.list_(pa.string())), " ")
                else:
                    new = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([new if n == "decoded" else part.column(n) for n in names], names)

    return decode


def encode_texts(
    documents: DataFrame, vocabulary: str | None = None, lexicon_words: int = LEXICON_WORDS, decoded: bool = False
) -> DataFrame:
    """Add `ids`, the token ids of every whole `text` without added special tokens.

    With `decoded`, also add what `decode_ids` adds, in the same pass.

    The most frequent words of all texts are encoded once and compiled into a minimal automaton. Spark hands its file
    to the executors, whose workers map it into memory and look up the distinct words of a batch together. The
    tokenizer itself merges words that the lexicon lacks, so the ids equal its own for every text. Where a vocabulary
    keeps white space, words are looked up with the white space before them. A vocabulary with tokens that span words
    raises a ValueError.

    Returns all columns of `documents`; input columns named like the new ones are replaced. Null and empty texts have
    no ids.
    """
    documents = documents.drop("ids", *["decoded"] * decoded).withColumn("text", documents["text"].cast("string"))
    model = Path(vocabulary or default_vocabulary(VOCABULARY)).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(model)
    keeps_blanks = _keeps_blanks(tokenizer)
    words = [" " * keeps_blanks + word for word in frequent_words(documents, lexicon_words)]
    path = Lexicon.build(zip(words, _ids(tokenizer, words), strict=True)).save()
    documents.sparkSession.sparkContext.addFile(path)
    schema = T.StructType([*documents.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encode = _encoder(model, os.path.basename(path), schema.names, keeps_blanks)
    if not decoded:
        return documents.mapInArrow(tidy(encode), schema)
    schema = T.StructType([*schema.fields, T.StructField("decoded", T.StringType())])
    decode = _decoder(model, schema.names)
    return documents.mapInArrow(tidy(lambda batches: decode(encode(batches))), schema)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `decoded`, the text that the tokenizer makes of `ids` with special tokens shown. Null ids give an empty text."""
    encoded = encoded.drop("decoded")
    model = Path(vocabulary or default_vocabulary(VOCABULARY)).read_text(encoding="utf-8")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(_decoder(model, schema.names), schema)
