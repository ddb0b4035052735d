"""Toxicity scores of texts after undoing disguised spellings."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiweave.llm.deobfuscation import SPACED, Restorer, outlines, shape, trigram_counts
from poiweave.llm.staging import staged
from poiweave.llm.words import slices, tidy

TRAINING_ROWS = 20_000
#: Least likelihood ratio statistic of a term; chance alone reaches it once in 10,000 words.
MIN_EVIDENCE = 15.0
THRESHOLD = 0.3
_KNOWN = 100_000


@dataclass
class ToxicityModel:
    """Weights of telling words, the score of a text without any, and the letter model that restores words."""

    weights: dict[str, float]
    bias: float
    restorer: Restorer


def _word_reader(restorer: Restorer, wanted: dict | None = None) -> Callable:
    """A function from texts to the set of restored words of each; with `wanted`, only those in it."""
    known: dict[str, str | None] = {}
    shapes = {shape(word) for word in wanted or ()}
    sketches = set(outlines(list(wanted or ())))

    def read(texts: list[str | None]) -> list[set]:
        lowered = [(t or "").lower() for t in texts]
        tokens = [set(t.split()) for t in lowered]
        if len(known) > _KNOWN:
            known.clear()
        new = list(set().union(*tokens) - known.keys())
        if wanted is not None:
            known.update(dict.fromkeys(new))
            new = [t for t, sketch in zip(new, outlines(new), strict=True) if sketch in sketches or "*" in t] if new else []
        for token in new:
            known[token] = (restorer.word(token) if wanted is None else restorer.find(token, wanted, shapes)) or None
        telling = {t for t in set().union(*tokens) if known[t]} if wanted is not None else None
        found = []
        for text, own in zip(lowered, tokens, strict=True):
            words = {known[t] for t in (own if telling is None else own & telling)}
            for spaced in SPACED.findall(text):
                words.add(restorer.decode(spaced))
            words.discard(None)
            found.append(words if wanted is None else {w for w in words if w in wanted})
        return found

    return read


def _term_counter(restorer: Restorer) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _word_reader(restorer)
        for batch in batches:
            for part in slices(batch, "text"):
                toxic, clean = Counter(), Counter()
                for label, words in zip(part.column("toxic").to_pylist(), read(part.column("text").to_pylist()), strict=True):
                    (toxic if label else clean).update(words)
                words = list(toxic.keys() | clean.keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                     pa.array([clean[w] for w in words], pa.int64())],
                    ["term", "in_toxic", "in_clean"],
                )

    return count


def _term_finder(restorer: Restorer, terms: dict[str, int]) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _word_reader(restorer, terms)
        for batch in batches:
            for part in slices(batch, "text"):
                held = [[terms[w] for w in words] for words in read(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(held, pa.list_(pa.int32()))], ["toxic", "terms"]
                )

    return find


def _fit(rows: list, n_terms: int, penalty: float = 0.3, steps: int = 2000) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of terms, by accelerated gradient steps on the bounded training sample."""
    label = np.array([r.toxic for r in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
    column = np.fromiter(itertools.chain.from_iterable(r.terms for r in rows), np.int64)
    rate = np.clip(label.mean(), 1e-4, 1 - 1e-4)
    weights = ahead = np.append(np.zeros(n_terms), np.log(rate / (1 - rate)))
    widest = max((len(r.terms) for r in rows), default=0) + 1
    reach = max(np.bincount(column, minlength=1).max(initial=0), 1)
    size = 4 / (min(widest * reach, len(rows) * widest) + len(rows) + penalty)
    for step in range(steps):
        z = np.bincount(row, ahead[column], len(rows)) + ahead[-1]
        gap = 1 / (1 + np.exp(-z)) - label
        slope = np.append(np.bincount(column, gap[row], n_terms) + penalty * ahead[:-1], gap.sum())
        new = ahead - size * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def train_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) which words tell toxic texts.

    The letter model counts all texts. The classifier learns from about `training_rows` labelled texts at most, chosen by
    a hash of their ids. Every word of these texts that tells toxic from clean beyond chance gets a weight, so their number
    is bounded by the sample. Rows without a label or doc_id are left out; a repeated label counts once, as toxic if any says
    so. Without both kinds of labels, every text gets the share of toxic labels as its score.
    """
    restorer = Restorer(trigram_counts(documents))
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    share = training_rows / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = staged(texts.join(chosen, "doc_id").select("text", "toxic"), "toxicity")
    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    n_clean = n - n_toxic
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 8.0 if n_toxic else -8.0, restorer)
    counts = sample.mapInArrow(tidy(_term_counter(restorer)), "term STRING, in_toxic LONG, in_clean LONG").groupBy("term").agg(
        F.sum("in_toxic").alias("a"), F.sum("in_clean").alias("b")
    )

    def part(seen: F.Column, total: int) -> F.Column:
        expected = (F.col("a") + F.col("b")) * (total / n)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("a"), n_toxic) + part(F.col("b"), n_clean))
    found = (
        counts.where(F.col("a") * n_clean > F.col("b") * n_toxic).withColumn("evidence", evidence)
        .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "term").collect()
    )
    terms = {r.term: i for i, r in enumerate(found)}
    rows = sample.mapInArrow(_term_finder(restorer, terms), "toxic INT, terms ARRAY<INT>").collect()
    weights, bias = _fit(rows, len(terms))
    return ToxicityModel({t: float(weights[i]) for t, i in terms.items()}, bias, restorer)


def _scorer(model: ToxicityModel, names: list[str]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _word_reader(model.restorer, model.weights)
        for batch in batches:
            for part in slices(batch, "text"):
                z = [model.bias + sum(model.weights[w] for w in sorted(words)) for words in read(part.column("text").to_pylist())]
                new = pa.array(1 / (1 + np.exp(-np.array(z))), pa.float64())
                yield pa.RecordBatch.from_arrays([new if n == "toxicity" else part.column(n) for n in names], names)

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that a text is toxic, from its restored words alone.

    Returns all columns of `documents`; an input column `toxicity` is replaced. Null and empty texts get the score of a
    text without any telling word. Repeated rows score alike, and an empty table gives an empty result.
    """
    documents = documents.drop("toxicity").withColumn("text", documents["text"].cast("string"))
    schema = T.StructType([*documents.schema.fields, T.StructField("toxicity", T.DoubleType())])
    return documents.mapInArrow(tidy(_scorer(model, schema.names)), schema)
