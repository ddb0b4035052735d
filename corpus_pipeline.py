"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus in stages.

Every stage takes the session, the documents that the stage before it kept, and the folder of landed tables. `run`
writes each stage's result as Parquet below `spark.checkpoint.dir` and hands the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiweave.llm.bpe_codec import encode_texts
from poiweave.llm.line_dedup import drop_repeated_lines
from poiweave.llm.mixture import mixed_documents
from poiweave.llm.near_duplicates import without_near_duplicates
from poiweave.llm.staging import staged
from poiweave.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from poiweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold, with a model learned from the labels table."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(f"toxicity < {THRESHOLD}").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents; every document stays, if need be with an empty text."""
    return drop_repeated_lines(docs).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document's token ids and the text that they decode to."""
    return encode_texts(docs, decoded=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("mixture", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages and return the last one's written result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
