"""Jobs over a folder of landed tables: each operator on its whole table, with digests of long results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.llm.bpe_codec import encode_texts
from poiweave.llm.chat_format import format_chats, read_chats
from poiweave.llm.hard_negatives import mine_hard_negatives
from poiweave.llm.license_scan import scan_licenses
from poiweave.llm.line_dedup import drop_repeated_lines
from poiweave.llm.mixture import mix_sources
from poiweave.llm.near_duplicates import near_duplicates
from poiweave.llm.quality_outliers import STATISTICS, quality_outliers
from poiweave.llm.staging import staged
from poiweave.llm.token_counts import count_tokens
from poiweave.llm.top_k import top_k
from poiweave.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from poiweave.llm.url_rules import compile_rules, judge_urls
from poiweave.llm.vector_codes import encode_vectors, fit_codebooks
from poiweave.sources.tables import read_table

QUERY_EVERY = 20
BEST = 20
LEVELS = 64
FINE_LEVELS = 256
ANCHOR_EVERY = 50
LABEL_SHARES = 16
MAX_TOKENS = 512


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that are copies or near copies of each other."""
    return near_duplicates(read_table(spark, root, "documents"))


def rounded_vectors(embeddings: DataFrame, levels: int) -> DataFrame:
    """`embeddings` with an integer `vector`, each component rounded down to 1 / levels, without incomplete rows."""
    usable = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return embeddings.where(usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(levels * x.cast("double")).cast("long")).alias("vector")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the best partners of every twentieth embedding among all others, on vectors rounded down to 1/64."""
    usable = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = read_table(spark, root, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(LEVELS * x.cast("double")).cast("long")).alias("vector"),
    )
    found = top_k(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0), BEST)
    return found.select("query_id", "rank", "vec_id", "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, compile_rules(spark)).select("page_id", "host", "path", "rule", "verdict", "fitted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its text statistics."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality_outliers(documents).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document and mark those over the limit."""
    counted = count_tokens(read_table(spark, root, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that recur across documents and digest what remains of each."""
    kept = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document and digest both results."""
    decoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Say how much of each document the mix of sources takes."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Name the licence notice that each document carries."""
    return scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels stays out of training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_toxicity(documents, read_table(spark, root, "labels").where(~_held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code every embedding, on vectors rounded down to 1/256, with the loss per row and per label."""
    vectors = rounded_vectors(read_table(spark, root, "embeddings"), FINE_LEVELS).withColumnRenamed("vec_id", "id")
    codebooks = fit_codebooks(vectors)
    codes = staged(encode_vectors(vectors, codebooks), "vector_codes")
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.reshape(-1).tolist()).encode())
    # A label may hold most rows. Copies of its sum meet an equal share of them each.
    shares = F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn("share", F.explode(shares))
    rows = codes.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(LABEL_SHARES)).cast("int"))
    same = rows["label"].eqNullSafe(sums["label"]) & (rows["share"] == sums["share"])
    return rows.join(sums, same).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest.hexdigest()).alias("codebooks_sha256"), rows["label"],
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for every fiftieth embedding among all rows, on vectors rounded down to 1/256."""
    vectors = rounded_vectors(embeddings, FINE_LEVELS).withColumnRenamed("vec_id", "id")
    return mine_hard_negatives(vectors, vectors.where(F.col("id") % ANCHOR_EVERY == 0))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest the turns and the texts to learn from."""
    chats = read_chats(format_chats(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
