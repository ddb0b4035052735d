"""Landed API pages to records.

A landed page is one HTTP response of a paged API: ``feed``, ``page_no``,
``url``, ``status``, ``fetched_at`` and the raw ``body``.  Each feed family
wraps its records in its own envelope and may announce how many records the
whole feed holds:

======================== =================== ==========
feed prefix              records under       announced
======================== =================== ==========
``apidae/``              objetsTouristiques  numFound
``openagenda/``          events              total
``geotrek/``             results             count
``tourism-system/playlist-`` data            (none)
======================== =================== ==========

GPX documents and the thesaurus are not record feeds and are left out.

Bodies are parsed once into ``VARIANT`` values; records keep their JSON type
(``1`` differs from ``"1"``) and are compared on their canonical JSON text,
in which object keys are sorted, so key order never makes two records
differ.  Deduplication is one aggregation keyed by a SHA-256 digest of that
text, so the shuffle key stays 32 bytes however large a record is, and map
side partial aggregation folds repeats before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (feed prefix, field holding the records, field announcing the feed's total).
ENVELOPES: list[tuple[str, str, str | None]] = [
    ("apidae/", "objetsTouristiques", "numFound"),
    ("openagenda/", "events", "total"),
    ("geotrek/", "results", "count"),
    ("tourism-system/playlist-", "data", None),
]

NOT_RECORD_FEEDS = ("gpx", "tourism-system/thesaurus")


def is_record_feed(feed: Column) -> Column:
    return ~feed.isin(*NOT_RECORD_FEEDS) & F.greatest(*[feed.startswith(p) for p, _, _ in ENVELOPES])


def _by_envelope(feed: Column, pick) -> Column:
    out = None
    for prefix, records, total in ENVELOPES:
        value = pick(records, total)
        out = F.when(feed.startswith(prefix), value) if out is None else out.when(feed.startswith(prefix), value)
    return out


def parse_pages(pages: DataFrame) -> DataFrame:
    """Successful pages of record feeds with their parsed envelope.

    Adds ``records`` (``ARRAY<VARIANT>``, null when the body does not parse
    or lacks the envelope), ``announced`` (BIGINT or null), ``next_url``
    (geotrek's ``next`` link, null otherwise) and ``good`` (status 200 and
    a parseable envelope).
    """
    feed = F.col("feed")
    # The body is parsed once, in its own projection, and read three times.
    pages = pages.where(is_record_feed(feed)).select(
        "feed", "page_no", "url", "status", "fetched_at",
        F.when(F.col("status") == 200, F.try_parse_json(F.col("body"))).alias("_doc"))
    doc = F.col("_doc")
    records = _by_envelope(feed, lambda r, _t: F.try_variant_get(doc, f"$.{r}", "array<variant>"))
    announced = _by_envelope(
        feed, lambda _r, t: F.try_variant_get(doc, f"$.{t}", "bigint") if t else F.lit(None).cast("bigint"))
    next_url = F.when(feed.startswith("geotrek/"), F.try_variant_get(doc, "$.next", "string"))
    parsed = pages.select(
        "feed", "page_no", "url", "status", "fetched_at",
        F.when(F.col("status") == 200, records).alias("records"),
        F.when(F.col("status") == 200, announced).alias("announced"),
        F.when(F.col("status") == 200, next_url).alias("next_url"),
    )
    return parsed.withColumn("good", (F.col("status") == 200) & F.col("records").isNotNull())


def earliest_good_fetch(parsed: DataFrame) -> DataFrame:
    """Good fetches of each page, keeping only the earliest fetch of a page fetched twice.

    The per-page minimum is computed on keys only; joining it back lets
    adaptive execution broadcast it when it is small and fall back to a
    sort-merge join when it is not, so page bodies are not shuffled for it
    in the common case.
    """
    good = parsed.where("good")
    first = good.groupBy("feed", "page_no").agg(F.min("fetched_at").alias("fetched_at"))
    return good.join(first, ["feed", "page_no", "fetched_at"], "left_semi")


def explode_records(good_pages: DataFrame) -> DataFrame:
    """One row per record occurrence: feed, page_no, pos (0-based), fetched_at, record, record_json, digest."""
    rows = good_pages.select("feed", "page_no", "fetched_at", F.posexplode("records").alias("pos", "record"))
    canon = F.to_json(F.col("record"))
    return rows.select(
        "feed", "page_no", F.col("pos").cast("int").alias("pos"), "fetched_at", "record",
        canon.alias("record_json"), F.sha2(canon, 256).alias("digest"),
    )


def first_occurrences(occurrences: DataFrame) -> DataFrame:
    """One row per feed and distinct record: the smallest (page_no, pos, fetched_at) occurrence and the copy count."""
    order = F.struct("page_no", "pos", "fetched_at")
    agg = occurrences.groupBy("feed", "digest").agg(
        F.min(order).alias("first"),
        F.min_by("record_json", order).alias("record_json"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        "feed", F.col("first.page_no").alias("page_no"), F.col("first.pos").alias("pos"),
        F.col("first.fetched_at").alias("fetched_at"), "record_json", F.parse_json("record_json").alias("record"),
        "digest", "copies",
    )


def feed_records(pages: DataFrame) -> DataFrame:
    """Ordered, de-duplicated records of every record feed (the ingest rule).

    A page fetched twice counts once (its earliest good fetch); among equal
    records of a feed the first by (page_no, pos, fetched_at) is kept.
    """
    return first_occurrences(explode_records(earliest_good_fetch(parse_pages(pages))))


def unparseable_pages(parsed: DataFrame) -> DataFrame:
    """Fetches that answered 200 but whose body is not the feed's envelope."""
    return parsed.where((F.col("status") == 200) & F.col("records").isNull()).select(
        "feed", "page_no", "url", "fetched_at", F.lit("unparseable_body").alias("reason"))


def feed_audit(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Per record feed: pages, failed pages, distinct records, announced total and completeness.

    A page failed when none of its fetches was good.  A feed is complete
    when no page failed and it holds at least the announced number of
    records; a geotrek feed must also have reached a page without ``next``.
    """
    per_page = parsed.groupBy("feed", "page_no").agg(
        F.bool_or("good").alias("ok"),
        F.max(F.when(F.col("good"), F.col("announced"))).alias("announced"),
        F.bool_or(F.col("good") & F.col("next_url").isNull()).alias("last_seen"),
    )
    pages = per_page.groupBy("feed").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed_pages"),
        F.max("announced").alias("announced"),
        F.bool_or("last_seen").alias("last_seen"),
    )
    counts = records.groupBy("feed").agg(F.count(F.lit(1)).alias("records"))
    a = pages.join(counts, "feed", "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    complete = (F.col("failed_pages") == 0) & (
        F.col("announced").isNull() | (F.col("records") >= F.col("announced"))
    ) & (~F.col("feed").startswith("geotrek/") | F.coalesce(F.col("last_seen"), F.lit(False)))
    return a.select("feed", F.col("pages").cast("bigint"), F.col("failed_pages").cast("bigint"), "records",
                    F.col("announced").cast("bigint"), complete.alias("complete"))
