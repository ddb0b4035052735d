"""Landing API pages as they arrive, with Structured Streaming.

What was landed is the memory of the stream.  Each micro-batch drops pages
and records whose keys are in the landed tables already, however long ago
they came, and writes the rest into a folder of its own.  A batch that is
repeated after a failure overwrites that folder, and a stream that starts
over with a new checkpoint still finds every key, so nothing lands twice.

The batch ingest keeps, for a page fetched twice, its earliest fetch.  A
stream cannot wait for every fetch of a page, so here the first fetch to
arrive wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poiweave.session import run_dir, table_path
from poiweave.sources import feed_pages as FP
from poiweave.sources.tables import SCHEMAS

PAGE_KEYS = "feed STRING, page_no INT, batch STRING"
RECORDS = "feed STRING, page_no INT, pos INT, fetched_at TIMESTAMP_NTZ, record_json STRING, digest STRING, batch STRING"


def land_batch(pages: DataFrame, out: str, batch: str) -> None:
    """Land the new records of the new pages among ``pages`` below ``out``, in folders named for the batch.

    ``out/records`` and ``out/pages`` hold what is landed, records and keys of their pages.  Landing a batch again
    replaces what it left before.
    """
    spark = pages.sparkSession

    def landed(name: str, schema: str) -> DataFrame:
        spark.createDataFrame([], schema).write.partitionBy("batch").mode("ignore").parquet(f"{out}/{name}")
        return spark.read.schema(schema).parquet(f"{out}/{name}").where(F.col("batch") != batch)

    good = FP.earliest_good_fetch(FP.parse_pages(pages)).join(landed("pages", PAGE_KEYS), ["feed", "page_no"], "left_anti")
    records = FP.first_occurrences(FP.explode_records(good)).select("feed", "page_no", "pos", "fetched_at", "record_json", "digest")
    new = records.join(landed("records", RECORDS), ["feed", "digest"], "left_anti")
    # Page keys come last: a page counts as landed only once its records are.
    new.write.mode("overwrite").parquet(f"{out}/records/batch={batch}")
    good.select("feed", "page_no").distinct().write.mode("overwrite").parquet(f"{out}/pages/batch={batch}")


def start_landing(spark: SparkSession, pages_dir: str, out: str, checkpoint: str, files: str = "*.parquet",
                  available_now: bool = False) -> StreamingQuery:
    """Start landing page files arriving in ``pages_dir`` (names matching ``files``) below ``out``.

    ``checkpoint`` holds the stream's offsets.  One stream at a time may land into ``out``.
    """
    pages = (spark.readStream.schema(SCHEMAS["feed_pages"]).option("pathGlobFilter", files)
             .option("maxFilesPerTrigger", 64).parquet(pages_dir))

    def land(batch: DataFrame, number: int) -> None:
        # The query's id stays the same over restarts from its checkpoint, and differs between checkpoints.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        land_batch(batch, out, f"{query}-{number}")

    writer = pages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_records(spark: SparkSession, out: str) -> DataFrame:
    """All records landed below ``out``."""
    return spark.read.schema(RECORDS).parquet(f"{out}/records").drop("batch")


def land_pages_now(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the page table of ``root``, one file or a folder of files, with the stream and return the landed records."""
    base = out_dir or run_dir(spark, "stream")
    # Streams take a single file only by a pattern.
    q = start_landing(spark, table_path(root, "{feed_pages}"), f"{base}/landed", f"{base}/checkpoint", files="*", available_now=True)
    q.awaitTermination()
    return landed_records(spark, f"{base}/landed").select("feed", "page_no", "pos", "record_json")
