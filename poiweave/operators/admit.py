"""Admission of mapped rows into the feature table, with the first failing reason of refused rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons in the order they are checked.
REASONS = [
    "exclusion_filter", "filtered_out", "missing_id", "missing_updated_at", "missing_geometry",
    "null_island_geometry", "mapping_error", "missing_tags_natives",
]
PARTIAL_SKIPPED = {"missing_id", "missing_updated_at", "missing_geometry", "null_island_geometry",
                   "missing_tags_natives"}


def first_failure(checks: list[tuple[str, Column]], allow_partial: bool = False) -> Column:
    """The reason of the first check whose condition is true, or null.

    ``checks`` are (reason, failing condition) in order.  A null condition
    counts as passing.  ``allow_partial`` skips the envelope checks so that
    incomplete rows can be completed later (geocoding, for instance).
    """
    used = [(r, c) for r, c in checks if not (allow_partial and r in PARTIAL_SKIPPED)]
    if not used:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in used])


def admit(df: DataFrame, checks: list[tuple[str, Column]], allow_partial: bool = False):
    """(admitted, refused): adds ``reason`` and splits the rows on it."""
    r = df.withColumn("reason", first_failure(checks, allow_partial))
    return r.where(F.col("reason").isNull()), r.where(F.col("reason").isNotNull())


def quality_counts(stage_rows: DataFrame, stage: str) -> DataFrame:
    """Rows per stage and reason, ``admitted`` standing for rows without a reason."""
    return stage_rows.groupBy(F.coalesce(F.col("reason"), F.lit("admitted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(stage).alias("stage"), "reason", "rows")
