"""Migrate a summary with mixed fine and coarse abandonment ranges to the coarse schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from ringtally.functions.ranges import COARSE_RANGES, FINE_RANGES, MERGED_RANGES
from ringtally.functions.tickets import MISSING_LABEL
from ringtally.operators.joins import join_null_safe
from ringtally.schemas import (
    BIGINT,
    COARSE_SUMMARY,
    LABEL_COLUMNS,
    SUMMARY_KEY,
    TEXT,
    struct,
)
from ringtally.session import cached
from ringtally.sources.versioned import VersionedTable

TRUSTED_VERDICT = "ok"
MIGRATED_SUMMARY = struct(COARSE_SUMMARY, copies=BIGINT)
QUARANTINED_SUMMARY = struct(MIGRATED_SUMMARY, verdict=TEXT)


class RowCountMismatchError(RuntimeError):
    """Raised when the migrated and quarantined row counts do not sum to the stored row count."""


def summary_quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the quarantine table for summary rows that fail validation."""
    return VersionedTable(spark, path, QUARANTINED_SUMMARY)


def to_coarse_layout(stored: DataFrame) -> DataFrame:
    """Fill null labels with the default and null coarse ranges with their fine ranges' sum."""
    filled_cols = {name: coalesce(name, lit(MISSING_LABEL)) for name in LABEL_COLUMNS}
    for merged in MERGED_RANGES:
        fine_sum_sql = " + ".join(
            fine.column for fine in FINE_RANGES if merged.covers(fine)
        )
        filled_cols[merged.column] = coalesce(merged.column, expr(fine_sum_sql))
    return stored.withColumns(filled_cols).selectExpr(*COARSE_SUMMARY.names)


def classify_rows(stored: DataFrame) -> DataFrame:
    """Deduplicate rows in the coarse schema, adding a ``copies`` count and a ``verdict``.

    The verdict is the first match of: ``bad_totals`` (totals are null, or answered and unanswered
    do not sum to the total), ``bad_ranges`` (ranges are null, or their sum exceeds the unanswered
    calls), ``conflict`` (a different row has the same key), otherwise ``ok``.
    """
    deduplicated = (
        to_coarse_layout(stored)
        .groupBy(*COARSE_SUMMARY.names)
        .agg(count("*").alias("copies"))
    )
    # Aggregate and join instead of using a window, because the rows per key are unbounded.
    duplicate_keys = (
        deduplicated.groupBy(*SUMMARY_KEY)
        .agg(F.sum("copies").alias("of_key"))
        .filter("of_key > 1")
    )
    abandoned_sql = " + ".join(r.column for r in COARSE_RANGES)
    verdict_sql = f"""CASE
        WHEN (total_answered + total_unanswered = total_calls) IS NOT TRUE THEN 'bad_totals'
        WHEN ({abandoned_sql} <= total_unanswered) IS NOT TRUE THEN 'bad_ranges'
        WHEN of_key > copies THEN 'conflict'
        ELSE '{TRUSTED_VERDICT}' END AS verdict"""
    return join_null_safe(deduplicated, duplicate_keys, SUMMARY_KEY, "left").selectExpr(
        *MIGRATED_SUMMARY.names, verdict_sql
    )


def migrate_layout(
    stored: DataFrame, target: VersionedTable, quarantine: VersionedTable
) -> None:
    """Overwrite ``target`` with the valid rows of ``stored`` and ``quarantine`` with the rest.

    Neither is committed unless the written ``copies`` values sum to the stored row count.
    """
    is_valid = col("verdict") == TRUSTED_VERDICT
    with (
        cached(classify_rows(stored)) as classified,
        target.revise() as target_revision,
        quarantine.revise() as quarantine_revision,
    ):
        target_revision.clear()
        quarantine_revision.clear()
        write_results = (
            target_revision.add(
                classified.filter(is_valid).drop("verdict"), totals=["copies"]
            ),
            quarantine_revision.add(classified.filter(~is_valid), totals=["copies"]),
        )
        actual_count = sum(result.totals["copies"] for result in write_results)
        expected_count = stored.count()
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"wrote {actual_count} of {expected_count} stored rows"
            )
