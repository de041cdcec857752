"""Idempotent streaming ingestion for sources with at-least-once delivery."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringtally.ingest.exports import ExportTables, load_export_lines
from ringtally.ingest.landing import land_new_tickets
from ringtally.plans.cycle import REFRESH_INTERVAL
from ringtally.sources.versioned import VersionedTable
from ringtally.streaming.runtime import for_each_batch


def start_ticket_landing(
    tickets: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Append new tickets to ``target``, skipping duplicates no matter how late they arrive.

    Without ids or a watermark, ``dropDuplicates`` would keep every ticket in state indefinitely,
    so each batch is deduplicated against the target table instead.
    """
    return for_each_batch(
        tickets, partial(land_new_tickets, target=target), checkpoint, interval
    )


def start_export_ingest(
    lines: DataFrame,
    tables: ExportTables,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Ingest export lines as they arrive, in any order, and maintain the file manifest."""
    return for_each_batch(
        lines, partial(load_export_lines, tables=tables), checkpoint, interval
    )
