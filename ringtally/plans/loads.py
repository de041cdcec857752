"""Load strategies for the stored summary: a full rebuild, two kinds of refresh, and an upsert.

Each commits its deletes and inserts atomically as one new version of the target, so an interrupted
load loses no data and can be retried. Only the affected date partitions are read and rewritten.
"""

import logging
from contextlib import AbstractContextManager
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ringtally.functions.clock import DAY, get_lookback_start
from ringtally.functions.numeric import is_true
from ringtally.operators.clients import scale_by_account_count
from ringtally.operators.joins import drop_matching_summary_rows
from ringtally.operators.summary import OVERSIZED_COLUMN, SUMMARY_INPUTS, hourly_summary
from ringtally.operators.time_filters import filter_since
from ringtally.plans.audit import LoadReport
from ringtally.schemas import (
    ADDITIVE_SUMMARY,
    BIGINT,
    COARSE_SUMMARY,
    FINE_SUMMARY,
    STORED_SUMMARY,
    struct,
)
from ringtally.session import cached
from ringtally.sources.versioned import (
    Revision,
    VersionedTable,
    WriteResult,
    latest_version,
)

log = logging.getLogger(__name__)

HOURS_BACK = 2
_LAST_LOAD_KEY = "last_load"


def summary_table(
    spark: SparkSession, path: str, schema: StructType = STORED_SUMMARY
) -> VersionedTable:
    """Return the hourly summary table at ``path``, partitioned by date."""
    return VersionedTable(spark, path, schema, partition_by="call_date")


def open_summary(spark: SparkSession, path: str) -> VersionedTable:
    """Open the summary at ``path`` with its existing schema, or ``STORED_SUMMARY`` if it is new."""
    columns = latest_version(spark, path).columns or STORED_SUMMARY.names
    if "total_calls" not in columns:
        raise ValueError(f"{path} is not a summary table")
    # Any summary column outside the additive schema is a count.
    known_types = {field.name: field.dataType for field in ADDITIVE_SUMMARY}
    return summary_table(
        spark, path, struct(**{name: known_types.get(name, BIGINT) for name in columns})
    )


def full_load(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    schema: StructType = FINE_SUMMARY,
    run_name: str = "full",
) -> LoadReport:
    """Overwrite the target with the summary of all tickets, even if the result is empty.

    Target columns missing from ``schema`` are left null.
    """
    with target.revise() as revision:
        revision.clear()
        write_result = _add_summary(revision, tickets, clients, schema)
        return _record_load_report(
            revision, run_name, _count_rows_read(tickets, clients), write_result
        )


def incremental_load(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    now: datetime | None = None,
    hours_back: int = HOURS_BACK,
    run_name: str = "incremental",
) -> LoadReport:
    """Aggregate the calls since ``hours_back`` hours before ``now`` and merge them in by key.

    This is the classic delete-and-insert refresh, kept for parity with tables maintained that way.
    It populates only the coarse ranges, leaves the oldest hour partial, never matches keys that
    contain a null, and retains stale groups that no longer have calls. :func:`window_refresh` has
    none of these limitations.
    """
    if "handle_time_sum" in target.schema.names:
        raise ValueError(
            f"{target.path} is in another layout, whose sums this load cannot fill"
        )
    with _window(
        tickets, get_lookback_start(now, hours=hours_back)
    ) as recent_tickets, target.revise() as revision:
        if not (rows_read := _count_rows_read(recent_tickets, clients)):
            return _skipped_report(revision, run_name)
        write_result = _add_summary(revision, recent_tickets, clients, COARSE_SUMMARY)
        _delete_replaced(revision, write_result, null_safe=False)
        return _record_load_report(revision, run_name, rows_read, write_result)


def window_refresh(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    now: datetime | None = None,
    hours_back: int = HOURS_BACK,
    run_name: str = "window",
) -> LoadReport:
    """Overwrite all rows since ``hours_back`` hours before ``now``, rounded down to the hour.

    Rows are replaced by time range rather than by key, so the refresh is idempotent and leaves no
    partial hours, duplicates or stale groups. It populates every column of the target.
    """
    cutoff = get_lookback_start(now, hours=hours_back).replace(
        minute=0, second=0, microsecond=0
    )
    with _window(tickets, cutoff) as recent_tickets, target.revise() as revision:
        if not (rows_read := _count_rows_read(recent_tickets, clients)):
            return _skipped_report(revision, run_name)
        in_window = is_true(col("call_hour") >= cutoff.hour)
        revision.retain([cutoff.date()], lambda stored: stored.filter(~in_window))
        revision.drop(revision.partitions_from(cutoff.date() + DAY))
        write_result = _add_summary(revision, recent_tickets, clients, target.schema)
        return _record_load_report(revision, run_name, rows_read, write_result)


def upsert_summary(
    batch: DataFrame, target: VersionedTable, null_safe: bool = True
) -> None:
    """Upsert ``batch`` into the target, replacing stored rows that have the same summary key.

    Columns are matched by name. With ``null_safe``, the upsert is idempotent.
    """
    with target.revise() as revision:
        _delete_replaced(revision, revision.add(batch), null_safe)


def last_published_load(target: VersionedTable) -> LoadReport | None:
    """Return the report of the latest load that changed the target, if any."""
    record = target.current().progress.get(_LAST_LOAD_KEY)
    return LoadReport(**record) if record else None


def _window(tickets: DataFrame, cutoff: datetime) -> AbstractContextManager[DataFrame]:
    """Cache the tickets since ``cutoff`` so the empty check, count and summary share one scan."""
    return cached(filter_since(tickets, "start_time", cutoff).select(*SUMMARY_INPUTS))


def _count_rows_read(tickets: DataFrame, clients: DataFrame | None) -> int:
    """Count each ticket once per client account, reading a single ticket column.

    Counting during the main scan would double-count on a stage retry.
    """
    per_client = scale_by_account_count(
        tickets.groupBy("client_id").count(), clients, ["count"]
    )
    return per_client.agg(F.sum("count")).first()[0] or 0


def _add_summary(
    revision: Revision,
    tickets: DataFrame,
    clients: DataFrame | None,
    schema: StructType,
) -> WriteResult:
    return revision.add(
        hourly_summary(tickets, clients, schema, [OVERSIZED_COLUMN]),
        totals=[OVERSIZED_COLUMN],
    )


def _delete_replaced(
    revision: Revision, write_result: WriteResult, null_safe: bool
) -> None:
    revision.retain(
        write_result.partitions,
        lambda stored: drop_matching_summary_rows(
            stored, revision.read_back(write_result), null_safe
        ),
    )


def _skipped_report(revision: Revision, run_name: str) -> LoadReport:
    log.info("%s: no tickets in the window, target left as it is", run_name)
    return LoadReport(run_name, rows_after=revision.row_count, skipped=True)


def _record_load_report(
    revision: Revision, run_name: str, rows_read: int, write_result: WriteResult
) -> LoadReport:
    """Build the load report and attach it to the revision so it is committed with the data."""
    report = LoadReport(
        run_name,
        rows_read=rows_read,
        summary_rows=write_result.row_count,
        rows_deleted=revision.rows_deleted,
        rows_inserted=revision.rows_inserted,
        rows_after=revision.row_count,
        oversized_values=write_result.totals[OVERSIZED_COLUMN],
    )
    revision.progress[_LAST_LOAD_KEY] = asdict(report)
    log.info("%s", report)
    if report.oversized_values:
        log.warning(
            "%s: %d durations exceed decimal(10,2)", run_name, report.oversized_values
        )
    return report
