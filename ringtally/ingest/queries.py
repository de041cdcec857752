"""Entry points that run the ingestion jobs against a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringtally.functions.clock import DAY, WEEK
from ringtally.ingest import retention
from ringtally.ingest.changes import (
    get_active_tickets,
    merge_changes,
    ticket_state_table,
)
from ringtally.ingest.dwell import compute_status_dwell_times
from ringtally.ingest.exports import ExportTables, load_export_lines
from ringtally.operators.time_filters import before, filter_between_dates, filter_since
from ringtally.periods import AS_OF
from ringtally.session import new_work_path
from ringtally.sources.tables import (
    read_export_lines,
    read_ticket_changes,
    read_tickets,
)


def ticket_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports and return each line as a typed ticket or with its rejection reason."""
    tables = ExportTables.at(spark, new_work_path(spark, "exports"))
    load_export_lines(read_export_lines(spark, data_dir), tables)
    return tables.loaded_lines().drop("part")


def ticket_change_merge(
    spark: SparkSession,
    data_dir: str,
    outage_start: date = date(2024, 3, 11),
    outage_end: date = date(2024, 3, 15),
) -> DataFrame:
    """Merge the change feed, applying the outage window last, and return the active tickets."""
    changes_df = read_ticket_changes(spark, data_dir)
    target = ticket_state_table(spark, new_work_path(spark, "tickets"))
    for batch_df in (
        before(changes_df, "changed_at", outage_start),
        filter_since(changes_df, "changed_at", outage_end),
        filter_between_dates(changes_df, "changed_at", outage_start, outage_end - DAY),
    ):
        merge_changes(batch_df, target)
    return get_active_tickets(target.read()).drop("call_date")


def ticket_status_dwell(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return dwell time statistics for each ticket status transition."""
    return compute_status_dwell_times(read_ticket_changes(spark, data_dir), now)


def ticket_retention_erasure(
    spark: SparkSession,
    data_dir: str,
    earlier_run: datetime = AS_OF - WEEK,
    now: datetime = AS_OF,
    retention_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Return a copy of the tickets after two retention runs have erased expired tickets' PII."""
    table = retention.retained_table(spark, new_work_path(spark, "tickets"))
    table.replace(retention.to_retained_schema(read_tickets(spark, data_dir)))
    for run_time in (earlier_run, now):
        retention.erase_expired(table, run_time, retention_days)
    return table.read().drop("ticket_date")
