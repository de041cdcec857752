"""Entry points that run the summary jobs on a data directory.

Each job writes to its own target in the shared work directory, so the inputs are never modified,
and returns the rows read back from that target.
"""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ringtally.functions.clock import MINUTE, timestamp_lit
from ringtally.functions.numeric import is_true
from ringtally.ingest.changes import merge_changes, ticket_state_table
from ringtally.ingest.exports import ExportTables, load_export_lines
from ringtally.ingest.landing import land_new_tickets, landed_table
from ringtally.operators.clients import call_level_view
from ringtally.operators.summary import case_insensitive_summary, hourly_summary
from ringtally.operators.time_filters import filter_on_dates
from ringtally.periods import AS_OF
from ringtally.plans import loads, migration, restate
from ringtally.plans.audit import RunLog
from ringtally.plans.cycle import run_due_loads
from ringtally.plans.multi_source import combined_table, load_from_sources
from ringtally.plans.publication import Publication, control_totals
from ringtally.schemas import ADDITIVE_SUMMARY, FINE_SUMMARY, STORED_SUMMARY
from ringtally.session import truncate_lineage, new_work_path
from ringtally.sources.references import read_ticket_table
from ringtally.sources.tables import (
    read_clients,
    read_export_lines,
    read_stored_summary,
    read_ticket_changes,
    read_tickets,
)
from ringtally.sources.versioned import VersionedTable

# Far enough in the future that a refresh finds no calls.
IDLE_TIME = datetime(2030, 1, 1)


def create_empty_target(
    spark: SparkSession, schema: StructType = STORED_SUMMARY
) -> VersionedTable:
    """Create an empty summary table in the shared work directory."""
    return loads.summary_table(spark, new_work_path(spark, "summary"), schema)


def copy_of_stored_summary(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a summary table seeded with the stored summary in ``data_dir``."""
    target = create_empty_target(spark)
    target.replace(read_stored_summary(spark, data_dir))
    return target


def base_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket with its client name and its answered and unanswered flags."""
    return call_level_view(*_read_sources(spark, data_dir))


def summary_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly summary from all tickets."""
    target = create_empty_target(spark, FINE_SUMMARY)
    loads.full_load(*_read_sources(spark, data_dir), target)
    return target.read()


def summary_additive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary with additive measures for exact roll-ups, counting tickets once."""
    target = create_empty_target(spark, ADDITIVE_SUMMARY)
    loads.full_load(read_tickets(spark, data_dir), None, target, ADDITIVE_SUMMARY)
    return target.read()


def summary_case_blind_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary, emulating a collation that ignores case and trailing spaces."""
    return case_insensitive_summary(*_read_sources(spark, data_dir))


def summary_incremental_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours_back: int = loads.HOURS_BACK,
) -> DataFrame:
    """Return the stored summary after one delete-and-insert refresh."""
    target = copy_of_stored_summary(spark, data_dir)
    loads.incremental_load(*_read_sources(spark, data_dir), target, now, hours_back)
    return target.read()


def summary_window_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours_back: int = loads.HOURS_BACK,
) -> DataFrame:
    """Return the stored summary after overwriting its most recent hours in full."""
    target = copy_of_stored_summary(spark, data_dir)
    loads.window_refresh(*_read_sources(spark, data_dir), target, now, hours_back)
    return target.read()


def summary_null_safe_upsert(
    spark: SparkSession, data_dir: str, day: date = AS_OF.date()
) -> DataFrame:
    """Return the stored summary after upserting one day's summary rows."""
    tickets, clients = _read_sources(spark, data_dir)
    batch = hourly_summary(filter_on_dates(tickets, "start_time", [day]), clients)
    target = copy_of_stored_summary(spark, data_dir)
    loads.upsert_summary(batch, target)
    return target.read()


def summary_date_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 4),
    end_date: date = date(2024, 3, 6),
) -> DataFrame:
    """Return the stored summary after backfilling a date range from the tickets."""
    target = copy_of_stored_summary(spark, data_dir)
    restate.backfill_dates(
        *_read_sources(spark, data_dir), target, start_date, end_date
    )
    return target.read()


def summary_late_ticket_repair(
    spark: SparkSession, data_dir: str, last_load: datetime = datetime(2024, 3, 18)
) -> DataFrame:
    """Load the summary as of ``last_load``, apply late tickets and flag the restated hours."""
    tickets, clients = _read_sources(spark, data_dir)
    is_late = is_true(tickets["create_date"] >= timestamp_lit(last_load))
    target = create_empty_target(spark, FINE_SUMMARY)
    target.replace(hourly_summary(tickets.filter(~is_late), clients))
    restated_hours = restate.repair_late_tickets(tickets, clients, target, last_load)
    return target.read().withColumn("restated", restated_hours.contain_row())


def summary_refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = AS_OF - 25 * MINUTE,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run a full load at ``first_run``, then a refresh every five minutes up to ``now``."""
    target = create_empty_target(spark)
    run_log = RunLog(spark, new_work_path(spark, "runs"))
    run_due_loads(*_read_sources(spark, data_dir), target, run_log, first_run, now)
    return target.read()


def load_run_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    idle_time: datetime = IDLE_TIME,
) -> DataFrame:
    """Return the audit records of a full load, a refresh, and a refresh with an empty window."""
    tickets, clients = _read_sources(spark, data_dir)
    run_log = RunLog(spark, new_work_path(spark, "runs"))
    run_log.record(
        loads.full_load(tickets, clients, copy_of_stored_summary(spark, data_dir))
    )
    for run_name, run_time in (("incremental", now), ("idle", idle_time)):
        target = copy_of_stored_summary(spark, data_dir)
        run_log.record(
            loads.incremental_load(
                tickets, clients, target, run_time, run_name=run_name
            )
        )
    return run_log.read().drop("oversized_values")


def summary_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored summary to the coarse schema; return migrated and quarantined rows."""
    target = create_empty_target(spark, migration.MIGRATED_SUMMARY)
    quarantine = migration.summary_quarantine_table(
        spark, new_work_path(spark, "quarantine")
    )
    migration.migrate_layout(read_stored_summary(spark, data_dir), target, quarantine)
    migrated = target.read().selectExpr(
        "*", f"'{migration.TRUSTED_VERDICT}' AS verdict"
    )
    return migrated.unionByName(quarantine.read())


def summary_multi_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tickets from three platforms and build one summary from the resulting tables."""
    landed = landed_table(spark, new_work_path(spark, "landed"))
    feed = ticket_state_table(spark, new_work_path(spark, "feed"))
    exports = ExportTables.at(spark, new_work_path(spark, "exports"))
    land_new_tickets(read_tickets(spark, data_dir), landed)
    merge_changes(read_ticket_changes(spark, data_dir), feed)
    load_export_lines(read_export_lines(spark, data_dir), exports)

    source_tables = {"landed": landed, "feed": feed, "export": exports.tickets}
    sources = {
        name: read_ticket_table(spark, table.path)
        for name, table in source_tables.items()
    }
    target = combined_table(spark, new_work_path(spark, "summary"), sources)
    load_from_sources(sources, read_clients(spark, data_dir), target)
    return target.read()


def summary_publication(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the published control totals as stored, after a full load, and after a refresh."""
    target = copy_of_stored_summary(spark, data_dir)
    table_name = f"call_summary_{uuid.uuid4().hex}"
    publication = Publication(target, new_work_path(spark, "published"), table_name)

    def publish_and_get_totals(label: str) -> DataFrame:
        publication.publish()
        totals = control_totals(publication.folder.read())
        return truncate_lineage(totals.select(lit(label).alias("publication"), "*"))

    stored_totals = publish_and_get_totals("stored")
    loads.full_load(*_read_sources(spark, data_dir), target)
    full_load_totals = publish_and_get_totals("full")
    loads.incremental_load(*_read_sources(spark, data_dir), target, now)
    return stored_totals.union(full_load_totals).union(
        publish_and_get_totals("incremental")
    )


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_tickets(spark, data_dir), read_clients(spark, data_dir)
