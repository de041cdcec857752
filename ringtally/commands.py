"""CLI job commands. Each takes paths and plain values and stores its tables at the given location.

:mod:`ringtally.cli` exposes every parameter as an option and prints the command's return value.
Load commands read tickets and clients from a data directory, or from the tables that ``tickets``
and ``clients`` identify by catalog name or path. They support either summary layout.
"""

from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ringtally import schemas
from ringtally.callers import reach
from ringtally.functions.clock import SECOND
from ringtally.ingest import retention
from ringtally.ingest.changes import merge_changes, ticket_state_table
from ringtally.ingest.exports import ExportTables, load_export_lines
from ringtally.models.abandonment import AbandonmentModel
from ringtally.models.evaluation import Evaluation
from ringtally.models.handle_time import HandleTimeModel
from ringtally.models.outcome_codes import OutcomeCodeModel
from ringtally.operators.summary import call_measures
from ringtally.operators.time_filters import before, filter_since
from ringtally.plans import loads, migration, restate
from ringtally.plans.audit import LoadReport, RunLog
from ringtally.plans.cycle import REFRESH_INTERVAL, run_due_loads
from ringtally.plans.multi_source import (
    MultiSourceLoadReport,
    combined_table,
    load_from_sources,
)
from ringtally.plans.publication import Publication
from ringtally.reports import kpis
from ringtally.reports.call_log import DAYS_BACK, recent_daily_figures
from ringtally.reports.extract import export_daily_figures, extract_table
from ringtally.sources import tables
from ringtally.sources.exports import read_export_files
from ringtally.sources.references import (
    is_catalog_name,
    open_table,
    read_table,
    read_ticket_table,
)
from ringtally.sources.versioned import KEEP_VERSIONS, VersionedTable
from ringtally.streaming.jobs import JOB_NAMES, build_job
from ringtally.streaming.runtime import read_parquet_stream, running

_LAYOUTS = {"stored": schemas.STORED_SUMMARY, "additive": schemas.ADDITIVE_SUMMARY}
_MODELS = {
    "abandonment": AbandonmentModel,
    "handle-time": HandleTimeModel,
    "outcome-code": OutcomeCodeModel,
}
_REPORTS = {
    "agents": kpis.kpis_by_agent,
    "campaigns": partial(kpis.kpis_by, by=kpis.CAMPAIGN_KEY),
    "days": partial(kpis.kpis_by, by=["client_id", "call_date"]),
    "abandonment": kpis.abandonment_by_range,
    "hours": kpis.calls_by_hour,
    "drilldown": kpis.drilldown,
}
ReportName = Literal[*_REPORTS]
Layout = Literal[*_LAYOUTS]
ModelName = Literal[*_MODELS]
JobName = Literal[*JOB_NAMES]


def full_load(
    spark: SparkSession,
    target: str,
    data_dir: str | None = None,
    tickets: str | None = None,
    clients: str | None = None,
    layout: Layout | None = None,
) -> LoadReport:
    """Rebuild the hourly summary from all tickets. The layout is needed only for a new table."""
    inputs = _load_inputs(spark, target, data_dir, tickets, clients, layout)
    target_schema = inputs[-1].schema
    load_schema = (
        schemas.FINE_SUMMARY
        if target_schema == schemas.STORED_SUMMARY
        else target_schema
    )
    return _log_load_report(
        spark, target, loads.full_load(*inputs, load_schema, _make_run_id("full"))
    )


def combine(
    spark: SparkSession, sources: list[str], target: str, clients: str | None = None
) -> MultiSourceLoadReport:
    """Rebuild one summary from several ticket tables, each given as LABEL=TABLE.

    A target without a slash is a catalog name, and its files are stored in the warehouse directory.
    """
    source_tables = dict(source.split("=", 1) for source in sources if "=" in source)
    if len(source_tables) < len(sources):
        raise ValueError("give each source as LABEL=TABLE, with a label of its own")
    source_dfs = {
        label: read_ticket_table(spark, table) for label, table in source_tables.items()
    }
    clients_df = read_table(spark, clients, schemas.CLIENT) if clients else None
    if not is_catalog_name(target):
        return load_from_sources(
            source_dfs, clients_df, combined_table(spark, target, source_dfs)
        )
    base_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/ringtally/{target}"
    summary = combined_table(spark, f"{base_path}/table", source_dfs)
    load_report = load_from_sources(source_dfs, clients_df, summary)
    Publication(summary, f"{base_path}/current", target).publish()
    return load_report


def refresh(
    spark: SparkSession,
    target: str,
    data_dir: str | None = None,
    tickets: str | None = None,
    clients: str | None = None,
    now: datetime | None = None,
    hours_back: int = loads.HOURS_BACK,
) -> LoadReport:
    """Overwrite the most recent whole hours of the summary."""
    inputs = _load_inputs(spark, target, data_dir, tickets, clients)
    load_report = loads.window_refresh(*inputs, now, hours_back, _make_run_id("window"))
    return _log_load_report(spark, target, load_report)


def incremental_load(
    spark: SparkSession,
    target: str,
    data_dir: str | None = None,
    tickets: str | None = None,
    clients: str | None = None,
    now: datetime | None = None,
    hours_back: int = loads.HOURS_BACK,
) -> LoadReport:
    """Upsert the most recent calls into the summary using delete and insert."""
    inputs = _load_inputs(spark, target, data_dir, tickets, clients)
    load_report = loads.incremental_load(
        *inputs, now, hours_back, _make_run_id("incremental")
    )
    return _log_load_report(spark, target, load_report)


def cycle(
    spark: SparkSession,
    target: str,
    first_run: datetime,
    data_dir: str | None = None,
    tickets: str | None = None,
    clients: str | None = None,
    now: datetime | None = None,
    whole_hours: bool = False,
) -> list[LoadReport]:
    """Run the initial full load and every five-minute refresh that is due.

    Refreshes upsert using delete and insert, or overwrite whole hours if --whole-hours is set.
    """
    refresh_fn = loads.window_refresh if whole_hours else loads.incremental_load
    inputs = _load_inputs(spark, target, data_dir, tickets, clients, "stored")
    return run_due_loads(
        *inputs, _get_run_log(spark, target), first_run, now, refresh=refresh_fn
    )


def backfill(
    spark: SparkSession,
    target: str,
    first: date,
    last: date,
    data_dir: str | None = None,
    tickets: str | None = None,
    clients: str | None = None,
    job_name: str | None = None,
) -> list[date]:
    """Backfill a date range in the summary, resuming an interrupted run."""
    inputs = _load_inputs(spark, target, data_dir, tickets, clients)
    return restate.backfill_dates(*inputs, first, last, job_name=job_name)


def repair(
    spark: SparkSession,
    target: str,
    data_dir: str | None = None,
    tickets: str | None = None,
    clients: str | None = None,
    last_load: datetime | None = None,
) -> dict:
    """Recompute the hours affected by tickets that arrived since the last load or repair.

    For a streaming summary, stop the stream first and use only tickets it has already processed.
    """
    inputs = _load_inputs(spark, target, data_dir, tickets, clients)
    return {
        "hours_restated": len(restate.repair_late_tickets(*inputs, last_load).members)
    }


def publish(
    spark: SparkSession, summary: str, target: str, name: str | None = None
) -> dict:
    """Publish the summary's current rows as plain Parquet at a fixed path and catalog name."""
    publication = Publication(loads.open_summary(spark, summary), target, name)
    publication.publish()
    return {"left_to_remove": publication.folder.retired_paths()}


def report(spark: SparkSession, of: ReportName, summary: str) -> DataFrame:
    """Report operational KPIs from a summary in the additive layout, without reading tickets."""
    return _REPORTS[of](
        loads.summary_table(spark, summary, schemas.ADDITIVE_SUMMARY).read()
    )


def adopt_summary(spark: SparkSession, data_dir: str, target: str) -> dict:
    """Initialize a summary table from the stored summary in the data directory."""
    summary = loads.summary_table(spark, target)
    summary.replace(tables.read_stored_summary(spark, data_dir))
    return _row_counts(rows=summary)


def migrate_summary(
    spark: SparkSession, data_dir: str, target: str, quarantine: str
) -> dict:
    """Migrate the stored summary to a single layout, quarantining unreliable rows."""
    migrated_table = loads.summary_table(spark, target, migration.MIGRATED_SUMMARY)
    quarantine_table = migration.summary_quarantine_table(spark, quarantine)
    migration.migrate_layout(
        tables.read_stored_summary(spark, data_dir), migrated_table, quarantine_table
    )
    return _row_counts(migrated=migrated_table, quarantined=quarantine_table)


def show_summary(spark: SparkSession, target: str) -> DataFrame:
    """Show or export the current rows of a summary table."""
    return loads.open_summary(spark, target).read()


def show_runs(spark: SparkSession, target: str) -> DataFrame:
    """Show what each load of a summary table read, deleted and inserted, newest first."""
    return _get_run_log(spark, target).read().orderBy("run_name", ascending=False)


def show_superseded(
    spark: SparkSession, target: str, keep_versions: int = KEEP_VERSIONS
) -> list:
    """List directories that a table's latest versions no longer reference, for a retention job."""
    return open_table(spark, target).superseded_paths(keep_versions)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Report daily call metrics for recent days, newest first."""
    return recent_daily_figures(tables.read_call_log(spark, data_dir), now, days_back)


def partition_inputs(spark: SparkSession, data_dir: str, target: str) -> None:
    """Copy the tickets, call log and clients, partitioning the tickets and call log by date."""
    tickets = tables.read_tickets(spark, data_dir)
    call_log = tables.read_call_log(spark, data_dir)
    tables.write_by_date(tickets, "start_time", f"{target}/call_tickets.parquet")
    tables.write_by_date(call_log, "fecha", f"{target}/call_log.parquet")
    tables.read_clients(spark, data_dir).write.parquet(
        f"{target}/client_accounts.parquet"
    )


def append_tickets(spark: SparkSession, tickets: str, data_dir: str) -> None:
    """Append a table of new tickets to the date-partitioned tickets in a data directory."""
    path = f"{data_dir}/call_tickets.parquet"
    tables.write_by_date(
        read_ticket_table(spark, tickets), "start_time", path, append=True
    )


def erase_expired(
    spark: SparkSession,
    target: str,
    now: datetime | None = None,
    retention_days: int = retention.RETENTION_DAYS,
) -> retention.ErasureReport:
    """Erase phone numbers and notes from tickets that are past the retention period."""
    return retention.erase_expired(open_table(spark, target), now, retention_days)


def load_exports(spark: SparkSession, files: str, target: str) -> dict:
    """Load a directory of exported text files into ticket, quarantine and manifest tables."""
    outputs = ExportTables.at(spark, target)
    load_export_lines(read_export_files(spark, files), outputs)
    return _row_counts(
        tickets=outputs.tickets, quarantined=outputs.quarantine, files=outputs.manifest
    )


def merge_feed(spark: SparkSession, data_dir: str, target: str) -> dict:
    """Merge the data directory's ticket change feed into a table of current ticket states."""
    state_table = ticket_state_table(spark, target)
    merge_changes(tables.read_ticket_changes(spark, data_dir), state_table)
    return _row_counts(ticket_states=state_table)


def export(spark: SparkSession, data_dir: str, target: str) -> dict:
    """Replace the dashboard's CSV files at the target, which has one folder per client."""
    extract = extract_table(spark, target)
    measures = call_measures(tables.read_tickets(spark, data_dir))
    export_daily_figures(measures, tables.read_clients(spark, data_dir), extract)
    return {"left_to_remove": extract.retired_paths()}


def sketch_callers(
    spark: SparkSession, data_dir: str, target: str, first: date = date.min
) -> dict:
    """Create or refresh the daily caller sketches from the given date onward."""
    sketches = reach.sketch_table(spark, target)
    tickets = filter_since(tables.read_tickets(spark, data_dir), "start_time", first)
    reach.store_daily_sketches(tickets, sketches)
    return _row_counts(sketches=sketches)


def count_callers(
    spark: SparkSession, sketches: str, first: date, last: date
) -> DataFrame:
    """Estimate distinct callers per client over a date range from stored sketches."""
    return reach.unique_callers_between(
        reach.sketch_table(spark, sketches).read(), first, last
    )


def stream(
    spark: SparkSession,
    job: JobName,
    inbox: str,
    target: str,
    data_dir: str | None = None,
    interval_seconds: int = REFRESH_INTERVAL // SECOND,
    until_caught_up: bool = False,
    max_files_per_batch: int | None = None,
) -> None:
    """Run a streaming job on the Parquet files that arrive in an input directory.

    The job's tables and checkpoint are stored under the target directory. If a data directory is
    given, summaries count each ticket once per account of its client, matching the batch loads.
    """
    clients = tables.read_clients(spark, data_dir) if data_dir else None
    stream_job = build_job(spark, job, target, clients)
    input_df = read_parquet_stream(
        spark, inbox, stream_job.input_schema, max_files_per_batch
    )
    interval = None if until_caught_up else interval_seconds * SECOND
    with running(
        stream_job.start(input_df, checkpoint=f"{target}/checkpoint", interval=interval)
    ) as query:
        query.awaitTermination()


def train(
    spark: SparkSession,
    model: ModelName,
    data_dir: str,
    target: str,
    holdout_start: date,
) -> Evaluation:
    """Train a model on calls before the holdout date, save it, and evaluate it on the holdout."""
    tickets = tables.read_tickets(spark, data_dir)
    trained_model = _MODELS[model].train(
        before(tickets, "start_time", holdout_start), target
    )
    if trained_model is None:
        raise ValueError(f"there are no calls to learn from before {holdout_start}")
    return trained_model.evaluate(filter_since(tickets, "start_time", holdout_start))


def score(
    spark: SparkSession, model: ModelName, data_dir: str, saved: str, first: date
) -> DataFrame:
    """Score calls from the given date onward with a saved model."""
    recent_tickets = filter_since(
        tables.read_tickets(spark, data_dir), "start_time", first
    )
    return _MODELS[model].load(spark, saved).score(recent_tickets)


COMMANDS = (
    full_load,
    combine,
    refresh,
    incremental_load,
    cycle,
    backfill,
    repair,
    publish,
    report,
    adopt_summary,
    migrate_summary,
    show_summary,
    show_runs,
    show_superseded,
    daily_report,
    partition_inputs,
    append_tickets,
    erase_expired,
    load_exports,
    merge_feed,
    export,
    sketch_callers,
    count_callers,
    stream,
    train,
    score,
)


def _load_inputs(
    spark: SparkSession,
    target: str,
    data_dir: str | None,
    tickets: str | None,
    clients: str | None,
    layout: Layout | None = None,
) -> tuple[DataFrame, DataFrame | None, VersionedTable]:
    """Return the tickets, clients and target table for a load.

    Clients are omitted for the additive layout, where each ticket counts exactly once.
    """
    if not (data_dir or tickets):
        raise ValueError("give a data folder or a ticket table")
    if layout:
        table = loads.summary_table(spark, target, _LAYOUTS[layout])
    else:
        table = loads.open_summary(spark, target)
    tickets_df = (
        read_ticket_table(spark, tickets)
        if tickets
        else tables.read_tickets(spark, data_dir)
    )
    if table.schema == schemas.ADDITIVE_SUMMARY or not (data_dir or clients):
        return tickets_df, None, table
    if clients:
        return tickets_df, read_table(spark, clients, schemas.CLIENT), table
    return tickets_df, tables.read_clients(spark, data_dir), table


def _get_run_log(spark: SparkSession, target: str) -> RunLog:
    return RunLog(spark, f"{target}/runs")


def _make_run_id(load_type: str) -> str:
    return f"{datetime.now():%Y%m%dT%H%M%S.%f}-{load_type}"


def _log_load_report(
    spark: SparkSession, target: str, report: LoadReport
) -> LoadReport:
    _get_run_log(spark, target).record(report)
    return report


def _row_counts(**tables_by_name: VersionedTable) -> dict[str, int]:
    return {name: table.count() for name, table in tables_by_name.items()}
