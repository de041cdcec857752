"""Factories that wire each streaming job to its tables under one base directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringtally import schemas
from ringtally.ingest.changes import ticket_state_table
from ringtally.ingest.exports import ExportTables
from ringtally.ingest.landing import landed_table
from ringtally.plans.loads import summary_table
from ringtally.sources.versioned import VersionedTable
from ringtally.streaming import (
    alerts,
    callbacks,
    landing,
    sessions,
    summaries,
    wallboard,
)
from ringtally.streaming.runtime import StartJob

# Columns needed to determine whether a ticket is a call, arrived on time, and was answered.
_CALL_COLUMNS = ("create_date", "start_time", "status", "agent_id", "answer_time")


@dataclass(frozen=True)
class Job:
    """A streaming job's input schema, start function and result table."""

    input_schema: StructType
    start: StartJob
    result: VersionedTable


def _build_hourly_summary_job(
    spark: SparkSession, path: str, clients: DataFrame | None
) -> Job:
    target = summary_table(spark, f"{path}/summary", schemas.LIVE_SUMMARY)
    start = partial(
        summaries.start_hourly_summary,
        clients=clients,
        target=target,
        late_tickets=landed_table(spark, f"{path}/late_tickets"),
    )
    return Job(schemas.TICKET, start, target)


def _build_restated_summary_job(
    spark: SparkSession, path: str, clients: DataFrame | None
) -> Job:
    target = summary_table(spark, f"{path}/summary", schemas.FINE_SUMMARY)
    start = partial(
        summaries.start_restated_summary,
        clients=clients,
        ticket_states=ticket_state_table(spark, f"{path}/tickets"),
        target=target,
    )
    return Job(schemas.TICKET_CHANGE, start, target)


def _build_daily_figures_job(spark: SparkSession, path: str) -> Job:
    target = VersionedTable(spark, f"{path}/days", summaries.DAILY_FIGURES_SCHEMA)
    return Job(
        schemas.CALL_LOG, partial(summaries.start_daily_figures, target=target), target
    )


def _build_export_ingest_job(spark: SparkSession, path: str) -> Job:
    tables = ExportTables.at(spark, path)
    start = partial(landing.start_export_ingest, tables=tables)
    return Job(schemas.EXPORT_LINE, start, tables.manifest)


def _build_ticket_landing_job(spark: SparkSession, path: str) -> Job:
    target = landed_table(spark, f"{path}/tickets")
    return Job(
        schemas.TICKET, partial(landing.start_ticket_landing, target=target), target
    )


def _build_abandonment_alerts_job(spark: SparkSession, path: str) -> Job:
    target = alerts.alert_table(spark, f"{path}/alerts")
    windows = alerts.alert_table(spark, f"{path}/windows")
    start = partial(alerts.start_abandonment_alerts, windows=windows)
    return _build_call_job(start, target, ["client_id", "direction"])


def _build_callback_worklist_job(spark: SparkSession, path: str) -> Job:
    target = callbacks.worklist_table(spark, f"{path}/worklist")
    answers = callbacks.answer_table(spark, f"{path}/answers")
    start = partial(callbacks.start_callback_worklist, answers=answers)
    return _build_call_job(start, target, ["client_id", "direction", "source_number"])


def _build_agent_sessions_job(spark: SparkSession, path: str) -> Job:
    target = sessions.session_table(spark, f"{path}/sessions")
    return _build_call_job(
        sessions.start_agent_sessions, target, ["end_time", "talk_time"]
    )


def _build_wallboard_job(spark: SparkSession, path: str) -> Job:
    board = VersionedTable(spark, f"{path}/board", wallboard.WALLBOARD_SCHEMA)
    open_tickets = VersionedTable(
        spark, f"{path}/open_tickets", wallboard.OPEN_TICKET_SCHEMA
    )
    start = partial(wallboard.start_wallboard, open_tickets=open_tickets, board=board)
    return Job(wallboard.STATUS_CHANGE_SCHEMA, start, board)


def _build_call_job(
    start: StartJob, target: VersionedTable, extra_columns: list[str]
) -> Job:
    input_schema = schemas.select_fields(schemas.TICKET, *_CALL_COLUMNS, *extra_columns)
    return Job(input_schema, partial(start, target=target), target)


_SUMMARY_JOB_BUILDERS = {
    "hourly-summary": _build_hourly_summary_job,
    "restated-summary": _build_restated_summary_job,
}
_OTHER_JOB_BUILDERS: dict[str, Callable[[SparkSession, str], Job]] = {
    "daily-figures": _build_daily_figures_job,
    "export-ingest": _build_export_ingest_job,
    "ticket-landing": _build_ticket_landing_job,
    "abandonment-alerts": _build_abandonment_alerts_job,
    "callback-worklist": _build_callback_worklist_job,
    "agent-sessions": _build_agent_sessions_job,
    "wallboard": _build_wallboard_job,
}
JOB_NAMES = (*_SUMMARY_JOB_BUILDERS, *_OTHER_JOB_BUILDERS)


def build_job(
    spark: SparkSession, name: str, path: str, clients: DataFrame | None = None
) -> Job:
    """Build the named job with its tables under ``path``. Only summary jobs use ``clients``."""
    if name in _SUMMARY_JOB_BUILDERS:
        return _SUMMARY_JOB_BUILDERS[name](spark, path, clients)
    return _OTHER_JOB_BUILDERS[name](spark, path)
