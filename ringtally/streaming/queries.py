"""Entry points that run the streaming jobs against a data directory.

Each function replays a full table through its job in several micro-batches and returns the job's
result table.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringtally.periods import AS_OF
from ringtally.schemas import COARSE_SUMMARY
from ringtally.session import new_work_path
from ringtally.sources import tables
from ringtally.streaming.jobs import build_job
from ringtally.streaming.replay import replay


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly summary of tickets that arrived within two hours after their start."""
    clients = tables.read_clients(spark, data_dir)
    return _replay_tickets(spark, data_dir, "hourly-summary", clients).select(
        *COARSE_SUMMARY.names
    )


def stream_ticket_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated landed tickets."""
    return _replay_tickets(spark, data_dir, "ticket-landing").drop("arrival_date")


def stream_abandonment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's 30-minute windows (5-minute slide) with too many abandoned calls."""
    return _replay_tickets(spark, data_dir, "abandonment-alerts").drop("window_date")


def stream_callback_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return callers who abandoned a call and were not reached within an hour."""
    return _replay_tickets(spark, data_dir, "callback-worklist").drop("slot_date")


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent work sessions, including those still open."""
    return _replay_tickets(spark, data_dir, "agent-sessions").drop("end_date")


def stream_restate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly summary of the current tickets in the change feed."""
    changes = tables.read_ticket_changes(spark, data_dir)
    return _replay_job(
        changes, "restated-summary", tables.read_clients(spark, data_dir)
    )


def stream_live_wallboard(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return queued, dialing and in-progress call counts per client after the full change feed."""
    return _replay_job(
        tables.read_ticket_changes(spark, data_dir), "wallboard", now=now
    )


def stream_daily_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for the full call log, with late rows updating earlier days."""
    return _replay_job(tables.read_call_log(spark, data_dir), "daily-figures")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion manifest of the export files."""
    return _replay_job(tables.read_export_lines(spark, data_dir), "export-ingest").drop(
        "part"
    )


def _replay_tickets(
    spark: SparkSession, data_dir: str, job_name: str, clients: DataFrame | None = None
) -> DataFrame:
    return _replay_job(
        tables.read_tickets(spark, data_dir), job_name, clients, order_by="create_date"
    )


def _replay_job(
    df: DataFrame,
    job_name: str,
    clients: DataFrame | None = None,
    order_by: str | None = None,
    **options,
) -> DataFrame:
    job = build_job(
        df.sparkSession, job_name, new_work_path(df.sparkSession, job_name), clients
    )
    replay(df.select(*job.input_schema.names), partial(job.start, **options), order_by)
    return job.result.read()
