"""The summary's load schedule: an initial full load, then a refresh every few minutes."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from ringtally.operators.calls import arrived_by
from ringtally.plans.audit import LoadReport, RunLog
from ringtally.plans.loads import (
    HOURS_BACK,
    full_load,
    incremental_load,
    last_published_load,
)
from ringtally.sources.versioned import VersionedTable

REFRESH_INTERVAL = timedelta(minutes=5)


def run_due_loads(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    run_log: RunLog,
    first_run: datetime,
    now: datetime | None = None,
    interval: timedelta = REFRESH_INTERVAL,
    hours_back: int = HOURS_BACK,
    refresh: Callable[..., LoadReport] = incremental_load,
) -> list[LoadReport]:
    """Execute all pending runs scheduled up to ``now``, in chronological order.

    The run at ``first_run`` is a full load; later runs use ``refresh``, which may also be
    ``window_refresh``. Each run reads only the tickets that had arrived by its scheduled time, so
    catching up after an outage produces the same table as running on schedule. This can be called
    from any scheduler, and redundant calls are safe.
    """
    last_report = last_published_load(target)
    if last_report and not run_log.has(last_report.run_name):
        # The last run committed but was not logged. An incremental load must not be rerun.
        run_log.record(last_report)

    reports = []
    for run_time in _pending_run_times(
        run_log, first_run, now or datetime.now(), interval
    ):
        arrived_tickets = arrived_by(tickets, run_time)
        run_name = _run_name(run_time)
        if run_time == first_run:
            report = full_load(arrived_tickets, clients, target, run_name=run_name)
        else:
            report = refresh(
                arrived_tickets, clients, target, run_time, hours_back, run_name
            )
        run_log.record(report)
        reports.append(report)
    return reports


def _pending_run_times(
    run_log: RunLog, first_run: datetime, now: datetime, interval: timedelta
) -> list[datetime]:
    pending = []
    run_time = first_run + (now - first_run) // interval * interval
    while run_time >= first_run and not run_log.has(_run_name(run_time)):
        pending.append(run_time)
        run_time -= interval
    return pending[::-1]


def _run_name(run_time: datetime) -> str:
    return f"{run_time:%Y%m%dT%H%M%S}"
