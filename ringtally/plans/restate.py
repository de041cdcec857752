"""Recompute parts of the stored summary: a date range, or the hours affected by given tickets."""

import logging
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.clock import dates_between
from ringtally.operators.calls import with_date_hour
from ringtally.operators.hours import Hours
from ringtally.operators.summary import hourly_summary
from ringtally.operators.time_filters import filter_on_dates, filter_since
from ringtally.sources.versioned import Revision, VersionedTable

log = logging.getLogger(__name__)

_ARRIVAL_WATERMARK_KEY = "arrivals_processed_up_to"


def restate_hours(
    revision: Revision, tickets: DataFrame, clients: DataFrame | None, hours: Hours
) -> None:
    """Replace all summary rows in ``hours`` with rows recomputed from ``tickets``."""
    if not hours.members:
        return
    recomputed = hourly_summary(hours.select(tickets), clients, revision.schema)
    unchanged = revision.drop(hours.dates).filter(~hours.contain_row())
    revision.add(unchanged.unionByName(recomputed))


def repair_late_tickets(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    last_load: datetime | None = None,
    now: datetime | None = None,
) -> Hours:
    """Restate the hours affected by tickets that arrived since the last run, however late.

    The target stores an arrival-time watermark, so ``last_load`` is required only for the first
    repair after a full load. Returns the restated hours.
    """
    now = now or datetime.now()
    with target.revise() as revision:
        stored_watermark = revision.progress.get(_ARRIVAL_WATERMARK_KEY)
        if last_load is None and stored_watermark is None:
            raise ValueError(
                "the target records no earlier repair; give the time of its last load"
            )
        watermark = last_load or datetime.fromisoformat(stored_watermark)
        hourly_arrivals = (
            with_date_hour(filter_since(tickets, "create_date", watermark))
            .groupBy("call_date", "call_hour")
            .agg(F.max("create_date").alias("arrived"))
            .collect()
        )
        hours = Hours(
            frozenset((row.call_date, row.call_hour) for row in hourly_arrivals)
        )
        restate_hours(revision, tickets, clients, hours)
        # Cap the watermark at now so a future-dated arrival cannot make the next run skip tickets.
        latest_arrival = max(
            (row.arrived for row in hourly_arrivals), default=watermark
        )
        revision.progress[_ARRIVAL_WATERMARK_KEY] = min(latest_arrival, now).isoformat()
    log.info("restated %d hours on %d dates", len(hours.members), len(hours.dates))
    return hours


def backfill_dates(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    start_date: date,
    end_date: date,
    dates_per_step: int = 16,
    job_name: str | None = None,
) -> list[date]:
    """Rebuild ``start_date`` to ``end_date``, inclusive, and return the dates this call processed.

    Each batch is committed together with a checkpoint of the completed dates, so an interrupted
    job resumes where it left off. To rerun a completed range, use a new ``job_name``.
    """
    if end_date < start_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    checkpoint_key = f"backfill {job_name or f'{start_date} to {end_date}'}"
    completed = set(target.current().progress.get(checkpoint_key, ()))
    remaining = [
        day
        for day in dates_between(start_date, end_date)
        if day.isoformat() not in completed
    ]
    log.info(
        "%s: %d dates finished earlier, %d to do",
        checkpoint_key,
        len(completed),
        len(remaining),
    )
    for batch_dates in batched(remaining, dates_per_step):
        batch_tickets = filter_on_dates(tickets, "start_time", batch_dates)
        completed.update(day.isoformat() for day in batch_dates)
        with target.revise() as revision:
            revision.drop(batch_dates)
            revision.add(hourly_summary(batch_tickets, clients, target.schema))
            revision.progress[checkpoint_key] = sorted(completed)
        log.info("rebuilt %s to %s", batch_dates[0], batch_dates[-1])
    return remaining
