"""Streaming jobs that incrementally update the hourly summary and the daily call metrics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from ringtally.ingest.changes import apply_changes, get_active_tickets
from ringtally.operators.calls import finished_calls
from ringtally.operators.clients import scale_by_account_count
from ringtally.operators.summary import (
    MEASURES,
    call_measures,
    finalize_summary,
    roll_up,
)
from ringtally.operators.time_filters import collect_distinct_dates
from ringtally.plans.cycle import REFRESH_INTERVAL
from ringtally.plans.restate import restate_hours
from ringtally.reports.call_log import daily_figures
from ringtally.schemas import BIGINT, DATE, SUMMARY_KEY, struct
from ringtally.session import cached
from ringtally.sources.versioned import Revision, VersionedTable
from ringtally.streaming.lateness import ALLOWED_LATENESS, arrived_on_time
from ringtally.streaming.runtime import apply_batch_once, for_each_batch, stream_writer

DAILY_FIGURES_SCHEMA = struct(
    fecha_llamada=DATE,
    total_llamadas=BIGINT,
    llamadas_contestadas=BIGINT,
    duracion_promedio=BIGINT,
)


def start_hourly_summary(
    tickets: DataFrame,
    clients: DataFrame | None,
    target: VersionedTable,
    late_tickets: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Aggregate a stream of finished calls into a summary that also stores each average's sums.

    Each batch is read once and split: on-time tickets are merged into their hourly rows, no matter
    how late their file arrives, and all others are appended to ``late_tickets``.
    """
    is_on_time = arrived_on_time(lateness)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            late_df = batch_df.filter(~is_on_time).withColumn(
                "arrival_date", to_date("create_date")
            )
            add_calls = partial(
                add_to_summary, tickets=batch_df.filter(is_on_time), clients=clients
            )
            apply_batch_once(target, checkpoint, batch_id, add_calls)
            apply_batch_once(
                late_tickets,
                checkpoint,
                batch_id,
                lambda revision: revision.add(late_df),
            )

    return (
        stream_writer(tickets, checkpoint, interval).foreachBatch(process_batch).start()
    )


def add_to_summary(
    revision: Revision, tickets: DataFrame, clients: DataFrame | None
) -> None:
    """Merge tickets not yet counted into the summary, rewriting only their date partitions."""
    output_cols = revision.schema.names
    rollup_cols = [*SUMMARY_KEY, *(name for name in output_cols if name in MEASURES)]
    new_df = scale_by_account_count(
        call_measures(tickets).selectExpr(*rollup_cols), clients, MEASURES
    )
    existing_df = revision.drop(
        collect_distinct_dates(finished_calls(tickets), "start_time")
    ).selectExpr(*rollup_cols)
    totals = roll_up(existing_df.unionByName(new_df), SUMMARY_KEY)
    revision.add(finalize_summary(totals).selectExpr(*output_cols))


def start_restated_summary(
    changes: DataFrame,
    clients: DataFrame | None,
    ticket_states: VersionedTable,
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain a summary of tickets that can be updated, moved or deleted at any later time.

    Streaming aggregations do not support retractions, so each batch is merged into
    ``ticket_states`` and the hours that tickets entered or left are recomputed from that table.
    """
    restate = partial(
        merge_and_restate, clients=clients, states=ticket_states, target=target
    )
    return for_each_batch(changes, restate, checkpoint, interval)


def merge_and_restate(
    changes: DataFrame,
    clients: DataFrame | None,
    states: VersionedTable,
    target: VersionedTable,
) -> None:
    """Apply one batch of changes to the ticket states and to their summary.

    The summary is committed first. If the job stops before the states are committed, the retried
    batch still sees its changes as new and recomputes the same hours with the same results.
    """
    with states.revise() as states_revision:
        affected_hours = apply_changes(states_revision, changes)
        with target.revise() as summary_revision:
            restate_hours(
                summary_revision,
                get_active_tickets(states_revision.read(affected_hours.dates)),
                clients,
                affected_hours,
            )


def start_daily_figures(
    call_log: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Upsert daily metrics (:data:`DAILY_FIGURES_SCHEMA`) from a call log arriving in any order.

    The state is one small row per day, so there is no watermark and late rows are never dropped.
    """

    def upsert(batch_df: DataFrame) -> None:
        with target.revise() as revision:
            updated_days = revision.read_back(revision.add(batch_df))
            revision.retain(
                None, lambda df: df.join(updated_days, "fecha_llamada", "left_anti")
            )

    return for_each_batch(daily_figures(call_log), upsert, checkpoint, interval)
