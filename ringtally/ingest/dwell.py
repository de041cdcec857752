"""Compute ticket dwell time per status from a change feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from ringtally.functions.clock import SECONDS_PER_HOUR, timestamp_lit, seconds_between
from ringtally.functions.tickets import DELETE_OP
from ringtally.operators.ordered import MergeableAggregate, Ordering

DELETED_STATE = "(deleted)"
NO_STATE = "(none)"


def compute_status_dwell_times(
    changes: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the count and duration of dwell intervals for each (state, next state) pair.

    An interval is a run of consecutive changes to a ticket with the same state. The last interval
    has no next state and is measured up to ``now``, which exposes stuck tickets.
    """
    state = when(col("op") == DELETE_OP, DELETED_STATE).otherwise(
        coalesce("status", lit(NO_STATE))
    )
    events_df = changes.select(
        "ticket_id", "change_id", "changed_at", state.alias("state")
    )
    ordering = Ordering.of(events_df, ["ticket_id"], "change_id")
    event = struct("change_id", "state", "changed_at")
    transitions_df = ordering.with_preceding(
        ordering.count_copies(events_df), previous=MergeableAggregate(F.max, event)
    ).filter("state IS DISTINCT FROM previous.state")
    exited_at = coalesce("following.changed_at", timestamp_lit(now or datetime.now()))
    return (
        ordering.with_later(transitions_df, following=MergeableAggregate(F.min, event))
        .withColumn("seconds", seconds_between("changed_at", exited_at))
        .groupBy("state", col("following.state").alias("next_state"))
        .agg(
            count("*").alias("stays"),
            avg("seconds").alias("avg_sec"),
            F.max("seconds").alias("max_sec"),
            count_if(col("seconds") > 2 * SECONDS_PER_HOUR).alias("over_two_hours"),
        )
    )
