"""Concurrency metrics for in-progress and queued calls.

A sweep-line algorithm avoids pairwise comparisons: each call contributes +1 at its start and -1 at
its end, and a running sum over these boundaries gives the concurrency at any point in time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, max_by, zeroifnull

from ringtally.functions.aggregates import sum_where
from ringtally.functions.clock import (
    DAY,
    SECOND,
    from_micros,
    timedelta_to_micros,
    to_micros,
)
from ringtally.functions.tickets import was_answered
from ringtally.operators.calls import finished_calls, queued_calls
from ringtally.operators.ordered import Ordering
from ringtally.operators.spans import open_span_count, span_boundaries, split_spans


def daily_peaks(tickets: DataFrame) -> DataFrame:
    """Return the peak concurrent call count per client and day, and when it was first reached.

    A call that spans midnight counts on each day. Intervals are half-open, so a call that ends
    exactly when another starts does not overlap it.
    """
    spans = (
        finished_calls(tickets)
        .filter(col("end_time") > col("start_time"))
        .withColumns({"begin": to_micros("start_time"), "end": to_micros("end_time")})
    )
    keys = ("client_id", "day")
    boundaries = span_boundaries(
        split_spans(spans, timedelta_to_micros(DAY), "day"), keys
    )
    ordering = Ordering.of(boundaries, keys, "tick")
    return (
        ordering.with_preceding(
            ordering.count_copies(boundaries), open_before=open_span_count()
        )
        .filter("begins")
        .groupBy(
            *keys, (zeroifnull("open_before") + col("copies")).alias("in_progress")
        )
        .agg(F.sum("copies").alias("calls"), F.min("instant").alias("first_reached"))
        .groupBy("client_id", date_from_unix_date("day").alias("call_date"))
        .agg(
            F.sum("calls").alias("calls_active"),
            F.max("in_progress").alias("peak_calls"),
            from_micros(max_by("first_reached", "in_progress")).alias("peak_at"),
        )
    )


def abandonment_by_depth(tickets: DataFrame) -> DataFrame:
    """Compute abandonment rate and mean wait by client and campaign queue depth on arrival."""
    wait_spans = (
        queued_calls(tickets)
        .dropna(subset=["campaign_id", "queue_date"])
        .withColumns({"begin": to_micros("queue_date"), "gave_up": ~was_answered()})
        .withColumn(
            "end",
            col("begin")
            + col("queue_time").cast("bigint") * timedelta_to_micros(SECOND),
        )
    )
    boundaries = span_boundaries(
        wait_spans, ["campaign_id", "client_id", "gave_up", "queue_time"]
    )
    ordering = Ordering.of(boundaries, ["campaign_id"], "tick")
    call_count = F.sum("copies")
    abandoned_count = sum_where("copies", "gave_up")
    return (
        ordering.with_earlier(
            ordering.count_copies(boundaries), ahead=open_span_count()
        )
        .filter("begins")
        .groupBy("client_id", zeroifnull("ahead").alias("queue_depth"))
        .agg(
            call_count.alias("calls"),
            abandoned_count.alias("abandoned"),
            (abandoned_count / call_count).alias("abandonment_rate"),
            (F.sum(col("queue_time") * col("copies")) / call_count).alias(
                "avg_wait_sec"
            ),
        )
    )
