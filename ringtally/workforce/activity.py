"""Agent occupancy and overlapping call detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when, zeroifnull

from ringtally.functions.aggregates import sum_where
from ringtally.functions.clock import HOUR, SECONDS_PER_HOUR, slot_start, to_seconds
from ringtally.functions.numeric import clamp_non_negative, truncating_div
from ringtally.functions.text import fingerprint
from ringtally.operators.calls import answered_calls
from ringtally.operators.ordered import MergeableAggregate, Ordering
from ringtally.operators.spans import open_span_count, span_boundaries, split_spans
from ringtally.schemas import TICKET


def hourly_occupancy(tickets: DataFrame) -> DataFrame:
    """Compute the seconds each agent spent talking or in after-call work per clock hour.

    Overlapping time counts once: each call is trimmed to the part that no earlier call covers.
    Trimming happens before the split into hours, so overlapping stuck calls cannot cause a row
    explosion.
    """
    wrap_up_end = col("end") + clamp_non_negative("post_call_time")
    busy_spans = talk_spans(tickets).select(
        "agent_id", "begin", wrap_up_end.alias("end")
    )
    ordering = Ordering.of(busy_spans, ["agent_id"], "begin")
    disjoint_spans = (
        ordering.with_preceding(
            ordering.count_copies(busy_spans),
            covered_until=MergeableAggregate(F.max, "end"),
        )
        .withColumn("begin", greatest("begin", "covered_until"))
        .filter(col("begin") < col("end"))
    )
    return (
        split_spans(disjoint_spans, SECONDS_PER_HOUR, "hour")
        .groupBy("agent_id", "hour")
        .agg(F.sum(col("end") - col("begin")).alias("busy_sec"))
        .select("agent_id", slot_start("hour", HOUR).alias("hour_start"), "busy_sec")
        .withColumn("occupancy", col("busy_sec") / SECONDS_PER_HOUR)
    )


def overlapping_talks(tickets: DataFrame) -> DataFrame:
    """Return agents with overlapping talk spans, and the pairs, calls and seconds involved.

    Duplicate tickets count once. Pairs are never materialized: n open spans form n(n-1)/2 pairs,
    so a single sweep-line pass over the span boundaries yields all metrics.
    """
    spans = talk_spans(tickets).select(
        "agent_id", "begin", "end", *fingerprint(TICKET.names)
    )
    boundaries = span_boundaries(spans.distinct(), ["agent_id"])
    ordering = Ordering.of(span_boundaries(spans, ["agent_id"]), ["agent_id"], "tick")
    sweep_df = ordering.with_preceding(
        ordering.count_copies(boundaries),
        open_before=open_span_count(),
        previous_instant=MergeableAggregate(F.max, "instant"),
        previous_beginning=MergeableAggregate(
            F.max, when(col("begins"), col("instant"))
        ),
    )
    open_before = zeroifnull("open_before")
    new_pairs = _pair_count(open_before + col("change") * col("copies")) - _pair_count(
        open_before
    )
    # A span has no overlap if it ends as the only open span, directly after a start (its own).
    follows_start = col("previous_beginning") == col("previous_instant")
    non_overlapping_count = count_if(
        ~col("begins") & (open_before == 1) & follows_start
    )
    overlap_seconds = _pair_count(open_before) * (
        col("instant") - col("previous_instant")
    )
    call_count = sum_where("copies", "begins")
    return (
        sweep_df.groupBy("agent_id")
        .agg(
            call_count.alias("calls"),
            sum_where(new_pairs, "begins").alias("overlapping_pairs"),
            (call_count - non_overlapping_count).alias("calls_involved"),
            F.sum(overlap_seconds).alias("overlap_sec"),
        )
        .filter("overlapping_pairs > 0")
    )


def talk_spans(tickets: DataFrame) -> DataFrame:
    """Return answered calls with their talk span in seconds, measured back from the call's end."""
    return (
        answered_calls(tickets)
        .filter(col("end_time").isNotNull() & (col("talk_time") > 0))
        .withColumn("end", to_seconds("end_time"))
        .withColumn("begin", col("end") - col("talk_time"))
    )


def _pair_count(count: Column) -> Column:
    return truncating_div(count * (count - 1), 2)
