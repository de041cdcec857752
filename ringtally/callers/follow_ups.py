"""Follow-up metrics: repeat calls, callbacks, outcome transitions and dial attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ringtally.functions.aggregates import sum_where
from ringtally.functions.clock import DAY, WEEK, from_micros, timedelta_to_micros
from ringtally.functions.tickets import (
    INBOUND,
    OUTBOUND,
    answering_agent,
    outcome_code,
    was_answered,
)
from ringtally.operators.calls import (
    CUSTOMER_KEY,
    caller_history,
    finished_calls,
    inbound_calls,
    outbound_calls,
)
from ringtally.operators.ordered import MergeableAggregate, Ordering


def first_call_resolution(
    tickets: DataFrame, max_gap: timedelta = 3 * DAY
) -> DataFrame:
    """Compute the share of answered inbound calls with no repeat call, per client and agent."""
    calls = caller_history(inbound_calls(tickets), agent_id=answering_agent())
    ordering = Ordering.of(calls, CUSTOMER_KEY, "at")
    has_repeat_call = col("next_at") - col("at") <= timedelta_to_micros(max_gap)
    return (
        ordering.with_later(
            ordering.count_copies(calls), next_at=MergeableAggregate(F.min, "at")
        )
        .filter(col("agent_id").isNotNull())
        .groupBy("client_id", "agent_id")
        .agg(
            F.sum("copies").alias("answered_calls"),
            sum_where("copies", has_repeat_call).alias("followed_calls"),
        )
        .selectExpr(
            "*", "(answered_calls - followed_calls) / answered_calls AS resolution_rate"
        )
    )


def recovery_of_abandoned(tickets: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Return each abandoned inbound call with when and how the customer was next reached.

    ``outcome`` is ``called_back`` if the call centre initiated that contact, ``called_again`` if
    the customer did, and ``lost`` if there was no contact within ``max_gap``.
    """
    direction, at = col("direction"), col("at")
    calls = caller_history(
        finished_calls(tickets).filter(was_answered() | (direction == INBOUND)),
        answered=was_answered(),
        outbound=direction == OUTBOUND,
    )
    ordering = Ordering.of(calls, CUSTOMER_KEY, "at")
    calls_with_next = ordering.with_later(
        ordering.count_copies(calls),
        reached=MergeableAggregate(F.min, when(col("answered"), at)),
        called_back=MergeableAggregate(
            F.min, when(col("answered") & col("outbound"), at)
        ),
    )
    is_recovered = col("reached") - at <= timedelta_to_micros(max_gap)
    recovery_type = when(col("reached") == col("called_back"), "called_back").otherwise(
        "called_again"
    )
    return ordering.restore_copies(calls_with_next.filter("NOT answered")).select(
        *CUSTOMER_KEY,
        from_micros(at).alias("start_time"),
        when(is_recovered, from_micros("reached")).alias("recovered_at"),
        when(is_recovered, recovery_type).otherwise("lost").alias("outcome"),
    )


def outcome_transitions(tickets: DataFrame, max_gap: timedelta = WEEK) -> DataFrame:
    """Count outcome transitions between a customer's consecutive calls, per client.

    Calls with the same customer, start time and outcome are deduplicated.
    """
    calls = caller_history(finished_calls(tickets), code=outcome_code()).filter(
        "code IS NOT NULL"
    )
    ordering = Ordering.of(calls, CUSTOMER_KEY, "at")
    current = struct("at", "code")
    previous = col("previous")
    from_code_total = F.sum("transitions").over(
        Window.partitionBy("client_id", "from_code")
    )
    return (
        ordering.with_preceding(
            ordering.count_copies(calls),
            "code",
            previous=MergeableAggregate(F.max, current),
        )
        .filter(
            (previous != current)
            & (col("at") - previous["at"] <= timedelta_to_micros(max_gap))
        )
        .selectExpr("client_id", "previous.code AS from_code", "code AS to_code")
        .groupBy("client_id", "from_code", "to_code")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_code_total)
    )


def contact_rate_by_attempt(tickets: DataFrame) -> DataFrame:
    """Compute the contact rate of a campaign's n-th attempt on a number, by client and dial mode."""
    attempts = caller_history(
        outbound_calls(tickets), "campaign_id", "marker_type", answered=was_answered()
    )
    ordering = Ordering.of(attempts, ["campaign_id", "caller"], "at")
    return (
        ordering.with_dense_rank(ordering.count_copies(attempts), "attempt")
        .groupBy("client_id", "marker_type", "attempt")
        .agg(
            F.sum("copies").alias("calls"),
            sum_where("copies", "answered").alias("contacts"),
        )
        .withColumn("contact_rate", col("contacts") / col("calls"))
    )
