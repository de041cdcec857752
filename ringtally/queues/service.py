"""Service level and caller patience (time to abandonment) metrics for inbound calls."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    product,
    try_divide,
    when,
)

from ringtally.functions.clock import MINUTE, floor_time
from ringtally.functions.tickets import was_answered
from ringtally.operators.calls import inbound_calls, queued_calls

TARGET_WAIT_SEC = 20
SHORT_ABANDON_SEC = 5


def service_levels(tickets: DataFrame, interval: timedelta = 30 * MINUTE) -> DataFrame:
    """Compute the share of calls answered within 20 seconds per inbound campaign and interval.

    Short abandons are excluded from the denominator because agents had no time to answer them.
    """
    is_answered = was_answered()
    wait_sec = col("queue_time")
    is_short_abandon = ~is_answered & (col("talk_time") <= SHORT_ABANDON_SEC)
    answered_in_target = count_if(is_answered & wait_sec.between(0, TARGET_WAIT_SEC))
    interval_start = floor_time("start_time", interval).alias("interval_start")
    return (
        inbound_calls(tickets)
        .filter(col("start_time").isNotNull())
        .groupBy("client_id", "campaign_id", interval_start)
        .agg(
            count("*").alias("offered"),
            count_if(is_answered).alias("answered"),
            answered_in_target.alias("answered_in_20"),
            count_if(is_short_abandon).alias("short_abandons"),
            try_divide(
                answered_in_target, count("*") - count_if(is_short_abandon)
            ).alias("service_level"),
            avg(when(is_answered & (wait_sec >= 0), wait_sec)).alias(
                "avg_speed_of_answer_sec"
            ),
        )
    )


def patience_curves(tickets: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of caller patience for each client.

    Answered calls are right-censored: they stay at risk until answered, since the wait is only a
    lower bound on patience. The windows run over a client's distinct wait times, not its calls.
    """
    wait_counts = (
        queued_calls(tickets)
        .groupBy("client_id", col("queue_time").alias("wait_sec"))
        .agg(count("*").alias("calls"), count_if(~was_answered()).alias("abandoned"))
    )
    window = Window.partitionBy("client_id")
    survival = product(1 - col("abandoned") / col("at_risk")).over(
        window.orderBy("wait_sec")
    )
    return (
        wait_counts.withColumn(
            "at_risk", F.sum("calls").over(window.orderBy(desc("wait_sec")))
        )
        .filter("abandoned > 0")
        .select(
            "client_id",
            "wait_sec",
            "at_risk",
            "abandoned",
            survival.alias("still_waiting"),
        )
    )
