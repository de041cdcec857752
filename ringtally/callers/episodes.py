"""Sessionization of customer calls into episodes, one per issue."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, when

from ringtally.functions.aggregates import sum_where
from ringtally.functions.clock import DAY, from_micros, timedelta_to_micros
from ringtally.functions.numeric import is_true
from ringtally.functions.tickets import answering_agent
from ringtally.operators.calls import CUSTOMER_KEY, caller_history, finished_calls
from ringtally.operators.ordered import MergeableAggregate, Ordering


def find_episodes(tickets: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Sessionize each customer's calls into episodes of calls starting at most ``gap`` apart.

    Returns one row per episode with counts of calls, answered calls, distinct agents, and attempts
    that failed strictly before the first answer.
    """
    at = col("at")
    unanswered = col("agent").isNull()
    # Sort answered calls first on timestamp ties, so tied failures do not count as earlier.
    sort_key = 2 * at + unanswered.cast("int")
    calls = caller_history(finished_calls(tickets), agent=answering_agent()).withColumn(
        "tick", sort_key
    )
    ordering = Ordering.of(calls, CUSTOMER_KEY, "tick")
    calls_with_previous = ordering.with_earlier(
        ordering.count_copies(calls),
        previous_call=MergeableAggregate(F.max, at),
        previous_answer=MergeableAggregate(F.max, when(~unanswered, at)),
    )
    episode_start = when(
        ~is_true(at - col("previous_call") <= timedelta_to_micros(gap)), at
    )
    failed_before_answer = unanswered & ~is_true(
        col("previous_answer") >= col("episode")
    )
    return (
        ordering.with_earlier(
            calls_with_previous,
            previous_opening=MergeableAggregate(F.max, episode_start),
        )
        .withColumn("episode", coalesce(episode_start, "previous_opening"))
        .groupBy(*CUSTOMER_KEY, "episode")
        .agg(
            from_micros("episode").alias("first_start"),
            from_micros(F.max(at)).alias("last_start"),
            F.sum("copies").alias("calls"),
            sum_where("copies", ~unanswered).alias("answered_calls"),
            count_distinct("agent").alias("agents"),
            sum_where("copies", failed_before_answer).alias("failed_before_answer"),
        )
        .drop("episode")
    )
