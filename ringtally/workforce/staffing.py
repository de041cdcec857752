"""Estimate the agents required to meet a service level using the Erlang C queueing model."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from ringtally.functions.clock import DAY, SECONDS_PER_HOUR, WEEK
from ringtally.functions.tickets import was_answered
from ringtally.operators.calls import inbound_calls
from ringtally.operators.time_filters import filter_between_dates
from ringtally.queues.service import TARGET_WAIT_SEC

TARGET_SERVICE_LEVEL = 0.8

# Erlang sum terms this many standard deviations from the load are negligible in double precision.
_SEARCH_RANGE_FACTOR = 10


def estimate_required_agents(
    tickets: DataFrame,
    first_day: date,
    weeks: int,
    target_level: float = TARGET_SERVICE_LEVEL,
    target_wait_sec: float = TARGET_WAIT_SEC,
) -> DataFrame:
    """Return the minimum agents needed to meet the service level per client and hour of week.

    Demand is the hour's mean inbound volume over ``weeks`` weeks from ``first_day``. Service time
    is the client's mean talk plus after-call work; clients without a positive mean are excluded.
    """
    talk_time = col("talk_time")
    wrap_time = col("post_call_time")
    service_time = when(
        was_answered() & (talk_time >= 0) & (wrap_time >= 0),
        talk_time.cast("bigint") + wrap_time,
    )
    last_day = first_day + weeks * WEEK - DAY
    hourly_demand = (
        filter_between_dates(inbound_calls(tickets), "start_time", first_day, last_day)
        .groupBy(
            "client_id",
            (weekday("start_time") + 1).alias("weekday"),
            hour("start_time").alias("call_hour"),
        )
        .agg(
            (count("*") / weeks).alias("calls_per_hour"),
            F.sum(service_time).alias("service_sum"),
            count(service_time).alias("service_count"),
        )
    )
    client_window = Window.partitionBy("client_id")
    mean_service_time = try_divide(
        F.sum("service_sum").over(client_window),
        F.sum("service_count").over(client_window),
    )
    staffing = min_agents_for_service_level(
        col("load"), target_wait_sec / col("service_sec"), target_level
    )
    return (
        hourly_demand.withColumn("service_sec", mean_service_time)
        .filter("service_sec > 0")
        .withColumn(
            "load", col("calls_per_hour") * col("service_sec") / SECONDS_PER_HOUR
        )
        .withColumn("staff", staffing)
        .select(
            "client_id",
            "weekday",
            "call_hour",
            "calls_per_hour",
            "service_sec",
            "staff.*",
        )
    )


def min_agents_for_service_level(
    load: Column, wait_in_service_times: Column, target_level: float
) -> Column:
    """Return the fewest ``agents`` above ``load`` that meet the target, with ``service_level``.

    Uses the Erlang B recurrence to avoid factorial overflow. The recurrence converges regardless
    of its initial value, so it starts just below the load and needs O(sqrt(load)) iterations.
    """
    if not 0 < target_level < 1:
        raise ValueError("the target level must lie strictly between 0 and 1")

    def make_state(agents: Column, blocking: Column) -> Column:
        return struct(agents.alias("agents"), blocking.alias("blocking"))

    def compute_service_level(state: Column) -> Column:
        wait_probability = (
            state.agents * state.blocking / (state.agents - load * (1 - state.blocking))
        )
        late_probability = wait_probability * exp(
            (load - state.agents) * wait_in_service_times
        )
        return when(state.agents > load, 1 - late_probability)

    def add_agent_if_below_target(state: Column, agents: Column) -> Column:
        next_state = make_state(
            agents, load * state.blocking / (agents + load * state.blocking)
        )
        return when(compute_service_level(state) >= target_level, state).otherwise(
            next_state
        )

    def finalize(state: Column) -> Column:
        return struct(
            state.agents.cast("int").alias("agents"),
            compute_service_level(state).alias("service_level"),
        )

    margin = _SEARCH_RANGE_FACTOR * (sqrt(load) + 1)
    start = greatest(floor(load - margin), lit(0))
    candidates = sequence(start + 1, ceil(load + margin))
    return aggregate(
        candidates, make_state(start, lit(1.0)), add_agent_if_below_target, finalize
    )
