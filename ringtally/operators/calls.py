"""Common filters and derived columns for call tickets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from ringtally.functions.clock import HOUR, floor_time, timestamp_lit, to_micros
from ringtally.functions.tickets import (
    IN_PROGRESS,
    INBOUND,
    OUTBOUND,
    normalized_caller_number,
    handle_time,
    label,
    was_answered,
)
from ringtally.operators.time_filters import date_sql_expr
from ringtally.schemas import LABEL_COLUMNS

# Customers are scoped to a client: the same number calling two clients counts as two customers.
CUSTOMER_KEY = ("client_id", "caller")


def finished_calls(tickets: DataFrame) -> DataFrame:
    """Return tickets that count as calls: those with a non-null status other than "in progress"."""
    return tickets.filter(col("status") != IN_PROGRESS)


def inbound_calls(tickets: DataFrame) -> DataFrame:
    """Return finished calls placed by the customer."""
    return finished_calls(tickets).filter(col("direction") == INBOUND)


def queued_calls(tickets: DataFrame) -> DataFrame:
    """Return inbound calls with a non-negative queue time."""
    return inbound_calls(tickets).filter(col("queue_time") >= 0)


def outbound_calls(tickets: DataFrame) -> DataFrame:
    """Return finished calls placed by the call centre."""
    return finished_calls(tickets).filter(col("direction") == OUTBOUND)


def answered_calls(tickets: DataFrame) -> DataFrame:
    """Return finished calls with an agent and an answer time."""
    return finished_calls(tickets).filter(was_answered())


def handled_calls(tickets: DataFrame, min_seconds: int = 0) -> DataFrame:
    """Add ``handle_sec`` to answered calls and keep those lasting at least ``min_seconds``."""
    calls = answered_calls(tickets).withColumn("handle_sec", handle_time())
    return calls.filter(col("handle_sec") >= min_seconds)


def with_known_caller(calls: DataFrame) -> DataFrame:
    """Keep calls with a start time and source number; add the normalised number as ``caller``."""
    is_traceable = col("start_time").isNotNull() & col("source_number").rlike("[0-9]")
    return calls.filter(is_traceable).withColumn("caller", normalized_caller_number())


def caller_history(
    calls: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Select the customer key, start time and requested columns for calls with a known caller.

    The start time is returned as ``at``, in microseconds.
    """
    named_exprs = {"at": to_micros("start_time"), **derived_columns}
    return with_known_caller(calls).select(
        *CUSTOMER_KEY,
        *columns,
        *(expr.alias(name) for name, expr in named_exprs.items())
    )


def arrived_by(tickets: DataFrame, now: datetime) -> DataFrame:
    """Return tickets visible as of ``now``, including any with a null ``create_date``."""
    return tickets.filter(
        col("create_date").isNull() | (col("create_date") <= timestamp_lit(now))
    )


def with_answer_flags(tickets: DataFrame) -> DataFrame:
    """Prepend complementary 1/0 flags for answered and unanswered. Neither is ever null."""
    answered = was_answered().cast("int")
    return tickets.select(
        answered.alias("total_answered_calls"),
        (1 - answered).alias("total_unanswered_calls"),
        "*",
    )


def with_normalized_labels(tickets: DataFrame) -> DataFrame:
    """Truncate agent and campaign names and fill in missing ones, matching the summary table."""
    return tickets.withColumns({name: label(name) for name in LABEL_COLUMNS})


def with_date_hour(df: DataFrame, column: str = "start_time") -> DataFrame:
    """Add ``call_date`` and ``call_hour``. A call is attributed entirely to its start hour."""
    call_date = F.expr(date_sql_expr(df, column))
    return df.withColumns({"call_date": call_date, "call_hour": hour(column)})


def hourly_counts(calls: DataFrame) -> DataFrame:
    """Count ``calls`` per ``client_id`` and ``hour_start``."""
    hour_start = floor_time("start_time", HOUR).alias("hour_start")
    return calls.groupBy("client_id", hour_start).agg(count("*").alias("calls"))
