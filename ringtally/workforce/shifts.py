"""Derive agent shifts from login events and compute paid-time utilisation.

Spans are half-open intervals ``[begin, end)`` in whole epoch seconds.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    greatest,
    least,
    when,
)

from ringtally.functions.aggregates import sum_where
from ringtally.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    timestamp_lit,
    slot_start,
    to_seconds,
)
from ringtally.functions.numeric import clamp_non_negative, is_true
from ringtally.functions.tickets import has_agent
from ringtally.operators.ordered import MergeableAggregate, Ordering
from ringtally.operators.spans import split_spans
from ringtally.schemas import AGENT_EVENT, BIGINT, TEXT, TIMESTAMP_NTZ, struct
from ringtally.session import cached
from ringtally.sources.versioned import VersionedTable
from ringtally.workforce.activity import talk_spans

MAX_LOGIN_DURATION = 12 * HOUR
SHIFT_SCHEMA = struct(
    agent_id=TEXT,
    shift_start=TIMESTAMP_NTZ,
    shift_end=TIMESTAMP_NTZ,
    paid_sec=BIGINT,
    ended_by=TEXT,
    sessions=BIGINT,
    session_sec=BIGINT,
)
IGNORED_EVENT_SCHEMA = struct(AGENT_EVENT, reason=TEXT)
UNMATCHED_SESSION_SCHEMA = struct(
    agent_id=TEXT, session_start=TIMESTAMP_NTZ, session_end=TIMESTAMP_NTZ, calls=BIGINT
)


@dataclass(frozen=True)
class Timesheet:
    """Output tables for shifts, ignored events and sessions that match no shift."""

    shifts: VersionedTable
    ignored_events: VersionedTable
    stray_sessions: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Timesheet":
        """Return a timesheet whose three tables are stored under ``path``."""
        return cls(
            VersionedTable(spark, f"{path}/shifts", SHIFT_SCHEMA),
            VersionedTable(spark, f"{path}/ignored_events", IGNORED_EVENT_SCHEMA),
            VersionedTable(spark, f"{path}/stray_sessions", UNMATCHED_SESSION_SCHEMA),
        )


def shift_spans(
    events: DataFrame, now: datetime, max_duration: timedelta = MAX_LOGIN_DURATION
) -> DataFrame:
    """Return each agent's shift spans, with ``ended_by`` as ``logout``, ``timeout`` or ``open``.

    A login ends at the agent's next logout, after ``max_duration``, or at ``now``, whichever comes
    first. Overlapping or adjacent logins are merged into one shift.
    """
    event_flags = (
        events.filter(_ignore_reason(now).isNull())
        .groupBy("agent_id", to_seconds("event_time").alias("begin"))
        .agg(
            *(
                bool_or(col("event_type") == event_type).alias(event_type)
                for event_type in ("LOGIN", "LOGOUT")
            )
        )
    )
    ordering = Ordering.of(event_flags, ["agent_id"], "begin")
    now_sec = to_seconds(timestamp_lit(now))
    logins = (
        ordering.with_later(
            event_flags,
            next_logout=MergeableAggregate(F.min, expr("if(LOGOUT, `begin`, NULL)")),
        )
        .filter("LOGIN")
        .withColumn(
            "end", least("next_logout", col("begin") + max_duration // SECOND, now_sec)
        )
    )
    new_shift_start = when(~is_true(col("begin") <= col("covered")), col("begin"))
    flagged_logins = ordering.with_earlier(
        logins, covered=MergeableAggregate(F.max, "end")
    ).withColumn("opens", new_shift_start)
    shift_end = F.max("end")
    ended_by = (
        when(F.max(expr("if(next_logout = `end`, `end`, NULL)")) == shift_end, "logout")
        .when(shift_end == now_sec, "open")
        .otherwise("timeout")
    )
    return (
        ordering.with_earlier(flagged_logins, opened=MergeableAggregate(F.max, "opens"))
        .groupBy("agent_id", coalesce("opens", "opened").alias("begin"))
        .agg(shift_end.alias("end"), ended_by.alias("ended_by"))
    )


def write_timesheet(
    events: DataFrame, sessions: DataFrame, now: datetime, timesheet: Timesheet
) -> None:
    """Reconcile ticket-derived work ``sessions`` with shifts and overwrite the timesheet tables."""
    ignored_events = events.withColumn("reason", _ignore_reason(now)).dropna(
        subset="reason"
    )
    timesheet.ignored_events.replace(ignored_events.select(*IGNORED_EVENT_SCHEMA.names))
    with cached(shift_spans(events, now)) as shifts, cached(sessions):
        overlaps = _session_shift_overlap(shifts, sessions, now)
        unmatched_sessions = sessions.join(
            overlaps, ["agent_id", "session_start"], "left_anti"
        )
        timesheet.stray_sessions.replace(
            unmatched_sessions.select(*UNMATCHED_SESSION_SCHEMA.names)
        )
        session_totals = overlaps.groupBy("agent_id", col("shift").alias("begin")).agg(
            count("*").alias("sessions"), F.sum("seconds").alias("session_sec")
        )
        time_columns = {
            "shift_start": slot_start("begin", SECOND),
            "shift_end": slot_start("end", SECOND),
            "paid_sec": col("end") - col("begin"),
        }
        reconciled_shifts = shifts.join(
            session_totals, ["agent_id", "begin"], "left"
        ).fillna(0)
        timesheet.shifts.replace(
            reconciled_shifts.withColumns(time_columns).select(*SHIFT_SCHEMA.names)
        )


def daily_utilisation(shifts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return paid seconds (talk, wrap-up, idle) and unpaid work seconds per agent and date.

    A sweep line over all span boundaries counts each second once, even when calls overlap.
    """
    span_types = ("paid", "talk", "wrap")
    stack_aliases = f"(instant, {', '.join(span_types)})"
    wrap_end = col("end") + clamp_non_negative("post_call_time")
    calls = talk_spans(tickets).withColumn("wrapped_up", wrap_end)
    shift_deltas_sql = f"stack(2, `begin`, 1, 0, 0, `end`, -1, 0, 0) AS {stack_aliases}"
    call_deltas_sql = f"stack(3, `begin`, 0, 1, 0, `end`, 0, -1, 1, wrapped_up, 0, 0, -1) AS {stack_aliases}"
    deltas = shifts.selectExpr("agent_id", shift_deltas_sql).union(
        calls.selectExpr("agent_id", call_deltas_sql)
    )

    net_deltas = deltas.groupBy("agent_id", "instant").agg(
        *(F.sum(name).alias(name) for name in span_types)
    )
    running_aggs = {name: MergeableAggregate(F.sum, name) for name in span_types} | {
        "begin": MergeableAggregate(F.max, "instant")
    }
    segments = Ordering.of(deltas, ["agent_id"], "instant").with_earlier(
        net_deltas, **running_aggs
    )
    active_segments = segments.filter("paid + talk + wrap > 0").withColumnRenamed(
        "instant", "end"
    )
    metric_conditions = {
        "paid_sec": "paid > 0",
        "talk_sec": "paid > 0 AND talk > 0",
        "wrap_sec": "paid > 0 AND talk = 0 AND wrap > 0",
        "idle_sec": "paid > 0 AND talk + wrap = 0",
        "unpaid_work_sec": "paid = 0",
    }
    duration = col("end") - col("begin")
    return (
        split_spans(active_segments, DAY // SECOND, "day")
        .groupBy("agent_id", date_from_unix_date("day").alias("work_date"))
        .agg(
            *(
                sum_where(duration, expr(condition)).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .selectExpr("*", "try_divide(talk_sec + wrap_sec, paid_sec) AS utilisation")
    )


def _ignore_reason(now: datetime) -> Column:
    is_future = to_seconds("event_time") >= to_seconds(timestamp_lit(now))
    return (
        when(~is_true(has_agent()), "no_agent")
        .when(col("event_time").isNull(), "no_time")
        .when(~is_true(col("event_type").isin("LOGIN", "LOGOUT")), "unknown_type")
        .when((col("event_type") == "LOGIN") & is_future, "future_login")
    )


def _session_shift_overlap(
    shifts: DataFrame, sessions: DataFrame, now: datetime
) -> DataFrame:
    """Return the overlap in ``seconds`` per session and ``shift``. Joins by day to limit fan-out."""
    capped_end = least(to_seconds("session_end"), to_seconds(timestamp_lit(now)))
    session_spans = sessions.withColumns(
        {"begin": to_seconds("session_start"), "end": capped_end}
    )
    sessions_by_day = split_spans(
        session_spans.filter("`begin` < `end`"), DAY // SECOND, "day"
    ).alias("w")
    shifts_by_day = split_spans(
        shifts.withColumn("shift", col("begin")), DAY // SECOND, "day"
    ).alias("p")
    return (
        shifts_by_day.join(sessions_by_day, ["agent_id", "day"])
        .withColumn("seconds", least("p.end", "w.end") - greatest("p.begin", "w.begin"))
        .filter("seconds > 0")
        .groupBy("agent_id", "shift", "session_start")
        .agg(F.sum("seconds").alias("seconds"))
    )
