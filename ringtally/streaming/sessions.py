"""Agent work sessions, derived from calls because the platform records no login events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from ringtally.functions.clock import MINUTE, slot_number
from ringtally.functions.numeric import ColumnOrName, clamp_non_negative
from ringtally.operators.calls import answered_calls
from ringtally.plans.cycle import REFRESH_INTERVAL
from ringtally.schemas import BIGINT, DATE, TEXT, TIMESTAMP_NTZ, struct
from ringtally.session import cached
from ringtally.sources.versioned import Revision, VersionedTable
from ringtally.streaming.lateness import ALLOWED_LATENESS, arrived_on_time
from ringtally.streaming.runtime import for_each_batch_once

SESSION_SCHEMA = struct(
    agent_id=TEXT,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    calls=BIGINT,
    talk_sec=BIGINT,
    end_date=DATE,
)
SESSION_GAP = 15 * MINUTE


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the session table, partitioned by session end date."""
    return VersionedTable(spark, path, SESSION_SCHEMA, partition_by="end_date")


def start_agent_sessions(
    tickets: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Sessionize each agent's calls into ``target``, splitting on inactivity longer than ``gap``.

    ``session_window`` would emit a session only hours after it ends, and would send all calls for
    one agent id to a single task. Merging each batch into the table makes open sessions visible.
    Partitions too old for the batch to affect are neither kept in state nor read again.
    """

    def merge_batch(revision: Revision, batch_df: DataFrame) -> None:
        with cached(_build_partial_sessions(batch_df, gap)) as partial_sessions:
            min_date_expr = to_date(F.min("session_start") - lit(gap)).cast("string")
            if min_date := partial_sessions.agg(min_date_expr).first()[0]:
                recent = revision.drop(revision.partitions_from(min_date)).drop(
                    "end_date"
                )
                merged = _merge_adjacent_sessions(
                    recent.unionByName(partial_sessions), gap
                )
                revision.add(merged.withColumn("end_date", to_date("session_end")))

    return for_each_batch_once(
        _single_call_sessions(tickets, lateness),
        merge_batch,
        target,
        checkpoint,
        interval,
    )


def sessionize(
    tickets: DataFrame,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute the same sessions as the streaming job from a static table."""
    return _merge_adjacent_sessions(
        _build_partial_sessions(_single_call_sessions(tickets, lateness), gap), gap
    )


def _single_call_sessions(tickets: DataFrame, lateness: timedelta) -> DataFrame:
    """Return one session per on-time answered call with a valid time range."""
    calls = answered_calls(tickets.filter(arrived_on_time(lateness)))
    return calls.filter("end_time >= start_time").select(
        "agent_id",
        col("start_time").alias("session_start"),
        col("end_time").alias("session_end"),
        lit(1).alias("calls"),
        clamp_non_negative("talk_time").alias("talk_sec"),
    )


def _build_partial_sessions(calls: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate an agent's calls by ``gap``-sized start bucket; they always share a session."""
    return _aggregate_sessions(calls, slot_number("session_start", gap))


def _merge_adjacent_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    agent_window = Window.partitionBy("agent_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sessions.withColumn(
        "after_pause", col("session_start") - max_prev_end > lit(gap)
    ).withColumn("pauses", count_if("after_pause").over(agent_window))
    return _aggregate_sessions(numbered, "pauses")


def _aggregate_sessions(sessions: DataFrame, by: ColumnOrName) -> DataFrame:
    aggs = {
        "session_start": F.min,
        "session_end": F.max,
        "calls": F.sum,
        "talk_sec": F.sum,
    }
    grouped = sessions.groupBy("agent_id", by)
    return grouped.agg(*(fn(c).alias(c) for c, fn in aggs.items())).select(
        "agent_id", *aggs
    )
