"""The callback worklist of abandoned calls whose callers have not been reached.

A stream-stream join would compare every abandoned call from a switchboard number with each of its
answered calls. Instead, time is bucketed into slots the length of the grace period. An abandoned
call is resolved if and only if the last answer in its own slot comes after it, or the first answer
in the next slot is within the grace period. The state is thus two timestamps per caller and slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from ringtally.functions.clock import HOUR, floor_time
from ringtally.functions.numeric import is_true
from ringtally.functions.tickets import INBOUND, was_answered
from ringtally.operators.calls import finished_calls, with_known_caller
from ringtally.operators.joins import join_null_safe
from ringtally.operators.time_filters import collect_distinct_dates
from ringtally.plans.cycle import REFRESH_INTERVAL
from ringtally.schemas import BIGINT, DATE, TEXT, TIMESTAMP_NTZ, struct
from ringtally.session import cached
from ringtally.sources.versioned import VersionedTable
from ringtally.streaming.lateness import ALLOWED_LATENESS, arrived_on_time
from ringtally.streaming.runtime import for_each_batch

CALLBACK_SCHEMA = struct(
    client_id=BIGINT,
    caller=TEXT,
    start_time=TIMESTAMP_NTZ,
    due_at=TIMESTAMP_NTZ,
    slot_date=DATE,
)
SLOT_ANSWERS_SCHEMA = struct(
    client_id=BIGINT,
    caller=TEXT,
    slot=TIMESTAMP_NTZ,
    last_answer=TIMESTAMP_NTZ,
    next_answer=TIMESTAMP_NTZ,
    slot_date=DATE,
)
_SLOT_KEY = ("client_id", "caller", "slot")


def worklist_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the callback worklist table, partitioned by date."""
    return VersionedTable(spark, path, CALLBACK_SCHEMA, partition_by="slot_date")


def answer_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the state table of answer times, partitioned by date.

    It stores each caller's last answer in a slot and first answer in the next slot.
    """
    return VersionedTable(spark, path, SLOT_ANSWERS_SCHEMA, partition_by="slot_date")


def start_callback_worklist(
    tickets: DataFrame,
    answers: VersionedTable,
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
    grace: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a stream that tracks abandoned inbound calls with no answered call within ``grace``.

    A call is added to the worklist as soon as it arrives and removed once the caller is reached.
    Out-of-order tickets and replayed batches do not affect the result.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(_aggregate_by_slot(batch_df, "abandoned_at")) as batch_slots:
            dates = collect_distinct_dates(batch_slots, "slot")
            answers.append(
                batch_slots.filter("abandoned_at IS NULL").drop("abandoned_at")
            )
            with target.revise() as revision:
                worklist = revision.drop(dates)
                revision.add(
                    _pending_callbacks(
                        worklist, batch_slots, answers.read(dates), grace
                    )
                )

    return for_each_batch(
        _build_slot_events(tickets, grace, lateness),
        process_batch,
        checkpoint,
        interval,
    )


def _build_slot_events(
    tickets: DataFrame, grace: timedelta, lateness: timedelta
) -> DataFrame:
    """Emit one row per abandoned call and two per answered call (its own and the previous slot)."""
    return (
        with_known_caller(finished_calls(tickets.filter(arrived_on_time(lateness))))
        .withColumns(
            {"answered": was_answered(), "own_slot": floor_time("start_time", grace)}
        )
        .withColumn("slot_before", col("own_slot") - lit(grace))
        .filter(col("answered") | (col("direction") == INBOUND))
        .selectExpr(
            "client_id",
            "caller",
            """stack(3,
                NOT answered, own_slot, start_time, NULL, NULL,
                answered, own_slot, NULL, start_time, NULL,
                answered, slot_before, NULL, NULL, start_time
            ) AS (applies, slot, abandoned_at, last_answer, next_answer)""",
        )
        .filter("applies")
    )


def _aggregate_by_slot(events: DataFrame, *extra_keys: str) -> DataFrame:
    aggs = F.max("last_answer").alias("last_answer"), F.min("next_answer").alias(
        "next_answer"
    )
    return (
        events.groupBy(*_SLOT_KEY, *extra_keys)
        .agg(*aggs)
        .withColumn("slot_date", to_date("slot"))
    )


def _pending_callbacks(
    worklist: DataFrame, batch_slots: DataFrame, answers: DataFrame, grace: timedelta
) -> DataFrame:
    call_key = ("client_id", "caller", "start_time")
    abandoned = batch_slots.withColumnRenamed("abandoned_at", "start_time").dropna(
        subset="start_time"
    )
    candidates = (
        worklist.select(*call_key)
        .unionByName(abandoned.select(*call_key))
        .distinct()
        .withColumn("slot", floor_time("start_time", grace))
        .withColumn("due_at", col("start_time") + lit(grace))
    )
    is_resolved = expr("last_answer > start_time OR next_answer <= due_at")
    return (
        join_null_safe(candidates, _aggregate_by_slot(answers), _SLOT_KEY, "left")
        .filter(~is_true(is_resolved))
        .select(*call_key, "due_at", to_date("slot").alias("slot_date"))
    )
