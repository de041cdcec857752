"""Alerts on high inbound abandonment over a sliding window."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from ringtally.functions.clock import MINUTE, slot_number, slot_start
from ringtally.functions.tickets import was_answered
from ringtally.operators.calls import inbound_calls
from ringtally.operators.time_filters import collect_distinct_dates
from ringtally.plans.cycle import REFRESH_INTERVAL
from ringtally.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP_NTZ, struct
from ringtally.session import cached
from ringtally.sources.versioned import Revision, VersionedTable
from ringtally.streaming.lateness import ALLOWED_LATENESS, arrived_on_time
from ringtally.streaming.runtime import for_each_batch_once

ALERT_SCHEMA = struct(
    client_id=BIGINT,
    window_start=TIMESTAMP_NTZ,
    calls=BIGINT,
    abandoned=BIGINT,
    abandonment_rate=DOUBLE,
    window_date=DATE,
)
_WINDOW_KEY = ("client_id", "window_start")


@dataclass(frozen=True)
class AlertRule:
    """Sliding window settings and alert thresholds.

    Windows slide by ``step`` and span ``steps`` steps. An alert fires when both minimums are met.
    """

    step: timedelta = 5 * MINUTE
    steps: int = 6
    min_calls: int = 5
    min_abandoned_percent: int = 30


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table for alerts or for all window counts, partitioned by window start date."""
    return VersionedTable(spark, path, ALERT_SCHEMA, partition_by="window_date")


def start_abandonment_alerts(
    tickets: DataFrame,
    windows: VersionedTable,
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
    rule: AlertRule = AlertRule(),
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a stream that maintains each client's high-abandonment windows in ``target``.

    ``windows`` stores the counts of every window. A window is evaluated whenever it receives calls,
    rather than hours later when it closes. An alert therefore appears immediately, and is updated
    or retracted if later tickets change the counts.
    """
    alert_condition = (col("calls") >= rule.min_calls) & (
        col("abandoned") * 100 >= col("calls") * rule.min_abandoned_percent
    )

    def process_batch(revision: Revision, batch_df: DataFrame) -> None:
        with cached(_count_per_window(batch_df, rule)) as batch_counts:
            dates = collect_distinct_dates(batch_counts, "window_start")
            counts = (
                revision.drop(dates)
                .select(batch_counts.columns)
                .unionByName(batch_counts)
            )
            totals = counts.groupBy(*_WINDOW_KEY).agg(
                *(F.sum(c).alias(c) for c in ("calls", "abandoned"))
            )
            derived_exprs = (
                "abandoned / calls AS abandonment_rate",
                "date(window_start) AS window_date",
            )
            write_result = revision.add(totals.selectExpr("*", *derived_exprs))
        # Commit the alerts first: if the counts then fail to commit, the batch is reprocessed.
        with target.revise() as alert_revision:
            alert_revision.drop(dates)
            alert_revision.add(revision.read_back(write_result).filter(alert_condition))

    calls = inbound_calls(tickets.filter(arrived_on_time(lateness)))
    return for_each_batch_once(calls, process_batch, windows, checkpoint, interval)


def _count_per_window(calls: DataFrame, rule: AlertRule) -> DataFrame:
    """Count calls per client and step, then explode to one row per window covering that step."""
    step_counts = calls.groupBy(
        "client_id", slot_number("start_time", rule.step).alias("step")
    ).agg(count("*").alias("calls"), count_if(~was_answered()).alias("abandoned"))
    window_start_step = explode(sequence(col("step") - (rule.steps - 1), "step"))
    return step_counts.withColumn("step", window_start_step).select(
        "client_id",
        slot_start("step", rule.step).alias("window_start"),
        "calls",
        "abandoned",
    )
