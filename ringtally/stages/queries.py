"""Queries that run each stage of the loads and the daily report in isolation on a data directory.

They call the same operators as the jobs, so their output matches the jobs' intermediate data. The
one exception is ``decimal_seconds``, which shows values that the loads only count as oversized.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from ringtally.functions.clock import get_lookback_start, timestamp_lit
from ringtally.functions.numeric import as_decimal_seconds
from ringtally.functions.ranges import COARSE_RANGES, FINE_RANGES
from ringtally.functions.tickets import after_call_work, handle_time
from ringtally.operators import calls
from ringtally.operators.clients import join_accounts
from ringtally.operators.joins import drop_matching_summary_rows
from ringtally.operators.summary import hourly_summary
from ringtally.operators.time_filters import filter_since
from ringtally.periods import AS_OF
from ringtally.plans import loads
from ringtally.plans.queries import IDLE_TIME, copy_of_stored_summary
from ringtally.reports.call_log import DAYS_BACK, daily_figures, sort_newest_first
from ringtally.schemas import COARSE_SUMMARY, STORED_SUMMARY, SUMMARY_KEY
from ringtally.sources.tables import (
    read_call_log,
    read_clients,
    read_stored_summary,
    read_tickets,
)


def answer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets with answered and unanswered flags."""
    return calls.with_answer_flags(read_tickets(spark, data_dir))


def enrich_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets joined with their client name, one row per matching account."""
    return join_accounts(read_tickets(spark, data_dir), read_clients(spark, data_dir))


def exclude_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets of finished calls, which are the ones included in the summary."""
    return calls.finished_calls(read_tickets(spark, data_dir))


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets with agent and campaign names normalized for the summary key."""
    return calls.with_normalized_labels(read_tickets(spark, data_dir))


def call_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets with the date and hour used for aggregation."""
    return calls.with_date_hour(read_tickets(spark, data_dir))


def handle_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets with their handle time."""
    return read_tickets(spark, data_dir).withColumn("handle_sec", handle_time())


def decimal_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets with handle and after-call time as decimal(10,2), null on overflow."""
    durations = {"handle_sec": handle_time(), "acw_sec": after_call_work()}
    decimal_cols = {
        name: as_decimal_seconds(seconds) for name, seconds in durations.items()
    }
    return read_tickets(spark, data_dir).withColumns(decimal_cols)


def lookback_hours(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the tickets in the incremental load's lookback window."""
    cutoff = get_lookback_start(now, hours=loads.HOURS_BACK)
    return filter_since(read_tickets(spark, data_dir), "start_time", cutoff)


def lookback_days(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the call log rows in the daily report's lookback window."""
    return filter_since(
        read_call_log(spark, data_dir), "fecha", get_lookback_start(now, days=DAYS_BACK)
    )


def lookback_cutoff(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the incremental load's cutoff and each client's ticket counts before and since it."""
    cutoff = timestamp_lit(get_lookback_start(now, hours=loads.HOURS_BACK))
    by_client = read_tickets(spark, data_dir).groupBy("client_id")
    return by_client.agg(
        cutoff.alias("cutoff"),
        count_if(col("start_time") < cutoff).alias("tickets_before"),
        count_if(col("start_time") >= cutoff).alias("tickets_since"),
    )


def hourly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count per summary key."""
    return _select_summary_columns(spark, data_dir, ["total_calls"])


def answered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answered and unanswered call counts per summary key."""
    return _select_summary_columns(
        spark, data_dir, ["total_answered", "total_unanswered"]
    )


def abandon_buckets_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unanswered call counts in the 14 fine time buckets per summary key."""
    return _select_summary_columns(
        spark, data_dir, (bucket.column for bucket in FINE_RANGES)
    )


def abandon_buckets_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unanswered call counts in the 8 coarse time buckets per summary key."""
    return _select_summary_columns(
        spark, data_dir, (bucket.column for bucket in COARSE_RANGES)
    )


def avg_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average handle time per summary key."""
    return _select_summary_columns(spark, data_dir, ["avg_handle_time_sec"])


def avg_after_call_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average after-call work time per summary key."""
    return _select_summary_columns(spark, data_dir, ["avg_after_call_work_sec"])


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and answered call counts for each day in the call log."""
    return daily_figures(read_call_log(spark, data_dir)).drop("duracion_promedio")


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average duration in whole seconds for each day in the call log."""
    daily_df = daily_figures(read_call_log(spark, data_dir))
    return daily_df.select("fecha_llamada", "duracion_promedio")


def newest_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call log's daily metrics, sorted by date descending."""
    return sort_newest_first(daily_figures(read_call_log(spark, data_dir)))


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary rows that remain after the incremental load's delete step."""
    stored_df = read_stored_summary(spark, data_dir)
    return drop_matching_summary_rows(
        stored_df, _incremental_summary_rows(spark, data_dir), null_safe=False
    )


def summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after appending the incremental rows without deleting any."""
    target = copy_of_stored_summary(spark, data_dir)
    target.append(_incremental_summary_rows(spark, data_dir))
    return target.read()


def summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after a null-safe upsert of the incremental rows."""
    target = copy_of_stored_summary(spark, data_dir)
    loads.upsert_summary(_incremental_summary_rows(spark, data_dir), target)
    return target.read()


def summary_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after a full load overwrites it."""
    target = copy_of_stored_summary(spark, data_dir)
    loads.full_load(
        read_tickets(spark, data_dir), read_clients(spark, data_dir), target
    )
    return target.read()


def empty_window_guard(
    spark: SparkSession, data_dir: str, now: datetime = IDLE_TIME
) -> DataFrame:
    """Return the stored summary after an incremental load with an empty lookback window."""
    target = copy_of_stored_summary(spark, data_dir)
    tickets = read_tickets(spark, data_dir)
    clients = read_clients(spark, data_dir)
    loads.incremental_load(tickets, clients, target, now)
    return target.read()


def _select_summary_columns(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    tickets = read_tickets(spark, data_dir)
    clients = read_clients(spark, data_dir)
    return hourly_summary(tickets, clients, STORED_SUMMARY).select(
        *SUMMARY_KEY, *columns
    )


def _incremental_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    recent_tickets = lookback_hours(spark, data_dir)
    return hourly_summary(recent_tickets, read_clients(spark, data_dir), COARSE_SUMMARY)
