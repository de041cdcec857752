"""Call volume time series: daily trend, intraday pacing and hourly anomaly detection.

Calls are pre-aggregated per client and day or hour, so window partition sizes are bounded by the
date range rather than by call volume.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    make_dt_interval,
    median,
    sequence,
    try_divide,
    weekday,
)

from ringtally.functions.clock import WEEK, hourly_sequence, timestamp_lit
from ringtally.operators.calls import (
    finished_calls,
    hourly_counts,
    inbound_calls,
    with_date_hour,
)
from ringtally.operators.grid import fill_with_zeros
from ringtally.operators.time_filters import filter_between_dates, filter_on_dates


def daily_trend(measures: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute zero-filled daily calls, rolling 7-day KPIs and week-over-week change per client."""
    daily_totals = (
        measures.filter(col("call_date").between(start_date, end_date))
        .groupBy("client_id", "call_date")
        .agg(
            F.sum("total_calls").alias("calls"),
            F.sum("total_answered").alias("answered"),
        )
    )
    date_window = Window.partitionBy("client_id").orderBy("call_date")
    window_7d = date_window.rowsBetween(-6, Window.currentRow)
    calls_week_ago = lag("calls", 7).over(date_window)
    date_spine = sequence(lit(start_date), lit(end_date))
    return fill_with_zeros(
        daily_totals, ["client_id"], "call_date", date_spine
    ).withColumns(
        {
            "calls_7d": F.sum("calls").over(window_7d),
            "answer_rate_7d": try_divide(
                F.sum("answered").over(window_7d), F.sum("calls").over(window_7d)
            ),
            "week_change": try_divide(col("calls") - calls_week_ago, calls_week_ago),
        }
    )


def intraday_pacing(
    tickets: DataFrame, now: datetime | None = None, weeks: int = 4
) -> DataFrame:
    """Compare each client's cumulative hourly calls today with the same weekday in recent weeks.

    Baseline days are cut off at the same time of day, so the current partial hour is comparable.
    """
    now = now or datetime.now()
    today = now.date()
    same_weekdays = [today - weeks_ago * WEEK for weeks_ago in range(weeks + 1)]
    days_ago = datediff(lit(today), "call_date")
    hourly = (
        with_date_hour(
            filter_on_dates(finished_calls(tickets), "start_time", same_weekdays)
        )
        .filter(col("start_time") + make_dt_interval(days_ago) < timestamp_lit(now))
        .groupBy("client_id", "call_hour")
        .agg(
            count_if(days_ago == 0).alias("calls_today"),
            count_if(days_ago > 0).alias("calls_earlier"),
        )
    )
    cumulative_window = Window.partitionBy("client_id").orderBy("call_hour")
    return (
        fill_with_zeros(
            hourly, ["client_id"], "call_hour", sequence(lit(0), lit(now.hour))
        )
        .withColumn("cumulative_today", F.sum("calls_today").over(cumulative_window))
        .withColumn(
            "cumulative_usual", F.sum("calls_earlier").over(cumulative_window) / weeks
        )
        .withColumn("pace", try_divide("cumulative_today", "cumulative_usual"))
        .drop("calls_earlier")
    )


def detect_hourly_anomalies(
    tickets: DataFrame,
    start_date: date,
    end_date: date,
    threshold: float = 6.0,
    min_mad: float = 2.0,
) -> DataFrame:
    """Return the hours whose inbound volume is at least ``threshold`` MADs from the median.

    The baseline is the same client, hour of day and day type (weekday or weekend). Using the median
    and median absolute deviation (MAD) prevents outliers from masking each other, and the
    ``min_mad`` floor avoids false positives in low-volume hours.
    """
    counts = hourly_counts(
        filter_between_dates(inbound_calls(tickets), "start_time", start_date, end_date)
    )
    hourly = fill_with_zeros(
        counts, ["client_id"], "hour_start", hourly_sequence(start_date, end_date)
    )
    baseline_window = Window.partitionBy("client_id", "call_hour", "is_weekend")
    deviation = col("calls") - col("typical_calls")
    return (
        with_date_hour(hourly, "hour_start")
        .withColumn("is_weekend", weekday("call_date") >= 5)
        .withColumn("typical_calls", median("calls").over(baseline_window))
        .withColumn("spread", median(F.abs(deviation)).over(baseline_window))
        .withColumn("score", deviation / greatest("spread", lit(min_mad)))
        .filter(F.abs("score") >= threshold)
        .select(
            "client_id",
            "call_date",
            "call_hour",
            "calls",
            "typical_calls",
            "spread",
            "score",
        )
    )
