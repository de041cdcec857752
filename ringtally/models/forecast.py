"""Forecast each client's hourly inbound call volume for one week.

Each hour of the week has only a few historical observations, so its mean is noisy. It is blended
with two smoother estimates: the product of the client's weekday and hour-of-day profiles, and the
same product for the whole call centre, scaled to the client's volume. The blend weights are fitted
to leave-one-week-out predictions of the historical weeks.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from ringtally.functions.clock import (
    DAY,
    WEEK,
    hourly_sequence,
    timestamp_lit,
    week_start,
)
from ringtally.functions.numeric import clamp_non_negative
from ringtally.models.evaluation import Evaluation, evaluate
from ringtally.operators.calls import hourly_counts, inbound_calls
from ringtally.operators.grid import fill_with_zeros
from ringtally.operators.joins import join_null_safe
from ringtally.operators.time_filters import filter_between_dates
from ringtally.session import truncate_lineage

_SMOOTH_ESTIMATES = ("client_pattern", "centre_pattern")


def forecast_week(
    tickets: DataFrame, monday: date, history_weeks: int = 5
) -> DataFrame:
    """Forecast hourly calls for the week starting ``monday``, for each client with recent calls.

    ``baseline_calls`` is the mean for the same weekday and hour over the preceding
    ``history_weeks``. Tickets from ``monday`` onward are not read.
    """
    if monday.weekday() or history_weeks < 2:
        raise ValueError(
            "a forecast starts on a Monday and needs at least two weeks of history"
        )
    history_start = monday - history_weeks * WEEK
    history = _count_hourly_inbound_calls(tickets, history_start, monday - DAY)
    hours = hourly_sequence(history_start, monday + 6 * DAY)
    is_past = col("hour_start") < timestamp_lit(monday)
    grid = fill_with_zeros(history, ["client_id"], "hour_start", hours)
    estimates = truncate_lineage(
        _with_estimates(grid, history_weeks - is_past.cast("int"))
    )
    forecast = clamp_non_negative(_least_squares_blend(estimates.filter(is_past)))
    return estimates.filter(~is_past).select(
        "client_id", "hour_start", "baseline_calls", forecast.alias("forecast_calls")
    )


def with_actual_calls(
    forecast: DataFrame, tickets: DataFrame, monday: date
) -> DataFrame:
    """Join the week's actual hourly call counts to the forecast, using 0 for hours without calls."""
    actual = _count_hourly_inbound_calls(tickets, monday, monday + 6 * DAY)
    return join_null_safe(forecast, actual, ["client_id", "hour_start"], "left").select(
        "client_id",
        "hour_start",
        zeroifnull("calls").alias("actual_calls"),
        "baseline_calls",
        "forecast_calls",
    )


def evaluate_forecast(forecast_with_actuals: DataFrame) -> Evaluation:
    """Compute the mean squared error of the forecast and the baseline against actual calls."""
    errors = (
        (col(n) - col("actual_calls")) ** 2
        for n in ("forecast_calls", "baseline_calls")
    )
    return evaluate(forecast_with_actuals, "call volume mean squared error", *errors)


def _count_hourly_inbound_calls(
    tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    return hourly_counts(
        filter_between_dates(inbound_calls(tickets), "start_time", start_date, end_date)
    )


def _with_estimates(grid: DataFrame, num_other_weeks: Column) -> DataFrame:
    """Add the leave-one-week-out baseline, client and call centre estimates for each hour."""
    weekday = F.weekday("hour_start")
    hour = F.hour("hour_start")
    groupings = {"all_calls": (), "weekday_calls": (weekday,), "hour_calls": (hour,)}
    hourly_df = grid.withColumns(
        {
            "baseline_calls": _sum_calls_in_other_weeks(weekday, hour)
            / num_other_weeks,
            **{
                name: _sum_calls_in_other_weeks(*keys)
                for name, keys in groupings.items()
            },
        }
    )
    share = expr(
        "zeroifnull(try_divide(double(weekday_calls) * hour_calls, pow(all_calls, 2)))"
    )
    centre_totals = hourly_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in groupings)
    )
    weekly_calls = col("all_calls") / num_other_weeks
    return hourly_df.join(
        centre_totals.select("hour_start", share.alias("centre")), "hour_start"
    ).withColumns(
        {
            "client_pattern": weekly_calls * share,
            "centre_pattern": weekly_calls * col("centre"),
        }
    )


def _sum_calls_in_other_weeks(*partition_cols: Column) -> Column:
    """Sum calls per client and ``partition_cols``, excluding the current row's week."""
    all_weeks_window = Window.partitionBy("client_id", *partition_cols)
    same_week_window = Window.partitionBy(
        "client_id", *partition_cols, week_start("hour_start")
    )
    return F.sum("calls").over(all_weeks_window) - F.sum("calls").over(same_week_window)


def _least_squares_blend(history: DataFrame) -> Column:
    """Blend the estimates by least squares on ``history``. Weights sum to 1, preserving the total."""
    baseline = col("baseline_calls")
    deltas = [col(name) - baseline for name in _SMOOTH_ESTIMATES]
    terms = [*deltas, col("calls") - baseline]
    sums = history.agg(
        *(zeroifnull(F.sum(delta * term)) for delta in deltas for term in terms)
    ).first()
    normal_equations = np.array(sums).reshape(len(deltas), len(terms))
    weights, *_ = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-6
    )
    return sum(
        (float(w) * delta for w, delta in zip(weights, deltas, strict=True)), baseline
    )
