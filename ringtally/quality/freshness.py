"""Checks for late tickets missed by refreshes and for drift between the summary and the tickets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, pmod, struct

from ringtally.functions.clock import HOUR, timedelta_to_micros, to_micros
from ringtally.operators.calls import finished_calls, with_date_hour
from ringtally.operators.summary import call_measures
from ringtally.plans.cycle import REFRESH_INTERVAL


def missed_by_lookback(
    tickets: DataFrame,
    hours_back: Sequence[int] = (1, 2, 4, 8, 24, 72),
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Count the calls that arrive too late to be refreshed, per client and lookback window.

    A call is missed if it is already outside the window at the first refresh after its arrival.
    All lookback windows are evaluated in a single pass over the tickets.
    """
    arrival_micros = to_micros("create_date")
    next_refresh_micros = arrival_micros + pmod(
        -arrival_micros, lit(timedelta_to_micros(interval))
    )
    missed_conditions = {
        f"missed_{hours}": col("age") > timedelta_to_micros(hours * HOUR)
        for hours in hours_back
    }
    per_hour = (
        with_date_hour(
            finished_calls(tickets).dropna(subset=["start_time", "create_date"])
        )
        .withColumn("age", next_refresh_micros - to_micros("start_time"))
        .groupBy("client_id", "call_date", "call_hour")
        .agg(
            count("*").alias("calls"),
            *(count_if(cond).alias(name) for name, cond in missed_conditions.items()),
        )
    )
    per_lookback = [
        struct(
            lit(hours).alias("hours_back"),
            F.sum("calls").alias("calls"),
            F.sum(name).alias("missed_calls"),
            (F.sum(name) / F.sum("calls")).alias("missed_share"),
            count_if(col(name) > 0).alias("hours_affected"),
        )
        for hours, name in zip(hours_back, missed_conditions, strict=True)
    ]
    per_client = per_hour.groupBy("client_id").agg(
        array(*per_lookback).alias("lookbacks")
    )
    return per_client.select("client_id", inline("lookbacks"))


def reconcile(tickets: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare source and stored total and answered calls, with a verdict per client and hour."""
    key_cols = ("client_id", "call_date", "call_hour")

    def select_counts(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *key_cols,
            f"coalesce(total_calls, 0) AS {prefix}_calls",
            f"coalesce(total_answered, 0) AS {prefix}_answered",
        )

    count_cols = ["source_calls", "source_answered", "stored_calls", "stored_answered"]
    verdict_sql = """CASE
        WHEN stored_calls IS NULL THEN 'not_stored'
        WHEN source_calls IS NULL THEN 'no_source'
        WHEN stored_calls < source_calls THEN 'undercount'
        WHEN stored_calls > source_calls THEN 'overcount'
        WHEN stored_answered <> source_answered THEN 'answered_differs'
        ELSE 'equal' END AS verdict"""
    return (
        select_counts(call_measures(tickets), "source")
        .unionByName(select_counts(stored, "stored"), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .selectExpr("*", verdict_sql)
        .fillna(0, count_cols)
    )
