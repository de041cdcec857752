"""Time filters that enable partition pruning.

Spark's Parquet reader does not skip row groups for a filter on a TIMESTAMP_NTZ column, even though
the plan lists it as pushed down. Only pruning date partitions reduces the scan, and Spark does not
derive a date filter from a timestamp filter. These functions therefore also filter on the
timestamp's corresponding date column when the DataFrame has one.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame

from ringtally.schemas import DATE_COLUMN_BY_TIME_COLUMN


def filter_since(df: DataFrame, time_col: str, cutoff: date | datetime) -> DataFrame:
    """Return rows where ``time_col`` is at or after ``cutoff``, with no upper bound."""
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff}'"
    return df.filter(
        f"{time_col} >= {cutoff_sql} AND {date_sql_expr(df, time_col)} >= to_date({cutoff_sql})"
    )


def before(df: DataFrame, time_col: str, day: date) -> DataFrame:
    """Return rows where ``time_col`` is before ``day``."""
    return df.filter(f"{date_sql_expr(df, time_col)} < DATE '{day}'")


def filter_between_dates(
    df: DataFrame, time_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return rows where ``time_col`` falls between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(
        f"{date_sql_expr(df, time_col)} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def filter_on_dates(
    df: DataFrame, time_col: str, dates: Collection[date | None]
) -> DataFrame:
    """Return rows where ``time_col`` falls on one of ``dates``; None matches null timestamps."""
    date_expr = date_sql_expr(df, time_col)
    literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    predicate = f"{date_expr} IN ({literals})" if literals else "false"
    return df.filter(
        f"{predicate} OR {date_expr} IS NULL" if None in dates else predicate
    )


def collect_distinct_dates(df: DataFrame, time_col: str) -> set[str | None]:
    """Collect the distinct dates of ``time_col``, formatted as date partition values.

    They are returned as strings because a window around a placeholder timestamp can start before
    year 1, the earliest that Python supports.
    """
    return {
        day
        for (day,) in df.selectExpr(f"string(to_date({time_col}))").distinct().collect()
    }


def date_sql_expr(df: DataFrame, time_col: str) -> str:
    """Return SQL for the date of ``time_col``, using its date column if ``df`` has one."""
    return (
        DATE_COLUMN_BY_TIME_COLUMN[time_col]
        if DATE_COLUMN_BY_TIME_COLUMN.get(time_col) in df.columns
        else f"to_date({time_col})"
    )
