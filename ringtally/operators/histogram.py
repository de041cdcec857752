"""Exact percentiles of low-cardinality integers, such as durations in seconds.

Calls are first counted per value. The resulting histogram benefits from map-side aggregation and
can be rolled up to any coarser grouping. Its size depends on the number of distinct values rather
than the number of calls, so windows over it stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ringtally.functions.numeric import ColumnOrName, as_column


def count_by_value(
    calls: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Build a histogram with the number of ``calls`` per group and ``value``."""
    return calls.groupBy(*keys, as_column(value).alias("value")).agg(
        count("*").alias("calls")
    )


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the inclusive running total ``calls_up_to`` and the group total ``all_calls``."""
    running_window = Window.partitionBy(*keys).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "calls_up_to": F.sum("calls").over(running_window),
            "all_calls": F.sum("calls").over(full_window),
        }
    )


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile, as an aggregate over a cumulative histogram."""
    return expr(f"min(value) FILTER (WHERE calls_up_to * 100 >= all_calls * {percent})")


def mean_up_to_percentile(percent: int) -> Column:
    """Return the mean of values at or below :func:`percentile`, over a cumulative histogram."""
    filter_clause = (
        f"FILTER (WHERE (calls_up_to - calls) * 100 < all_calls * {percent})"
    )
    return expr(
        f"sum(double(value) * calls) {filter_clause} / sum(calls) {filter_clause}"
    )
