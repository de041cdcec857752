"""Handle time and wait time percentiles, which are robust to outliers such as stuck calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ringtally.operators.calls import handled_calls, queued_calls
from ringtally.operators.histogram import (
    with_cumulative_counts,
    count_by_value,
    mean_up_to_percentile,
    percentile,
)

PERCENTILES = (50, 90, 99)


def handle_time_profile(tickets: DataFrame) -> DataFrame:
    """Compute handle time percentiles, maximum and p99-trimmed mean per client and direction."""
    keys = ("client_id", "direction")
    return (
        with_cumulative_counts(
            count_by_value(handled_calls(tickets), keys, "handle_sec"), keys
        )
        .groupBy(*keys)
        .agg(
            *_count_and_percentile_aggs(),
            F.max("value").alias("max_sec"),
            mean_up_to_percentile(PERCENTILES[-1]).alias("trimmed_mean_sec"),
        )
    )


def waiting_time_profile(tickets: DataFrame) -> DataFrame:
    """Compute queue time percentiles per campaign, per client and for the whole call centre.

    Campaign histograms are rolled up to the higher levels. With whole-second values they are
    about as small as a quantile sketch, merge in parallel, and have no rank error.
    """
    hierarchy = ("client_id", "campaign_id")
    level = expr("""CASE
        WHEN grouping(client_id) = 1 THEN 'centre'
        WHEN grouping(campaign_id) = 1 THEN 'client'
        ELSE 'campaign' END""")
    histograms = (
        count_by_value(queued_calls(tickets), hierarchy, "queue_time")
        .groupingSets(
            [("value", *hierarchy[:depth]) for depth in range(3)], "value", *hierarchy
        )
        .agg(level.alias("level"), F.sum("calls").alias("calls"))
    )
    keys = ("level", *hierarchy)
    return (
        with_cumulative_counts(histograms, keys)
        .groupBy(*keys)
        .agg(*_count_and_percentile_aggs())
    )


def _count_and_percentile_aggs() -> list[Column]:
    return [
        F.sum("calls").alias("calls"),
        *(percentile(p).alias(f"p{p}_sec") for p in PERCENTILES),
    ]
