"""Operational KPIs by agent, campaign, client and hour.

Every report takes ``measures``: either ``call_measures(tickets)`` or, far cheaper, a stored summary
with the additive schema. Both give the same results, and averages weight all calls equally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from ringtally.functions.ranges import FINE_RANGES, AbandonRange
from ringtally.functions.tickets import has_agent
from ringtally.operators.clients import with_client_name
from ringtally.operators.summary import measure_sums, roll_up

CAMPAIGN_KEY = ("client_id", "campaign_name", "direction")

_KPIS = (
    "total_calls",
    "total_answered",
    "total_answered / total_calls AS answer_rate",
    "try_divide(handle_time_sum, handle_time_count) AS avg_handle_time_sec",
    "try_divide(acw_sum, acw_count) AS avg_after_call_work_sec",
)
_ABANDONMENT_RATE = "total_unanswered / total_calls AS abandonment_rate"


def kpis_by_agent(measures: DataFrame) -> DataFrame:
    """Compute volume, answer rate, mean handle and ACW time and active days per agent ID/name."""
    agent_keys = ("agent_id", "agent_name")
    daily_totals = roll_up(measures.filter(has_agent()), [*agent_keys, "call_date"])
    return (
        daily_totals.groupBy(*agent_keys)
        .agg(*measure_sums(daily_totals), count("call_date").alias("days_active"))
        .selectExpr(*agent_keys, *_KPIS, "days_active")
    )


def kpis_by(measures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute volume, answer and abandonment rates, and mean handle and ACW time per group."""
    return roll_up(measures, by).selectExpr(*by, *_KPIS, _ABANDONMENT_RATE)


def kpis_by_client_day(measures: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the :func:`kpis_by` metrics per client and day, enriched with the client name."""
    daily = with_client_name(roll_up(measures, ["client_id", "call_date"]), clients)
    return daily.selectExpr(
        "client_id", "call_date", "client_name", *_KPIS, _ABANDONMENT_RATE
    )


def drilldown(measures: DataFrame) -> DataFrame:
    """Roll up KPIs at the centre, client, campaign and agent levels, by month and overall."""
    hierarchy = ("client_id", "campaign_name", "agent_id")
    month = trunc("call_date", "month").alias("month")
    # Pre-aggregate to the finest grain so the eight grouping sets expand totals, not call rows.
    base_totals = roll_up(
        measures.filter(col("call_date").isNotNull()), [month, *hierarchy]
    )
    sets = [
        (*period, *hierarchy[:depth])
        for period in ((), ("month",))
        for depth in range(4)
    ]
    level = expr("""CASE
        WHEN grouping(client_id) = 1 THEN 'centre'
        WHEN grouping(campaign_name) = 1 THEN 'client'
        WHEN grouping(agent_id) = 1 THEN 'campaign'
        ELSE 'agent' END""")
    return (
        base_totals.groupingSets(sets, "month", *hierarchy)
        .agg(level.alias("level"), *measure_sums(base_totals))
        .selectExpr(
            "level",
            "coalesce(left(string(month), 7), 'all') AS period",
            *hierarchy,
            *_KPIS,
        )
    )


def abandonment_by_range(
    measures: DataFrame,
    by: Sequence[str] = CAMPAIGN_KEY,
    ranges: Sequence[AbandonRange] = FINE_RANGES,
) -> DataFrame:
    """Count abandoned calls per group and time range, with shares of total and unanswered calls."""
    count_cols = [col(bucket.column).alias(bucket.name) for bucket in ranges]
    return (
        roll_up(measures, by)
        .unpivot(
            [*by, "total_calls", "total_unanswered"],
            count_cols,
            "time_range",
            "abandoned",
        )
        .selectExpr(
            *by,
            "time_range",
            "abandoned",
            "abandoned / total_calls AS share_of_calls",
            "try_divide(abandoned, total_unanswered) AS share_of_unanswered",
        )
    )


def calls_by_hour(
    measures: DataFrame, by: Sequence[str] = ("client_id", "direction")
) -> DataFrame:
    """Count calls per group and hour of day, with each hour's share of the group total."""
    share = col("total_calls") / F.sum("total_calls").over(Window.partitionBy(*by))
    return roll_up(measures, [*by, "call_hour"]).select(
        *by,
        "call_hour",
        "total_calls",
        "total_answered",
        "total_unanswered",
        share.alias("share_of_calls"),
    )
