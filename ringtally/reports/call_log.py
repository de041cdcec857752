"""Daily report on the simple call log. Column names are in Spanish to match the source."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, to_date

from ringtally.functions.clock import get_lookback_start
from ringtally.functions.numeric import integer_mean
from ringtally.operators.time_filters import filter_since

DAYS_BACK = 30
# Value of the `estado` column for an answered call.
ANSWERED_STATUS = "contestada"


def daily_figures(call_log: DataFrame) -> DataFrame:
    """Aggregate calls, answered calls and mean whole-second duration by date (batch or stream)."""
    return (
        call_log.filter(col("fecha").isNotNull())
        .groupBy(to_date("fecha").alias("fecha_llamada"))
        .agg(
            count("*").alias("total_llamadas"),
            count_if(col("estado") == ANSWERED_STATUS).alias("llamadas_contestadas"),
            integer_mean("sum(duracion_segundos)", "count(duracion_segundos)").alias(
                "duracion_promedio"
            ),
        )
    )


def sort_newest_first(daily_metrics: DataFrame) -> DataFrame:
    """Sort daily metrics by date descending, the report's display order."""
    return daily_metrics.orderBy(desc("fecha_llamada"))


def recent_daily_figures(
    call_log: DataFrame, now: datetime | None = None, days_back: int = DAYS_BACK
) -> DataFrame:
    """Return daily metrics from ``days_back`` days before ``now``. The oldest day is partial."""
    return sort_newest_first(
        daily_figures(
            filter_since(call_log, "fecha", get_lookback_start(now, days=days_back))
        )
    )
