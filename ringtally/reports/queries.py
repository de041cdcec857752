"""Entry points that run the dashboard reports against a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringtally.operators.summary import call_measures
from ringtally.periods import AS_OF, FIRST_DAY, LAST_FULL_DAY
from ringtally.reports import call_log, extract, kpis, outcomes, trends
from ringtally.session import new_work_path
from ringtally.sources.tables import read_call_log, read_clients, read_tickets


def daily_call_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    days_back: int = call_log.DAYS_BACK,
) -> DataFrame:
    """Return calls, answered calls and mean duration for each recent day, newest first."""
    return call_log.recent_daily_figures(read_call_log(spark, data_dir), now, days_back)


def abandonment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of time to abandonment per client, campaign and direction."""
    return kpis.abandonment_by_range(_read_call_measures(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each client's calls by hour of day."""
    return kpis.calls_by_hour(_read_call_measures(spark, data_dir))


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call volume, answer rate, handle time and after-call work per agent."""
    return kpis.kpis_by_agent(_read_call_measures(spark, data_dir))


def campaign_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call volume, rates and averages per client, campaign and direction."""
    return kpis.kpis_by(_read_call_measures(spark, data_dir), kpis.CAMPAIGN_KEY)


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call volume, rates and averages per client and day, with the client name."""
    return kpis.kpis_by_client_day(
        _read_call_measures(spark, data_dir), read_clients(spark, data_dir)
    )


def kpi_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI totals at every level from centre to agent, by month and overall."""
    return kpis.drilldown(_read_call_measures(spark, data_dir))


def daily_kpi_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = AS_OF.date(),
) -> DataFrame:
    """Return zero-filled daily volume, 7-day answer rate and week-over-week change per client."""
    return trends.daily_trend(
        _read_call_measures(spark, data_dir), start_date, end_date
    )


def intraday_pace(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare each client's call volume so far today with the same weekday in recent weeks."""
    return trends.intraday_pacing(read_tickets(spark, data_dir), now)


def hourly_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Return the hours in which a client's inbound call volume was anomalously high or low."""
    return trends.detect_hourly_anomalies(
        read_tickets(spark, data_dir), start_date, end_date
    )


def typification_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each client's call outcomes by frequency, with cumulative shares."""
    return outcomes.rank_outcomes(read_tickets(spark, data_dir))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily campaign metrics to CSV and read the files back."""
    target = extract.extract_table(spark, new_work_path(spark, "extract"))
    extract.export_daily_figures(
        _read_call_measures(spark, data_dir), read_clients(spark, data_dir), target
    )
    return target.read()


def _read_call_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_measures(read_tickets(spark, data_dir))
