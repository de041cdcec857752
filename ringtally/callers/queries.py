"""Customer analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ringtally.callers import audiences, episodes, follow_ups, reach
from ringtally.session import new_work_path
from ringtally.sources.tables import read_tickets


def repeat_call_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-call resolution per agent, based on repeat calls within three days."""
    return follow_ups.first_call_resolution(read_tickets(spark, data_dir))


def abandoned_call_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, when and how each abandoned call was recovered within a day."""
    return follow_ups.recovery_of_abandoned(read_tickets(spark, data_dir))


def typification_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcome transitions between a customer's consecutive calls within a week."""
    return follow_ups.outcome_transitions(read_tickets(spark, data_dir))


def dialer_attempt_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contact rate by dial attempt number."""
    return follow_ups.contact_rate_by_attempt(read_tickets(spark, data_dir))


def caller_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's calls into episodes, with call and agent counts."""
    return episodes.find_episodes(read_tickets(spark, data_dir))


def campaign_caller_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of a client's campaigns."""
    return audiences.audience_overlap(read_tickets(spark, data_dir))


def approx_unique_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct callers per client from daily sketches."""
    sketches = reach.sketch_table(spark, new_work_path(spark, "caller-sketches"))
    reach.store_daily_sketches(read_tickets(spark, data_dir), sketches)
    return reach.rolling_unique_callers(sketches.read())


def approx_frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (switchboards, robocallers) making at least 0.2% of all inbound calls."""
    return reach.frequent_callers(read_tickets(spark, data_dir))
