"""Entry points that run the queue and load analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ringtally.queues import concurrency, durations, service
from ringtally.sources.tables import read_tickets


def service_level_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service level and average speed of answer per inbound campaign and half hour."""
    return service.service_levels(read_tickets(spark, data_dir))


def caller_patience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each client's callers who would still be waiting after a given time."""
    return service.patience_curves(read_tickets(spark, data_dir))


def handle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles and a trimmed mean of handle time per client and direction."""
    return durations.handle_time_profile(read_tickets(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail wait time percentiles per campaign, per client and overall."""
    return durations.waiting_time_profile(read_tickets(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls (phone lines required) per client and day."""
    return concurrency.daily_peaks(read_tickets(spark, data_dir))


def queue_depth_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandonment rate and mean wait time by queue depth on arrival."""
    return concurrency.abandonment_by_depth(read_tickets(spark, data_dir))
