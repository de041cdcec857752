"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ringtally.quality.clients import check_client_ids
from ringtally.quality.freshness import missed_by_lookback, reconcile
from ringtally.quality.tickets import compare_answered_flags, count_rule_violations
from ringtally.sources.tables import read_clients, read_stored_summary, read_tickets


def ticket_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets that violate each data quality rule, per client."""
    return count_rule_violations(read_tickets(spark, data_dir))


def answered_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the platform's answered flag with the answered condition used for call counts."""
    return compare_answered_flags(read_tickets(spark, data_dir))


def client_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, unused and duplicate client IDs, and how duplicates inflate the loads."""
    return check_client_ids(
        read_tickets(spark, data_dir), read_clients(spark, data_dir)
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving tickets that the refresh misses for several lookback windows."""
    return missed_by_lookback(read_tickets(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored summary against the tickets, per client and hour."""
    return reconcile(
        read_tickets(spark, data_dir), read_stored_summary(spark, data_dir)
    )
