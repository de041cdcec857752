"""Deduplicate tickets on ingestion when batches have no IDs and contain duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringtally.functions.clock import timestamp_lit
from ringtally.operators.joins import join_null_safe
from ringtally.schemas import DATE, TICKET, struct
from ringtally.sources.versioned import VersionedTable

LANDED_TICKET = struct(TICKET, arrival_date=DATE)


def landed_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ticket landing table, partitioned by arrival date."""
    return VersionedTable(spark, path, LANDED_TICKET, partition_by="arrival_date")


def land_new_tickets(tickets: DataFrame, target: VersionedTable) -> None:
    """Append the distinct tickets that are not already in ``target``.

    Duplicates have the same arrival time, so only the batch's date partitions are read, and rows
    that arrived before the batch's earliest ticket are filtered out before the join.
    """
    batch_df = tickets.selectExpr(*TICKET.names, "to_date(create_date) AS arrival_date")
    earliest_by_date = dict(
        batch_df.groupBy("arrival_date").agg(F.min("create_date")).collect()
    )
    is_candidate = col("create_date").isNull()
    if arrival_times := [time for time in earliest_by_date.values() if time]:
        is_candidate |= col("create_date") >= timestamp_lit(min(arrival_times))
    with target.revise() as revision:
        existing_df = revision.read(earliest_by_date).filter(is_candidate)
        revision.add(
            join_null_safe(batch_df.distinct(), existing_df, TICKET.names, "left_anti")
        )
