"""Maintain a ticket state table from a CDC feed with duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ringtally.functions.tickets import DELETE_OP
from ringtally.operators.hours import Hours
from ringtally.operators.id_ranges import build_range_filter
from ringtally.schemas import DATE, TICKET, TICKET_CHANGE, struct
from ringtally.session import cached
from ringtally.sources.versioned import Revision, VersionedTable

TICKET_STATE = struct(TICKET_CHANGE, call_date=DATE)


def ticket_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest change per ticket, partitioned by call date.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted ticket.
    """
    return VersionedTable(
        spark, path, TICKET_STATE, partition_by="call_date", sort_by="ticket_id"
    )


def get_active_tickets(states: DataFrame) -> DataFrame:
    """Return the tickets whose latest change is not a delete."""
    active_df = states.filter(col("op") != DELETE_OP)
    return active_df.selectExpr(
        "ticket_id", "change_id", "changed_at", *TICKET.names, "call_date"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ID for each ticket. Also supports streaming DataFrames.

    Uses an aggregate instead of a window, so changes are partially aggregated before the shuffle.
    """
    value_columns = ", ".join(name for name in changes.columns if name != "ticket_id")
    latest = expr(f"max_by(struct({value_columns}), change_id) AS latest")
    return changes.groupBy("ticket_id").agg(latest).select("ticket_id", "latest.*")


def apply_changes(revision: Revision, changes: DataFrame) -> Hours:
    """Upsert ``changes`` into a ticket state table and return the affected hours, old and new.

    The lookup of stored versions reads three narrow columns, limited to the batch's ID ranges. Only
    the date partitions of the affected hours are read in full and rewritten. Changes that are not
    newer than the stored version are ignored.
    """
    # For a small batch, this semi join filters the table without shuffling it.
    stored_df = (
        revision.read()
        .filter(build_range_filter(changes, "ticket_id"))
        .join(changes.select("ticket_id").distinct(), "ticket_id", "left_semi")
        .selectExpr(
            "ticket_id", "change_id AS stored_change", "start_time AS stored_start"
        )
    )
    # Keep each tombstone on its ticket's date; otherwise all deletes would skew into one partition.
    partition_time = expr(f"if(op = '{DELETE_OP}', stored_start, start_time)")
    updates_df = (
        get_latest_changes(changes)
        .join(stored_df, "ticket_id", "left")
        .filter("stored_change IS NULL OR change_id > stored_change")
        .withColumn("start_time", partition_time)
    )
    with cached(updates_df):
        old_starts_df = updates_df.filter("stored_change IS NOT NULL").select(
            "stored_start"
        )
        affected_hours = Hours.of(updates_df.select("start_time").union(old_starts_df))
        if affected_hours.members:
            unchanged_df = revision.drop(affected_hours.dates).join(
                updates_df, "ticket_id", "left_anti"
            )
            changed_df = updates_df.selectExpr(
                *TICKET_CHANGE.names, "to_date(start_time) AS call_date"
            )
            revision.add(unchanged_df.unionByName(changed_df))
    return affected_hours


def merge_changes(changes: DataFrame, target: VersionedTable) -> None:
    """Atomically merge one batch of changes into ``target``."""
    with target.revise() as revision:
        apply_changes(revision, changes)
