"""Live counts of queued, dialing and in-progress calls per client."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from ringtally.functions.clock import HOUR, SECOND, timestamp_lit
from ringtally.functions.tickets import DELETE_OP, IN_PROGRESS
from ringtally.ingest.changes import get_latest_changes
from ringtally.schemas import (
    BIGINT,
    TICKET_CHANGE,
    TIMESTAMP_NTZ,
    struct,
    select_fields,
)
from ringtally.session import ROCKSDB_STATE_SETTINGS, overridden, staged
from ringtally.sources.versioned import VersionedTable
from ringtally.streaming.runtime import for_each_batch

# Maps each wallboard count column to the ticket status it counts.
OPEN_STATUSES = {"queued": "QUEUED", "dialing": "DIALING", "in_progress": IN_PROGRESS}
STUCK_THRESHOLD = 2 * HOUR

OPEN_TICKET_SCHEMA = select_fields(
    TICKET_CHANGE, "ticket_id", "client_id", "status", "start_time", "changed_at"
)
STATUS_CHANGE_SCHEMA = select_fields(
    TICKET_CHANGE, "change_id", "op", *OPEN_TICKET_SCHEMA.names
)
WALLBOARD_SCHEMA = struct(
    client_id=BIGINT,
    **dict.fromkeys(OPEN_STATUSES, BIGINT),
    oldest_start=TIMESTAMP_NTZ,
    stuck=BIGINT,
)


def start_wallboard(
    changes: DataFrame,
    open_tickets: VersionedTable,
    board: VersionedTable,
    checkpoint: str,
    interval: timedelta | None = 30 * SECOND,
    now: datetime | None = None,
) -> StreamingQuery:
    """Maintain the :data:`OPEN_TICKET_SCHEMA` and :data:`WALLBOARD_SCHEMA` tables from a CDC feed.

    Changes may arrive out of order, so the state stores every ticket's latest change id, and the
    other columns only while the ticket is open. The state store is always RocksDB, regardless of
    the session configuration. Each batch processes only its changes and the open tickets. If
    ``now`` is omitted, each batch uses the current time.
    """
    is_open = (col("op") != DELETE_OP) & col("status").isin(*OPEN_STATUSES.values())
    open_struct = when(is_open, F.struct(*OPEN_TICKET_SCHEMA.names)).alias("open")

    def process_batch(batch_df: DataFrame) -> None:
        with staged(board.spark, batch_df) as changed:
            unchanged = open_tickets.read().join(changed, "ticket_id", "left_anti")
            upserts = changed.filter("open IS NOT NULL").select("open.*")
            open_tickets.replace(unchanged.unionByName(upserts))
        board.replace(count_open_tickets(open_tickets.read(), now or datetime.now()))

    latest_changes = get_latest_changes(
        changes.select("ticket_id", "change_id", open_struct)
    )
    with overridden(changes.sparkSession, ROCKSDB_STATE_SETTINGS):
        return for_each_batch(latest_changes, process_batch, checkpoint, interval)


def count_open_tickets(open_tickets: DataFrame, now: datetime) -> DataFrame:
    """Return each client's open ticket counts by status, oldest start and stuck ticket count."""
    return open_tickets.groupBy("client_id").agg(
        *(
            count_if(col("status") == status).alias(c)
            for c, status in OPEN_STATUSES.items()
        ),
        F.min("start_time").alias("oldest_start"),
        count_if(col("changed_at") < timestamp_lit(now - STUCK_THRESHOLD)).alias(
            "stuck"
        ),
    )
