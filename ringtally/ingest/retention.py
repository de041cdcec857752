"""Erase PII (customer numbers and agent notes) from tickets past their retention period.

No summary metric depends on either column, so erasure does not affect the summary.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from ringtally.functions.clock import get_lookback_start, timestamp_lit
from ringtally.functions.numeric import is_true
from ringtally.schemas import BOOLEAN, DATE, TICKET, struct
from ringtally.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RETENTION_DAYS = 30
PII_COLUMNS = ("source_number", "typification_desc")
RETAINED_TICKET = struct(TICKET, erased=BOOLEAN, ticket_date=DATE)
_TICKET_TIME_SQL = "coalesce(start_time, create_date)"


@dataclass(frozen=True)
class ErasureReport:
    """The number of tickets erased by a run, and the paths that may still contain their PII.

    ``left_to_remove`` lists superseded directories written by earlier runs. Erasure is complete
    only once they are deleted, and this library only deletes data it wrote in the same run.
    """

    tickets_erased: int
    left_to_remove: list[str]


def retained_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a ticket table with an ``erased`` flag, partitioned by retention start date."""
    return VersionedTable(spark, path, RETAINED_TICKET, partition_by="ticket_date")


def to_retained_schema(tickets: DataFrame) -> DataFrame:
    """Convert tickets to the :func:`retained_table` schema, with ``erased`` set to false."""
    ticket_date_sql = f"to_date({_TICKET_TIME_SQL}) AS ticket_date"
    return tickets.selectExpr(*TICKET.names, "false AS erased", ticket_date_sql)


def erase_expired(
    table: VersionedTable,
    now: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
) -> ErasureReport:
    """Null out the PII columns of expired tickets in any date-partitioned ticket table.

    Age is measured from the start time, falling back to the arrival time; a ticket with neither is
    expired. Only partitions with newly expired tickets are rewritten, in one atomic commit.
    """
    is_expired = ~is_true(
        expr(_TICKET_TIME_SQL)
        >= timestamp_lit(get_lookback_start(now, days=retention_days))
    )
    redactions = {name: when(~is_expired, col(name)) for name in PII_COLUMNS}
    not_erased = coalesce(*PII_COLUMNS).isNotNull()
    if "erased" in table.schema.names:
        not_erased, redactions["erased"] = ~col("erased"), col("erased") | is_expired

    with table.revise() as revision:
        partition = col(table.partition_by).cast("string")
        expired_counts = dict(
            revision.read()
            .filter(not_erased & is_expired)
            .groupBy(partition)
            .count()
            .collect()
        )
        revision.retain(expired_counts, lambda df: df.withColumns(redactions))
    table.free(keep_versions=1)
    report = ErasureReport(sum(expired_counts.values()), table.superseded_paths())
    log.info("erased %d tickets", report.tickets_erased)
    if report.left_to_remove:
        log.warning(
            "%d superseded folders are still to be removed", len(report.left_to_remove)
        )
    return report
