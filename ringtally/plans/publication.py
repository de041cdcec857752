"""Publish the current summary snapshot at a stable path and table name for dashboard tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from ringtally.functions.ranges import ALL_RANGES
from ringtally.sources.published import PublishedFolder
from ringtally.sources.versioned import VersionedTable


class Publication:
    """A plain Parquet copy of a summary table at ``path``, optionally cataloged as ``name``."""

    def __init__(self, summary: VersionedTable, path: str, name: str | None = None):
        self.folder = PublishedFolder(summary.spark, path, summary.schema, "call_date")
        self._summary = summary
        self._name = name

    def publish(self) -> None:
        """Sync the copy after a load, or resume an interrupted publication."""
        self.folder.mirror(self._summary)
        if self._name:
            self.folder.register(self._name)


def control_totals(summary: DataFrame) -> DataFrame:
    """Return row and call counts per client and hour for consumers to reconcile against."""
    range_cols = [r.column for r in ALL_RANGES if r.column in summary.columns]
    call_count_cols = ("total_calls", "total_answered", "total_unanswered")
    return summary.groupBy("client_id", "call_date", "call_hour").agg(
        count("*").alias("summary_rows"),
        *(F.sum(zeroifnull(name)).alias(name) for name in call_count_cols),
        F.sum(sum(map(zeroifnull, range_cols))).alias("abandoned"),
    )
