"""Load metrics and the audit log that persists them."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ringtally.sources.files import Folder


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a single load."""

    run_name: str
    # Tickets of any status, each counted once per account of its client.
    rows_read: int = 0
    summary_rows: int = 0
    rows_deleted: int = 0
    rows_inserted: int = 0
    rows_after: int = 0
    skipped: bool = False
    # Durations that overflow decimal(10,2). They are still included in the averages.
    oversized_values: int = 0


_RUN_RECORD_SCHEMA = (
    "run_name string, rows_read bigint, summary_rows bigint, rows_deleted bigint, "
    "rows_inserted bigint, rows_after bigint, skipped boolean, oversized_values bigint"
)


class RunLog:
    """An audit log stored as a directory with one JSON record per completed run."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def record(self, report: LoadReport) -> None:
        """Write the report to the log. Its run name must be unique and a valid file name."""
        self._folder.create_json(f"{report.run_name}.json", asdict(report))

    def has(self, run_name: str) -> bool:
        """Return whether the run is logged as completed."""
        return self._folder.contains(f"{run_name}.json")

    def read(self) -> DataFrame:
        """Read the log as a DataFrame with one row per run."""
        if not self._folder.last("*.json"):
            return self._spark.createDataFrame([], _RUN_RECORD_SCHEMA)
        return self._spark.read.schema(_RUN_RECORD_SCHEMA).json(self._folder.path)
