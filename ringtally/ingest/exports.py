"""Exactly-once loading of export lines into ticket, quarantine and manifest tables.

The ticket and quarantine tables are partitioned by ``part``. Each partition holds the new files
from a few consecutive loads, and the manifest maps each file to its partition. A load reads only
the active partition and those of redelivered files, so its cost does not grow with the history.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ringtally.schemas import (
    BIGINT,
    EXPORT_LINE,
    INT,
    LINE_ID,
    TEXT,
    TICKET,
    TIMESTAMP_NTZ,
    struct,
)
from ringtally.session import cached
from ringtally.sources.exports import HEADER_LINE, parse_lines
from ringtally.sources.versioned import VersionedTable

EXPORTED_TICKET = struct(LINE_ID, TICKET, part=INT)
REJECTED_LINE = struct(EXPORT_LINE, reject_reason=TEXT, part=INT)
MANIFEST = struct(
    file_name=TEXT,
    data_lines=BIGINT,
    accepted=BIGINT,
    rejected=BIGINT,
    first_start=TIMESTAMP_NTZ,
    last_start=TIMESTAMP_NTZ,
    talk_sec=BIGINT,
    part=INT,
)
LOADS_PER_PART = 8


@dataclass(frozen=True)
class ExportTables:
    """Target tables for export ingestion."""

    tickets: VersionedTable
    quarantine: VersionedTable
    manifest: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "ExportTables":
        """Return the ticket, quarantine and manifest tables under the directory ``path``."""
        return cls(
            VersionedTable(
                spark, f"{path}/tickets", EXPORTED_TICKET, "part", "file_name"
            ),
            VersionedTable(
                spark, f"{path}/quarantine", REJECTED_LINE, "part", "file_name"
            ),
            VersionedTable(spark, f"{path}/manifest", MANIFEST),
        )

    def loaded_lines(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the union of tickets and quarantined lines in ``partitions`` (default: all).

        Only quarantined lines have a non-null ``reject_reason``.
        """
        accepted_df = self.tickets.read(partitions)
        rejected_df = self.quarantine.read(partitions)
        combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        return combined_df.selectExpr(
            *LINE_ID.names, "reject_reason", *TICKET.names, "part"
        )


def load_export_lines(lines: DataFrame, tables: ExportTables) -> None:
    """Append lines that are not yet loaded and upsert the manifest rows for their files.

    Lines are deduplicated against the ticket and quarantine tables, and the manifest is recomputed
    from those tables. The load is therefore idempotent: redelivered lines add nothing, and a load
    interrupted between table writes is completed by the next one.
    """
    active_partition = tables.manifest.current().number // LOADS_PER_PART
    manifest_df = tables.manifest.read()
    batch_files_df = manifest_df.select("file_name", "part").join(
        lines.select("file_name").distinct(), "file_name", "right"
    )
    with cached(batch_files_df.fillna({"part": active_partition})) as files:
        partitions, min_file_name, max_file_name = files.selectExpr(
            "collect_set(part)", "min(file_name)", "max(file_name)"
        ).first()
        partitions = {*partitions, active_partition}
        # The range filter lets Parquet statistics skip unrelated files. The active partition is
        # recounted in full, because an interrupted load may have written lines to it that are not
        # yet recorded in the manifest.
        in_range = col("file_name").between(lit(min_file_name), lit(max_file_name))
        new_lines_df = (
            lines.filter(col("line_no") != HEADER_LINE)
            .distinct()
            .join(
                tables.loaded_lines(partitions).filter(in_range),
                LINE_ID.names,
                "left_anti",
            )
        )
        is_valid = col("reject_reason").isNull()
        with cached(parse_lines(files.join(new_lines_df, "file_name"))) as parsed_df:
            tables.tickets.append(
                parsed_df.filter(is_valid).selectExpr(*EXPORTED_TICKET.names)
            )
            tables.quarantine.append(
                parsed_df.filter(~is_valid).selectExpr(*REJECTED_LINE.names)
            )

        loaded_df = tables.loaded_lines(partitions).filter(
            in_range | (col("part") == active_partition)
        )
        with cached(_count_per_file(loaded_df, files)) as updates_df:
            unchanged_df = manifest_df.join(
                updates_df.select("file_name"), "file_name", "left_anti"
            )
            tables.manifest.replace(unchanged_df.unionByName(updates_df))


def _count_per_file(loaded_df: DataFrame, files: DataFrame) -> DataFrame:
    file_stats_df = loaded_df.groupBy("file_name", "part").agg(
        count("*").alias("data_lines"),
        count_if(col("reject_reason").isNull()).alias("accepted"),
        count("reject_reason").alias("rejected"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.sum("talk_time").alias("talk_sec"),
    )
    return files.join(file_stats_df, ["file_name", "part"], "full").fillna(0)
