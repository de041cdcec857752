"""Build one hourly summary from the ticket tables of multiple phone platforms."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ringtally.operators.clients import scale_by_account_count
from ringtally.operators.summary import (
    SUMMARY_INPUTS,
    call_measures,
    finalize_summary,
    measure_sums,
)
from ringtally.plans.loads import summary_table
from ringtally.schemas import BIGINT, FINE_SUMMARY, SUMMARY_KEY, struct
from ringtally.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MultiSourceLoadReport:
    """Counts of tickets read per source (of any status) and of summary rows written."""

    tickets_read: dict[str, int]
    rows_inserted: int


def combined_table(
    spark: SparkSession, path: str, sources: Collection[str]
) -> VersionedTable:
    """Return a summary table that also breaks ``total_calls`` down into ``<source>_calls``."""
    if not sources or not all(
        name.isidentifier() and name != "total" for name in sources
    ):
        raise ValueError(f"{list(sources)} cannot name the columns of the sources")
    source_fields = {_source_calls_column(name): BIGINT for name in sources}
    return summary_table(spark, path, struct(FINE_SUMMARY, **source_fields))


def load_from_sources(
    sources: Mapping[str, DataFrame], clients: DataFrame | None, target: VersionedTable
) -> MultiSourceLoadReport:
    """Overwrite the target with the summary of all sources' tickets, using a single shuffle.

    Tickets are not deduplicated across sources, and averages weight all tickets equally.
    """
    tagged_dfs = (
        tickets.select(*SUMMARY_INPUTS, lit(name).alias("source"))
        for name, tickets in sources.items()
    )
    measures = call_measures(reduce(DataFrame.unionByName, tagged_dfs), keep=["source"])
    source_counts = {
        _source_calls_column(name): count_if(col("source") == name) for name in sources
    }
    totals = measures.groupBy(*SUMMARY_KEY).agg(
        *measure_sums(measures),
        *(count_expr.alias(name) for name, count_expr in source_counts.items()),
    )
    summary = finalize_summary(
        scale_by_account_count(totals, clients, list(source_counts)), clients
    )
    write_result = target.replace(summary.selectExpr(*target.schema.names))
    tickets_read = {name: tickets.count() for name, tickets in sources.items()}
    report = MultiSourceLoadReport(tickets_read, write_result.row_count)
    log.info("%s", report)
    return report


def _source_calls_column(source: str) -> str:
    return f"{source}_calls"
