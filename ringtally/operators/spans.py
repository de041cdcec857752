"""Operations on time spans, stored as half-open integer intervals ``[begin, end)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, sequence

from ringtally.functions.numeric import floor_div
from ringtally.operators.ordered import MergeableAggregate


def split_spans(spans: DataFrame, width: int, slot_col: str) -> DataFrame:
    """Split non-empty spans at every multiple of ``width``; ``slot_col`` holds the slot index."""
    slot_indexes = sequence(floor_div("begin", width), floor_div(col("end") - 1, width))
    slot_begin = col(slot_col) * width
    return spans.withColumn(slot_col, explode(slot_indexes)).withColumns(
        {
            "begin": greatest("begin", slot_begin),
            "end": least("end", slot_begin + width),
        }
    )


def span_boundaries(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot spans into sweep-line events at ``instant``, with ``begins`` true for start events.

    ``tick`` is the sort key: at the same instant, ends sort before starts, so adjacent spans never
    overlap. ``change`` is the delta in the number of open spans. An empty span produces a start
    event with a delta of 0 and no end event.
    """
    boundaries = """stack(2,
        `begin`, true, int(`end` > `begin`),
        `end`, false, -int(`end` > `begin`)
    ) AS (instant, begins, change)"""
    return (
        spans.selectExpr(*columns, boundaries)
        .filter("begins OR change <> 0")
        .selectExpr("*", "2 * instant + int(begins) AS tick")
    )


def open_span_count() -> MergeableAggregate:
    """Return an aggregate that counts open spans from boundary events weighted by ``copies``."""
    return MergeableAggregate(F.sum, col("change") * col("copies"))
