"""The hourly call summary and its roll-ups.

Every metric is derived from additive measures. :func:`call_measures` computes them per call and an
additive summary stores them per hour under the same names, so :func:`roll_up`, and every report
built on it, works on either. Sums are partially aggregated before the shuffle, which prevents a
hot key such as "no agent" from skewing a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, rtrim
from pyspark.sql.types import StructType

from ringtally.functions.numeric import (
    ColumnOrName,
    exceeds_decimal_seconds,
    is_true,
    six_decimal_mean,
)
from ringtally.functions.ranges import ALL_RANGES
from ringtally.functions.text import fold_case
from ringtally.functions.tickets import (
    IN_PROGRESS,
    NO_AGENT,
    ZERO_DATE,
    after_call_work,
    handle_time,
    was_answered,
)
from ringtally.operators.calls import (
    finished_calls,
    with_date_hour,
    with_normalized_labels,
)
from ringtally.operators.clients import scale_by_account_count
from ringtally.schemas import FINE_SUMMARY, LABEL_COLUMNS, SUMMARY_KEY, TICKET

# Counts the averaged durations that overflow decimal(10,2). Reported but never stored.
OVERSIZED_COLUMN = "oversized_values"

_MEASURE_EXPRESSIONS = {
    "total_calls": "1",
    "total_answered": "int(_answered)",
    "total_unanswered": "int(NOT _answered)",
    **{
        r.column: f"if(NOT _answered AND {r.condition('talk_time')}, 1, 0)"
        for r in ALL_RANGES
    },
    "handle_time_sum": "coalesce(_handle, 0)",
    "handle_time_count": "int(_handle IS NOT NULL)",
    "acw_sum": "coalesce(_acw, 0)",
    "acw_count": "int(_acw IS NOT NULL)",
}
MEASURES = (*_MEASURE_EXPRESSIONS, OVERSIZED_COLUMN)
# The ticket columns required to build the summary.
SUMMARY_INPUTS = (
    *(name for name in SUMMARY_KEY if name in TICKET.names),
    *("status", "start_time", "answer_time", "end_time"),
    *("talk_time", "is_answered", "post_call_time"),
)


def call_measures(tickets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per finished call with its summary key, measures and ``keep`` columns."""
    return _compute_measures(finished_calls(tickets), was_answered(), keep)


def case_insensitive_measures(tickets: DataFrame) -> DataFrame:
    """Like :func:`call_measures`, but ignore case and trailing spaces in comparisons and keys."""
    calls = tickets.filter(fold_case("status") != IN_PROGRESS.lower())
    answered = (fold_case("agent_id") != NO_AGENT.lower()) & (
        rtrim("answer_time") != ZERO_DATE
    )
    normalized_cols = {
        name: fold_case(name)
        for name in ("direction", "marker_type", "agent_id", *LABEL_COLUMNS)
    }
    return _compute_measures(calls, is_true(answered)).withColumns(normalized_cols)


def measure_sums(measures: DataFrame) -> list[Column]:
    """Return a sum aggregate for each measure column in ``measures``."""
    return [
        expr(f"sum({name}) AS {name}") for name in measures.columns if name in MEASURES
    ]


def roll_up(measures: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    """Sum the measures per group. Spark prunes any that are unused downstream."""
    return measures.groupBy(*by).agg(*measure_sums(measures))


def finalize_summary(totals: DataFrame, clients: DataFrame | None = None) -> DataFrame:
    """Scale hourly totals by account count and add average handle and after-call work times."""
    return scale_by_account_count(totals, clients, MEASURES).withColumns(
        {
            "avg_handle_time_sec": six_decimal_mean(
                "handle_time_sum", "handle_time_count"
            ),
            "avg_after_call_work_sec": six_decimal_mean("acw_sum", "acw_count"),
        }
    )


def hourly_summary(
    tickets: DataFrame,
    clients: DataFrame | None = None,
    layout: StructType = FINE_SUMMARY,
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Aggregate calls by client, direction, dialing mode, agent, campaign and hour.

    ``layout`` is one of the summary schemas in :mod:`ringtally.schemas`; ``extra_measures`` lists
    additional measures to keep. Table-specific columns, such as ``copies`` in a migrated table,
    are omitted. If ``clients`` is given, each ticket is counted once per account of its client.
    """
    summary = finalize_summary(roll_up(call_measures(tickets), SUMMARY_KEY), clients)
    available_cols = set(summary.columns)
    return summary.selectExpr(
        *(name for name in layout.names if name in available_cols), *extra_measures
    )


def case_insensitive_summary(
    tickets: DataFrame,
    clients: DataFrame | None = None,
    layout: StructType = FINE_SUMMARY,
) -> DataFrame:
    """Like :func:`hourly_summary`, but emulate a collation ignoring case and trailing spaces."""
    totals = roll_up(case_insensitive_measures(tickets), SUMMARY_KEY)
    return finalize_summary(totals, clients).selectExpr(*layout.names)


def _compute_measures(
    calls: DataFrame, answered: Column, keep: Sequence[str] = ()
) -> DataFrame:
    helper_cols = {
        "_answered": answered,
        "_handle": handle_time(),
        "_acw": after_call_work(),
    }
    oversized_count = sum(
        exceeds_decimal_seconds(name).cast("int") for name in ("_handle", "_acw")
    )
    measure_exprs = [f"{sql} AS {name}" for name, sql in _MEASURE_EXPRESSIONS.items()]
    return (
        with_date_hour(with_normalized_labels(calls))
        .withColumns(helper_cols)
        .withColumn(OVERSIZED_COLUMN, oversized_count)
        .selectExpr(*SUMMARY_KEY, *measure_exprs, OVERSIZED_COLUMN, *keep)
    )
