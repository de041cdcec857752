"""Data quality checks for ticket errors that skew the summary or are not visible in it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, length, when

from ringtally.functions.aggregates import sum_where
from ringtally.functions.clock import parse_time
from ringtally.functions.text import fingerprint
from ringtally.functions.tickets import LABEL_LENGTH, NO_AGENT, ZERO_DATE
from ringtally.operators.calls import finished_calls
from ringtally.schemas import LABEL_COLUMNS, TICKET


def ticket_rules() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    answer_unparseable = parse_time("answer_time", allow_fraction=False).isNull()
    return {
        "no_start": col("start_time").isNull(),
        "no_status": col("status").isNull(),
        "ends_before_start": col("end_time") < col("start_time"),
        "starts_after_arrival": col("start_time") > col("create_date"),
        "negative_seconds": least(
            "talk_time", "queue_time", "ring_time", "post_call_time"
        )
        < 0,
        "bad_answer_time": (col("answer_time") != ZERO_DATE) & answer_unparseable,
        "long_label": greatest(*map(length, LABEL_COLUMNS)) > LABEL_LENGTH,
    }


def count_rule_violations(tickets: DataFrame) -> DataFrame:
    """Count duplicate rows and violations of each rule in :func:`ticket_rules` per client.

    Rules are evaluated during the scan, so only their flags and a row fingerprint are shuffled.
    """
    rules = ticket_rules()
    violation_flags = (condition.alias(name) for name, condition in rules.items())
    failure_aggs = {
        "repeated_row": F.sum("count") - count("*"),
        **{name: sum_where("count", name) for name in rules},
    }
    return (
        tickets.groupBy("client_id", *fingerprint(TICKET.names), *violation_flags)
        .count()
        .groupBy("client_id")
        .agg(
            F.sum("count").alias("tickets"),
            *(agg.alias(n) for n, agg in failure_aggs.items())
        )
        .unpivot(["client_id", "tickets"], list(failure_aggs), "rule_name", "failures")
        .selectExpr(
            "client_id",
            "rule_name",
            "tickets",
            "failures",
            "failures / tickets AS failure_rate",
        )
    )


def compare_answered_flags(tickets: DataFrame) -> DataFrame:
    """Count calls by client, agent state, answer time state and ``is_answered``; flag conflicts."""
    counts = (
        finished_calls(tickets)
        .groupBy(
            "client_id",
            _classify_value("agent_id", NO_AGENT).alias("agent_state"),
            _classify_value("answer_time", ZERO_DATE).alias("answer_state"),
            "is_answered",
        )
        .agg(count("*").alias("calls"))
    )
    client_calls = F.sum("calls").over(Window.partitionBy("client_id"))
    counted_as_answered = expr("agent_state = 'set' AND answer_state = 'set'")
    return counts.withColumns(
        {
            "share_of_client": col("calls") / client_calls,
            "disagrees": counted_as_answered != col("is_answered").eqNullSafe(1),
        }
    )


def _classify_value(col_name: str, sentinel: str) -> Column:
    value = col(col_name)
    return (
        when(value.isNull(), "missing")
        .when(value == sentinel, "sentinel")
        .otherwise("set")
    )
