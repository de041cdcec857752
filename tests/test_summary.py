from decimal import Decimal

from pyspark.sql.functions import concat, lit, lower

from ringtally.functions.ranges import (
    COARSE_RANGES,
    FINE_EDGES,
    FINE_RANGES,
    MERGED_RANGES,
)
from ringtally.operators.summary import case_insensitive_summary, hourly_summary
from ringtally.schemas import ADDITIVE_SUMMARY, CLIENT, STORED_SUMMARY
from ringtally.sources.tables import read_tickets
from tests.compare import assert_same_rows
from tests.rows import call, make_df, missed, values
from tests.worked_example import TICKETS

AVERAGE_COLUMNS = ("avg_handle_time_sec", "avg_after_call_work_sec")


def test_worked_example(spark):
    summary = hourly_summary(make_df(spark, TICKETS))
    total_columns = ("total_calls", "total_answered", "total_unanswered")
    assert values(
        summary,
        "call_hour",
        "client_id",
        "agent_name",
        *total_columns,
        *AVERAGE_COLUMNS,
    ) == [
        (10, 1, "Ana", 3, 2, 1, Decimal("68.666666"), Decimal("7.5")),
        (11, 1, "N/A", 3, 0, 3, 153, None),
        (12, 1, "Luis", 1, 0, 1, 0, None),
        (12, 9, "Luis", 1, 1, 0, 30, 4),
    ]
    rows = summary.orderBy("call_hour", "client_id").collect()
    assert [
        {r.name: row[r.column] for r in FINE_RANGES if row[r.column]} for row in rows
    ] == [
        {"21_25": 1},
        {"0_5": 1, "over_300": 1},
        {"0_5": 1},
        {},
    ]


def test_range_edges_are_inclusive(spark):
    tickets = [
        missed("10:00", edge + offset) for edge in FINE_EDGES for offset in (0, 1)
    ]
    row = hourly_summary(make_df(spark, tickets), layout=STORED_SUMMARY).first()
    assert [row[r.column] for r in FINE_RANGES] == [1, *[2] * 12, 1]
    assert [row[r.column] for r in COARSE_RANGES] == [1, 2, 2, 2, 4, 6, 2, 7]


def test_duplicate_client_id_multiplies_counts_but_not_averages(spark):
    tickets = make_df(
        spark, [call("10:00", 10), call("10:01", 21), call("10:02", 7, client_id=None)]
    )
    clients = make_df(spark, [{"client_id": key} for key in (1, 1, None, None)], CLIENT)
    summary = hourly_summary(tickets, clients)
    assert values(summary, "client_id", "total_calls", "avg_handle_time_sec") == [
        (None, 1, 7),
        (1, 4, Decimal("15.5")),
    ]


def test_truncates_names_by_code_point_and_preserves_empty_strings(spark):
    names = ["📞" * 255 + "a", "📞" * 255 + "b", "", None, "N/A"]
    summary = hourly_summary(
        make_df(spark, [call("10:00", agent_name=name) for name in names])
    )
    assert values(summary, "agent_name", "total_calls") == [
        ("", 1),
        ("N/A", 2),
        ("📞" * 255, 2),
    ]


def test_totals_are_consistent_in_every_row(spark, rough_dir):
    def build_sum_expr(ranges):
        return " + ".join(r.column for r in ranges)

    invariants = [
        "total_answered + total_unanswered = total_calls",
        f"{build_sum_expr(FINE_RANGES)} <= total_unanswered",
        *(
            f"{m.column} = {build_sum_expr(filter(m.covers, FINE_RANGES))}"
            for m in MERGED_RANGES
        ),
    ]
    summary = hourly_summary(read_tickets(spark, rough_dir), layout=ADDITIVE_SUMMARY)
    assert summary.filter(f"({' AND '.join(invariants)}) IS NOT TRUE").isEmpty()


def test_case_insensitive_summary_ignores_case_and_trailing_spaces(spark):
    tickets = make_df(spark, TICKETS)
    string_columns = (
        "status",
        "direction",
        "marker_type",
        "agent_id",
        "agent_name",
        "answer_time",
    )
    lowercase_padded_df = tickets.withColumns(
        {name: concat(lower(name), lit("  ")) for name in string_columns}
    )
    assert_same_rows(
        case_insensitive_summary(lowercase_padded_df), case_insensitive_summary(tickets)
    )
