"""Edge cases with hand-computed expected results: ties, null keys, boundary values and midnight."""

from datetime import date, timedelta

import pytest

from ringtally.catalog import PACKAGES, get_package_queries
from tests.rough_data import write_tables
from tests.rows import at, call, change, missed, values

QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in get_package_queries(package).items()
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, tickets=(), **tables):
        data_dir = write_tables(tmp_path, call_tickets=list(tickets), **tables)
        return values(QUERIES[name](spark, data_dir), "*")

    return run_query


def march_date(day):
    return date(2024, 3, day)


def test_ticket_quality_report(run):
    tickets = [
        *[call(None, status=None)] * 3,
        call("10:00", -1),
        call("11:00", 0, agent_name="😀" * 255, answer_time="2023-02-29 10:00:00"),
        call("12:00", campaign_name="x" * 256, answer_time=""),
        call("13:00", answer_time=None, ring_time=-1),
        missed("14:00"),
    ]
    rows = run(
        "ticket_quality_report", [ticket | {"client_id": None} for ticket in tickets]
    )
    assert rows == [
        (None, "bad_answer_time", 8, 2, 0.25),
        (None, "ends_before_start", 8, 1, 0.125),
        (None, "long_label", 8, 1, 0.125),
        (None, "negative_seconds", 8, 2, 0.25),
        (None, "no_start", 8, 3, 0.375),
        (None, "no_status", 8, 3, 0.375),
        (None, "repeated_row", 8, 2, 0.25),
        (None, "starts_after_arrival", 8, 1, 0.125),
    ]


def test_answered_flag_agreement(run):
    tickets = [
        call("10:00", agent_id="", answer_time=""),
        call("10:00", is_answered=None),
        missed("10:00", is_answered=1),
        call("10:00", agent_id=None, answer_time=None, is_answered=2),
        call("10:00", status="RECORDING"),
    ]
    assert run("answered_flag_agreement", tickets) == [
        (1, "missing", "missing", 2, 1, 0.25, False),
        (1, "sentinel", "sentinel", 1, 1, 0.25, True),
        (1, "set", "set", None, 1, 0.25, True),
        (1, "set", "set", 1, 1, 0.25, False),
    ]


def test_client_reference_check(run):
    client_names = [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (1, "a "),
        (1, None),
        (3, "c"),
        (4, None),
    ]
    accounts = [{"client_id": key, "name": name} for key, name in client_names]
    tickets = [call("10:00", client_id=key, status=None) for key in (None, 1, 1, 2, 4)]
    assert run("client_reference_check", tickets, client_accounts=accounts) == [
        (None, 2, 1, 2, 0, "no_id"),
        (1, 3, 2, 2, 4, "repeated"),
        (2, 0, 1, 0, 0, "unknown"),
        (3, 1, 0, 1, 0, "unused"),
        (4, 1, 1, 0, 0, "ok"),
    ]


def test_lookback_coverage(run):
    tickets = [
        call("10:00", create_date=at("11:00")),
        call("10:00", create_date=at("11:00:00.000001")),
        call("10:01", create_date=at("12:01")),
        call("2024-03-04 10:00", create_date=at("10:00")),
        call("10:00", create_date=None),
    ]
    assert run("lookback_coverage", tickets) == [
        (1, 1, 4, 3, 0.75, 2),
        (1, 2, 4, 2, 0.5, 2),
        (1, 4, 4, 1, 0.25, 1),
        (1, 8, 4, 1, 0.25, 1),
        (1, 24, 4, 0, 0, 0),
        (1, 72, 4, 0, 0, 0),
    ]


def test_summary_reconciliation(run):
    hourly_totals = [(2, None, None), (3, 0, 0), (4, 1, 1), (4, 1, 1), (5, 1, None)]
    columns = ("call_hour", "total_calls", "total_answered")
    stored_rows = [
        {"client_id": 1, "call_date": march_date(5), **dict(zip(columns, row))}
        for row in hourly_totals
    ]
    stored_rows.append({"total_calls": 1, "total_answered": 1})
    tickets = [
        *(call(f"0{hour}:59:59") for hour in (1, 3, 4, 5)),
        call(None, client_id=None),
    ]
    assert run("summary_reconciliation", tickets, stored_summary=stored_rows) == [
        (None, None, None, 1, 1, 1, 1, "equal"),
        (1, march_date(5), 1, 1, 1, 0, 0, "not_stored"),
        (1, march_date(5), 2, 0, 0, 0, 0, "no_source"),
        (1, march_date(5), 3, 1, 1, 0, 0, "undercount"),
        (1, march_date(5), 4, 1, 1, 2, 2, "overcount"),
        (1, march_date(5), 5, 1, 1, 1, 0, "answered_differs"),
    ]


def test_service_level_intervals(run):
    tickets = [
        *(call("10:29:59.9", queue_time=wait) for wait in (0, 20, 22, -1, None)),
        *(missed("10:00", talk_time=duration) for duration in (5, -3, 6, 7, None)),
        missed("10:30", 5, campaign_id=None),
        call("10:00", direction="OUT"),
        call(None),
    ]
    assert run("service_level_intervals", tickets) == [
        (1, None, at("10:30"), 1, 0, 0, 1, None, None),
        (1, 10, at("10:00"), 10, 5, 2, 2, 0.25, 14),
    ]


def test_caller_patience_curve(run):
    tickets = [missed("10:00", queue_time=wait) for wait in (0, 10, 10, 30, -1, None)]
    assert run("caller_patience_curve", [*tickets, call("10:00", queue_time=10)]) == [
        (1, 0, 5, 1, pytest.approx(0.8)),
        (1, 10, 4, 2, pytest.approx(0.4)),
        (1, 30, 1, 1, 0),
    ]


def test_handle_time_percentiles(run):
    tickets = [call("10:00", seconds) for seconds in (-1, *range(1, 100), 5000)]
    tickets += [call("10:00:00.9", seconds, direction=None) for seconds in (0, 0.2)]
    assert run("handle_time_percentiles", [*tickets, missed("10:00")]) == [
        (1, None, 2, 0, 1, 1, 1, 0.5),
        (1, "IN", 100, 50, 90, 99, 5000, 50),
    ]


def test_approx_wait_percentiles(run):
    tickets = [
        call("10:00", queue_time=wait) for wait in (-1, 0, 1, 2, 3, 4, 5, 6, 7, 8)
    ]
    tickets += [
        missed("10:00", queue_time=wait, campaign_id=None) for wait in (50, 60, 70)
    ]
    tickets.append(call("10:00", queue_time=5, campaign_id=11))
    assert run("approx_wait_percentiles", tickets) == [
        ("campaign", 1, None, 3, 60, 70, 70),
        ("campaign", 1, 10, 9, 4, 8, 8),
        ("campaign", 1, 11, 1, 5, 5, 5),
        ("centre", None, None, 13, 5, 60, 70),
        ("client", 1, None, 13, 5, 60, 70),
    ]


def test_peak_concurrent_calls(run):
    tickets = [call("10:00"), call("10:01"), call("10:01", 0), call("23:58", 300)]
    tickets += [call("23:59", 61), call("23:59", 60, client_id=None)]
    assert run("peak_concurrent_calls", tickets) == [
        (None, march_date(5), 1, 1, at("23:59")),
        (1, march_date(5), 4, 2, at("23:59")),
        (1, march_date(6), 2, 2, at("2024-03-06 00:00")),
    ]


def test_queue_depth_abandonment(run):
    tickets = [
        call("10:00", queue_date=at("10:00:00"), queue_time=10),
        missed("10:00", queue_date=at("10:00:00"), queue_time=30),
        call("10:00", queue_date=at("10:00:09.999999"), queue_time=0, client_id=2),
        missed("10:00", queue_date=at("10:00:10"), queue_time=4),
        call("10:00", queue_date=at("09:59:59"), queue_time=99, campaign_id=None),
    ]
    assert run("queue_depth_abandonment", tickets) == [
        (1, 0, 2, 1, 0.5, 20),
        (1, 1, 1, 1, 1, 4),
        (2, 2, 1, 0, 0, 0),
    ]


def test_daily_kpi_trend(run):
    tickets = [
        call("2024-02-04 23:59:59"),
        call("2024-02-05 00:00"),
        missed("2024-02-05 23:59:59"),
    ]
    rows = run("daily_kpi_trend", [*tickets, *[call("2024-02-12 10:00")] * 3])
    assert [row[1] for row in rows] == [
        date(2024, 2, 5) + timedelta(n) for n in range(43)
    ]
    assert [rows[day][2:] for day in (0, 6, 7, 8, 14)] == [
        (2, 1, 2, 0.5, None),
        (0, 0, 2, 0.5, None),
        (3, 3, 3, 1, 0.5),
        (0, 0, 3, 1, None),
        (0, 0, 0, None, -1),
    ]


def test_intraday_pace(run):
    included_times = ["03-18 00:00", "03-18 16:19:59", "03-11 01:00", "02-19 16:00"]
    excluded_times = ["03-18 16:20", "03-11 16:20", "02-12 01:00", "03-17 01:00"]
    rows = run(
        "intraday_pace",
        [call(f"2024-{time}") for time in included_times + excluded_times],
    )
    assert rows == [
        (1, 0, 1, 1, 0, None),
        *((1, hour, 0, 1, 0.25, 4) for hour in range(1, 16)),
        (1, 16, 1, 2, 0.5, 4),
    ]


def test_hourly_volume_anomalies(run):
    days = [date(2024, 2, 5) + timedelta(n) for n in range(42)]
    weekend_calls = [
        call(f"{day} 09:00")
        for day in days
        if day.weekday() >= 5 and day != march_date(17)
    ]
    tickets = [*weekend_calls * 12, *[call("10:00")] * 12, *[call("11:00")] * 11]
    assert run("hourly_volume_anomalies", tickets) == [
        (1, march_date(5), 10, 12, 0, 0, 6),
        (1, march_date(17), 9, 0, 12, 0, -6),
    ]


def test_typification_pareto(run):
    typifications = [
        (" b ", "y"),
        ("B", "Z"),
        ("B", None),
        ("B", None),
        (None, None),
        (" ", None),
    ]
    typifications += [("a", "x")] * 2
    tickets = [
        call("10:00", typification_code=code, typification_desc=desc)
        for code, desc in typifications
    ]
    assert run("typification_pareto", [*tickets, missed("10:00")]) == [
        (1, "A", 2, 2, 0.25, 0.75, "x"),
        (1, "B", 4, 1, 0.5, 0.5, "Z"),
        (1, "NONE", 2, 3, 0.25, 1, None),
    ]


def test_ticket_status_dwell(run):
    history = [
        (1, {"status": "QUEUED"}, "10:00:00.9"),
        (1, {"status": "QUEUED"}, "11:00"),
        (1, None, "12:00:01"),
        (2, {"status": "QUEUED"}, "14:20:03"),
        (2, None, "14:20"),
        (3, {"status": None}, "16:19"),
    ]
    changes = [
        change(sequence, ticket_id, state) | {"changed_at": at(f"2024-03-18 {time}")}
        for sequence, (ticket_id, state, time) in enumerate(history)
    ]
    assert run("ticket_status_dwell", ticket_changes=changes * 2) == [
        ("(deleted)", None, 2, (15599 + 7200) / 2, 15599, 1),
        ("(none)", None, 1, 60, 60, 0),
        ("QUEUED", "(deleted)", 2, (7201 - 3) / 2, 7201, 1),
    ]


def test_repeat_call_rate(run):
    tickets = [
        *[call("10:00", source_number="1")] * 2,
        missed("2024-03-08 10:00", source_number="(1)"),
        *[call("10:00", source_number="2")] * 2,
        missed("2024-03-08 10:00:00.000001", source_number="2"),
        call("11:00", source_number="2", client_id=None),
        call("11:00", source_number="2", direction="OUT"),
        call("11:00", source_number="anonymous"),
    ]
    assert run("repeat_call_rate", tickets) == [
        (None, "A1", 1, 0, 1),
        (1, "A1", 4, 2, 0.5),
    ]


def test_typification_transitions(run):
    history = [
        *[("10:00", "b"), ("10:00", " a")] * 2,
        ("11:00", ""),
        ("2024-03-12 10:00", "B"),
        ("2024-03-12 11:00", "C"),
        ("2024-03-19 11:00:00.000001", "A"),
    ]
    tickets = [call(time, typification_code=code) for time, code in history]
    assert run("typification_transitions", tickets) == [
        (1, "A", "B", 1, 1),
        (1, "B", "B", 1, 0.5),
        (1, "B", "C", 1, 0.5),
    ]


def test_dialer_attempt_yield(run):
    attempts = [
        missed("10:00"),
        call("10:00"),
        missed("11:00", client_id=2, marker_type=None),
        call("12:00", source_number="555-0100"),
        *[missed("12:00", campaign_id=None)] * 2,
    ]
    tickets = [call("09:00"), *(ticket | {"direction": "OUT"} for ticket in attempts)]
    assert run("dialer_attempt_yield", tickets) == [
        (1, "MANUAL", 1, 4, 1, 0.25),
        (1, "MANUAL", 3, 1, 1, 1),
        (2, None, 2, 1, 0, 0),
    ]


def test_approx_frequent_callers(run):
    phone_numbers = [
        *map(str, range(1000, 1995)),
        "7",
        "(7)",
        "07",
        "07",
        "0-7",
        "anonymous",
    ]
    tickets = [call("10:00", source_number=number) for number in phone_numbers]
    assert run("approx_frequent_callers", tickets) == [("07", 3, 1000), ("7", 2, 1000)]


def test_agent_weekly_leaderboard(run):
    sunday_calls = [
        call("2024-03-10 23:59:59", agent_id=agent) for agent in "AAAAABBCCDDEEFFG"
    ]
    monday_calls = [call("2024-03-11 00:00", agent_id=agent) for agent in "GGGH"]
    assert run(
        "agent_weekly_leaderboard", [*sunday_calls, *monday_calls, missed("10:00")]
    ) == [
        (1, march_date(4), "A", 5, 1, 5 / 16, None),
        *((1, march_date(4), agent, 2, 2, 2 / 16, None) for agent in "BCDEF"),
        (1, march_date(11), "G", 3, 1, 0.75, 7),
        (1, march_date(11), "H", 1, 2, 0.25, None),
    ]


def test_agent_name_history(run):
    names_by_day = {
        1: ["ana", "Bea"],
        3: ["Bea", None, None],
        4: ["ana", "ana", "Bea"],
        9: ["Bea"],
    }
    tickets = [
        call(f"2024-03-0{day} 23:59:59", agent_name=n)
        for day in names_by_day
        for n in names_by_day[day]
    ]
    assert run(
        "agent_name_history", [*tickets, missed("10:00", agent_name="Nobody")]
    ) == [
        ("A1", 1, "Bea", march_date(1), march_date(4), 2),
        ("A1", 2, "ana", march_date(4), march_date(9), 1),
        ("A1", 3, "Bea", march_date(9), None, 1),
    ]


def test_agent_campaign_pools(run):
    assignments = [
        ("A", 3),
        ("A", 2),
        ("B", 2),
        ("B", 1),
        ("C", 4),
        ("", 4),
        ("", 1),
        ("C", None),
    ]
    call_assignments = assignments * 3 + [("C", 1)] * 2
    tickets = [
        call("10:00", agent_id=agent, campaign_id=campaign)
        for agent, campaign in call_assignments
    ]
    assert run("agent_campaign_pools", tickets) == [
        (1, 1, 1, 3, 2),
        (2, 2, 1, 3, 2),
        (3, 1, 1, 3, 2),
        (4, 1, 4, 1, 1),
    ]
