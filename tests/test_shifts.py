from datetime import date

from ringtally.schemas import AGENT_EVENT
from ringtally.streaming.sessions import sessionize
from ringtally.workforce.shifts import (
    Timesheet,
    daily_utilisation,
    shift_spans,
    write_timesheet,
)
from tests.rows import at, call, make_df, values

NOW = at("2024-03-06 12:00")


def events(spark, *rows):
    records = [
        {"agent_id": a, "event_type": kind, "event_time": at(time)}
        for a, kind, time in rows
    ]
    return make_df(spark, records, AGENT_EVENT)


def test_timesheet_accounts_for_every_event_and_session(spark, tmp_path):
    events_df = events(
        spark,
        *[("A1", "LOGIN", "08:00:00.9")] * 2,
        ("A1", "LOGOUT", "09:00"),
        ("A1", "LOGIN", "09:00"),
        ("A1", "LOGOUT", "10:00"),
        ("A1", "LOGIN", "20:00"),
        ("A1", "LOGIN", "2024-03-06 11:00"),
        ("A1", "LOGIN", NOW),
        ("A1", "logout", "21:00"),
        ("A1", "LOGOUT", None),
        ("\\N", "LOGIN", "08:00"),
    )
    calls = [call("07:59", 120), call("09:30"), call("10:00"), call("23:59", 300)]
    timesheet = Timesheet.at(spark, tmp_path)

    write_timesheet(events_df, sessionize(make_df(spark, calls)), NOW, timesheet)

    assert values(timesheet.shifts.read().drop("agent_id"), "*") == [
        (at("08:00"), at("10:00"), 7200, "logout", 2, 120),
        (at("20:00"), at("2024-03-06 08:00"), 43200, "timeout", 1, 300),
        (at("2024-03-06 11:00"), NOW, 3600, "open", 0, 0),
    ]
    reasons = [
        reason for (reason,) in values(timesheet.ignored_events.read(), "reason")
    ]
    assert reasons == ["future_login", "no_agent", "no_time", "unknown_type"]
    assert values(timesheet.stray_sessions.read(), "session_start") == [(at("10:00"),)]


def test_utilisation_counts_overlaps_once_and_splits_at_midnight(spark):
    events_df = events(
        spark, ("A1", "LOGIN", "23:50"), ("A1", "LOGOUT", "2024-03-06 00:02")
    )
    calls = [
        *[call("23:49", 120, post_call_time=90)] * 2,
        call("23:52", 30, post_call_time=-5),
        call("23:59", 120, post_call_time=100),
    ]
    assert values(
        daily_utilisation(shift_spans(events_df, NOW), make_df(spark, calls)), "*"
    ) == [
        ("A1", date(2024, 3, 5), 600, 150, 60, 390, 60, 0.35),
        ("A1", date(2024, 3, 6), 120, 60, 60, 0, 40, 1.0),
    ]
