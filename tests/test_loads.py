from datetime import date, datetime
from pathlib import Path

import pytest

from ringtally.operators.summary import hourly_summary
from ringtally.plans import migration
from ringtally.plans.audit import LoadReport, RunLog
from ringtally.plans.cycle import run_due_loads
from ringtally.plans.loads import (
    full_load,
    incremental_load,
    summary_table,
    upsert_summary,
    window_refresh,
)
from ringtally.plans.restate import backfill_dates, repair_late_tickets
from ringtally.schemas import STORED_SUMMARY
from ringtally.sources.tables import read_tickets
from ringtally.sources.versioned import KEEP_VERSIONS
from tests.compare import assert_same_rows
from tests.faults import SimulatedFailure, stopped_at_record
from tests.metrics import rows_read
from tests.rough_data import write_tables
from tests.rows import at, call, get_file_mtimes, make_df, values
from tests.worked_example import TICKETS

NOW = at("12:30")
HOURLY_COLUMNS = ("call_hour", "client_id", "total_calls")


@pytest.fixture
def target(spark, tmp_path):
    return summary_table(spark, tmp_path / "summary")


def build_hourly_summary(spark, tickets):
    return hourly_summary(make_df(spark, tickets), layout=STORED_SUMMARY)


def test_full_load_reports_row_counts(spark, target):
    target.replace(build_hourly_summary(spark, [call("2024-01-01 09:00")]))
    oversized_call = call("13:00", 10**8, post_call_time=-(10**8))
    assert full_load(
        make_df(spark, [*TICKETS, oversized_call]), None, target
    ) == LoadReport(
        "full",
        rows_read=11,
        summary_rows=5,
        rows_deleted=1,
        rows_inserted=5,
        rows_after=5,
        oversized_values=2,
    )
    assert values(target.read().filter("call_hour = 13"), "avg_handle_time_sec") == [
        (10**8,)
    ]


def test_full_load_without_calls_empties_table(spark, target):
    target.replace(build_hourly_summary(spark, TICKETS))
    full_load(make_df(spark, [call("10:00", status="RECORDING")]), None, target)
    assert target.read().isEmpty()


def test_incremental_load_undercounts_oldest_hour_and_duplicates_null_keys(
    spark, target
):
    target.replace(build_hourly_summary(spark, TICKETS))
    report = incremental_load(make_df(spark, TICKETS), None, target, NOW)
    assert (report.rows_read, report.rows_deleted, report.rows_inserted) == (9, 3, 4)
    first_run_rows = [(10, 1, 2), (11, 1, 3), (12, 1, 1), (12, 9, 1), (12, 9, 1)]
    assert values(target.read(), *HOURLY_COLUMNS) == first_run_rows
    incremental_load(make_df(spark, TICKETS), None, target, NOW)
    assert values(target.read(), *HOURLY_COLUMNS) == [*first_run_rows, (12, 9, 1)]


def test_window_refresh_is_idempotent_and_matches_full_load(spark, target):
    undated_call = call(None)
    target.replace(build_hourly_summary(spark, [*TICKETS, undated_call]))
    updated_tickets = [*TICKETS[:-1], TICKETS[-1] | {"agent_id": "A3"}, undated_call]
    for _ in range(2):
        window_refresh(make_df(spark, updated_tickets), None, target, NOW)
        assert_same_rows(target.read(), build_hourly_summary(spark, updated_tickets))


def test_window_refresh_across_midnight_preserves_earlier_partitions(spark, target):
    before_window = [call("2024-03-03 09:00"), call("2024-03-04 21:59:59")]
    target.replace(
        build_hourly_summary(
            spark, [*before_window, call("2024-03-04 22:00"), call("2024-03-09 10:00")]
        )
    )
    oldest_partition = target.paths()[0]
    window_refresh(make_df(spark, [call("00:10")]), None, target, at("00:30"))
    assert_same_rows(
        target.read(), build_hourly_summary(spark, [*before_window, call("00:10")])
    )
    assert (
        oldest_partition.endswith("2024-03-03") and oldest_partition in target.paths()
    )
    assert not any(path.endswith("2024-03-09") for path in target.paths())


@pytest.mark.parametrize("refresh", [incremental_load, window_refresh])
def test_refresh_skips_write_when_window_is_empty(spark, target, refresh):
    target.replace(build_hourly_summary(spark, TICKETS))
    mtimes_before = get_file_mtimes(target.path)
    report = refresh(make_df(spark, TICKETS), None, target, at("18:00"))
    assert (report.skipped, report.rows_after) == (True, 4)
    assert get_file_mtimes(target.path) == mtimes_before


def test_refresh_runs_with_only_an_in_progress_ticket(spark, target):
    target.replace(build_hourly_summary(spark, TICKETS))
    report = window_refresh(
        make_df(spark, [call("12:00", status="RECORDING")]), None, target, NOW
    )
    assert not report.skipped
    assert target.paths() == []


def test_refresh_defaults_to_current_time(spark, target):
    tickets = make_df(spark, [*TICKETS, call(datetime.now())])
    assert incremental_load(tickets, None, target).rows_read == 1


@pytest.mark.parametrize("refresh", [incremental_load, window_refresh])
def test_failed_refresh_loses_no_rows(spark, target, refresh):
    target.replace(build_hourly_summary(spark, TICKETS))
    with pytest.raises(SimulatedFailure), stopped_at_record(1):
        refresh(make_df(spark, TICKETS[:2]), None, target, NOW)
    assert_same_rows(target.read(), build_hourly_summary(spark, TICKETS))


@pytest.mark.parametrize("refresh", [incremental_load, window_refresh])
def test_refresh_scans_tickets_once(spark, target, tmp_path, refresh):
    history = [call("2024-01-01 09:00")] * 5000
    tickets = read_tickets(
        spark, write_tables(tmp_path, call_tickets=history + TICKETS)
    )
    assert 5000 <= rows_read(spark, lambda: refresh(tickets, None, target, NOW)) < 5100


def test_file_count_stays_bounded_over_repeated_refreshes(spark, target):
    tickets = make_df(spark, TICKETS)
    entry_counts = []
    for _ in range(20):
        window_refresh(tickets, None, target, NOW)
        entry_counts.append(len(list(Path(target.path).rglob("*"))))
    assert set(entry_counts[KEEP_VERSIONS - 1 :]) == {entry_counts[-1]}


def test_upsert_is_idempotent(spark, target):
    batch_df = build_hourly_summary(spark, [*TICKETS, call(None)])
    for _ in range(2):
        upsert_summary(batch_df, target)
    assert_same_rows(target.read(), batch_df)


@pytest.mark.parametrize("fatal_record", [2, 3, 4])
def test_scheduled_loads_run_exactly_once_after_failure(
    spark, target, tmp_path, fatal_record
):
    run_log = RunLog(spark, tmp_path / "runs")
    null_key_df = make_df(spark, [call("10:20", marker_type=None)])

    def run_loads():
        return run_due_loads(
            null_key_df, None, target, run_log, at("12:10"), at("12:27")
        )

    with pytest.raises(SimulatedFailure), stopped_at_record(fatal_record):
        run_loads()
    run_loads()
    assert run_loads() == []
    assert target.read().count() == 3
    assert values(run_log.read(), "run_name", "rows_after", "skipped") == [
        ("20240305T121000", 1, False),
        ("20240305T121500", 2, False),
        ("20240305T122000", 3, False),
        ("20240305T122500", 3, True),
    ]


def test_backfill_resumes_without_reprocessing_completed_dates(spark, target):
    days = [date(2024, 3, day) for day in range(1, 6)]
    stale = [call(f"{day} 08:00") for day in days]
    fresh = [call(f"{day} 09:00") for day in days if day != days[1]]
    target.replace(build_hourly_summary(spark, stale))

    def run_backfill():
        return backfill_dates(
            make_df(spark, fresh), None, target, days[0], days[3], dates_per_step=2
        )

    with pytest.raises(SimulatedFailure), stopped_at_record(2):
        run_backfill()
    unchanged_paths = {
        path for path in target.paths() if path.endswith(("03-01", "03-05"))
    }
    assert run_backfill() == days[2:4]
    assert run_backfill() == []
    assert len(unchanged_paths) == 2 and unchanged_paths <= set(target.paths())
    assert_same_rows(
        target.read(), build_hourly_summary(spark, [*fresh[:-1], stale[-1]])
    )


def test_repair_recomputes_late_hours_and_persists_watermark(spark, target):
    old = [call("2024-02-01 09:00"), call("2024-02-01 10:00"), call("2024-02-02 09:00")]
    late = [
        call("2024-02-01 09:30", create_date=at("08:00")),
        call(None, create_date=at("09:00")),
    ]
    target.replace(build_hourly_summary(spark, old))
    unaffected_partition = target.paths()[1]

    repaired_hours = repair_late_tickets(
        make_df(spark, old + late), None, target, at("00:00")
    )
    assert repaired_hours.members == {(date(2024, 2, 1), 9), (None, None)}
    assert unaffected_partition in target.paths()

    late.append(call("2024-02-03 07:00", create_date=at("10:00")))
    repaired_hours = repair_late_tickets(make_df(spark, old + late), None, target)
    assert repaired_hours.dates == {None, date(2024, 2, 3)}
    assert_same_rows(target.read(), build_hourly_summary(spark, old + late))


def test_future_arrival_time_does_not_cause_skipped_tickets(spark, target):
    tickets = [call("08:00", create_date=at("2030-01-01 00:00"))]
    repair_late_tickets(
        make_df(spark, tickets), None, target, at("00:00"), now=at("09:00")
    )
    tickets.append(call("09:30"))
    repair_late_tickets(make_df(spark, tickets), None, target, now=at("10:00"))
    assert_same_rows(target.read(), build_hourly_summary(spark, tickets))


def test_first_repair_requires_last_load_time(spark, target):
    with pytest.raises(ValueError, match="last load"):
        repair_late_tickets(make_df(spark, TICKETS), None, target)


def test_migration_commits_nothing_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    migrated = summary_table(spark, tmp_path / "new", migration.MIGRATED_SUMMARY)
    quarantine = migration.summary_quarantine_table(spark, tmp_path / "quarantine")
    incomplete_df = migration.classify_rows(build_hourly_summary(spark, TICKETS[:3]))
    monkeypatch.setattr(migration, "classify_rows", lambda _: incomplete_df)
    with pytest.raises(migration.RowCountMismatchError):
        migration.migrate_layout(
            build_hourly_summary(spark, TICKETS), migrated, quarantine
        )
    assert (migrated.current().number, quarantine.current().number) == (0, 0)
