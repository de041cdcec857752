from datetime import date
from pathlib import Path

import pytest

from ringtally.catalog import get_package_queries
from ringtally.operators.time_filters import (
    before,
    filter_between_dates,
    filter_on_dates,
    filter_since,
)
from ringtally.plans.loads import incremental_load, summary_table, window_refresh
from ringtally.plans.restate import backfill_dates
from ringtally.sources.tables import read_call_log, read_tickets, write_by_date
from ringtally.sqltext import load_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, call, make_df

START_TIMES = [
    "0001-01-01 00:00",
    "1582-10-10 12:00",
    "2024-03-01 00:00",
    "2024-03-02 23:59:59.999999",
    "2024-03-03 00:00",
    "2024-03-05 10:00",
    None,
]


def march_date(day):
    return date(2024, 3, day)


def write_and_read_partitioned_tickets(spark, data_dir, tickets):
    write_by_date(tickets, "start_time", f"{data_dir}/call_tickets.parquet")
    return read_tickets(spark, str(data_dir))


@pytest.mark.parametrize("by_date", [False, True])
def test_filter_bounds_match_with_and_without_partitioning(spark, tmp_path, by_date):
    df = make_df(spark, [call(start) for start in START_TIMES])
    df = write_and_read_partitioned_tickets(spark, tmp_path, df) if by_date else df
    assert filter_since(df, "start_time", at("10:00")).count() == 1
    assert filter_since(df, "start_time", at("10:00:00.000001")).count() == 0
    assert before(df, "start_time", march_date(3)).count() == 4
    assert (
        filter_between_dates(df, "start_time", march_date(1), march_date(2)).count()
        == 2
    )
    assert (
        filter_on_dates(df, "start_time", {march_date(2), march_date(5), None}).count()
        == 3
    )
    assert (
        filter_on_dates(df, "start_time", {date.min, date(1582, 10, 10)}).count() == 2
    )
    assert filter_on_dates(df, "start_time", ()).count() == 0


def test_refreshes_and_backfills_prune_other_date_partitions(spark, tmp_path):
    tickets = write_and_read_partitioned_tickets(
        spark, tmp_path, make_df(spark, [call(start) for start in START_TIMES])
    )
    for path in Path(tmp_path).rglob("part-*.parquet"):
        if "2024-03-05" not in path.parent.name:
            # Deliberately corrupt the file so that any job that reads it fails.
            path.write_bytes(bytes(path.stat().st_size))
    target = summary_table(spark, tmp_path / "summary")
    for refresh in (incremental_load, window_refresh):
        assert refresh(tickets, None, target, at("11:00")).rows_read == 1
    backfill_dates(tickets, None, target, march_date(4), march_date(6))
    assert target.read().count() == 1


def test_reports_match_sql_on_partitioned_tables(spark, rough_dir, tmp_path):
    write_and_read_partitioned_tickets(spark, tmp_path, read_tickets(spark, rough_dir))
    write_by_date(
        read_call_log(spark, rough_dir), "fecha", f"{tmp_path}/call_log.parquet"
    )
    for name in ("daily_call_report", "intraday_pace", "hourly_volume_anomalies"):
        result = get_package_queries("reports")[name](spark, str(tmp_path))
        assert_same_rows(result, run_sql(load_sql(f"reports/{name}"), rough_dir))
