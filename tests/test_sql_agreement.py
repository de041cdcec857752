"""Check that every query with an exact result matches its DuckDB reference SQL."""

from importlib import resources

import pytest

from ringtally.catalog import PACKAGES, get_package_queries
from ringtally.operators.skew import HOT_KEY_ROWS
from ringtally.session import overridden
from ringtally.sources import tables
from ringtally.sqltext import load_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = {
    f"{package}/{name}": query
    for package in PACKAGES
    for name, query in get_package_queries(package).items()
} | {
    "sources/all_tickets": tables.read_tickets,
    "sources/all_clients": tables.read_clients,
    "sources/whole_call_log": tables.read_call_log,
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if resources.files("ringtally").joinpath(f"{name}.sql").is_file()
]
JOBS_AND_REPORTS = [name for name in QUERIES if not name.startswith("stages/")]
ORDERED_QUERIES = [
    "callers/abandoned_call_recovery",
    "callers/caller_episodes",
    "callers/dialer_attempt_yield",
    "callers/repeat_call_rate",
    "callers/typification_transitions",
    "ingest/ticket_status_dwell",
    "queues/peak_concurrent_calls",
    "queues/queue_depth_abandonment",
    "workforce/agent_hourly_occupancy",
    "workforce/agent_overlapping_calls",
    "workforce/agent_paid_time_utilisation",
]


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(load_sql(name), data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data(spark, rough_dir, name):
    assert_matches_sql(spark, name, rough_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name in JOBS_AND_REPORTS]
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_with_hot_key_splitting(spark, rough_dir, name):
    with overridden(spark, {HOT_KEY_ROWS: "30"}):
        assert_matches_sql(spark, name, rough_dir)


@pytest.mark.parametrize("name", JOBS_AND_REPORTS)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).isEmpty()
