from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from ringtally.ingest.landing import landed_table
from ringtally.periods import AS_OF
from ringtally.sources.tables import read_clients
from ringtally.streaming.jobs import build_job
from ringtally.streaming.runtime import read_parquet_stream, running
from tests.rows import at, call, change, missed, to_arrow, values

# Maps each job to its input query (unordered) and the reference SQL for its expected output.
CASES = {
    "hourly-summary": ("FROM call_tickets", "stream_hourly_summary"),
    "ticket-landing": ("FROM call_tickets", "stream_ticket_dedup"),
    "abandonment-alerts": ("FROM call_tickets", "stream_abandonment_alerts"),
    "callback-worklist": ("FROM call_tickets", "stream_callback_worklist"),
    "agent-sessions": ("FROM call_tickets", "stream_agent_sessions"),
    "restated-summary": ("FROM ticket_changes", "stream_restate_summary"),
    "wallboard": ("FROM ticket_changes", "stream_live_wallboard"),
    "daily-figures": ("FROM call_log", "stream_daily_call_report"),
    "export-ingest": ("FROM ticket_export", "stream_export_ingest"),
}


class StreamingJobHarness:
    """Write input files for a streaming job, restarting it from its checkpoint for each file."""

    def __init__(self, spark, name, base_dir, clients=None):
        self.job = build_job(spark, name, str(base_dir), clients)
        self.start = (
            partial(self.job.start, now=AS_OF)
            if name == "wallboard"
            else self.job.start
        )
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()
        (base_dir / "inbox").mkdir()

    def deliver(self, rows):
        path = self.folder / "inbox" / f"{next(self.numbers)}.parquet"
        pq.write_table(to_arrow(rows, self.job.input_schema), path)
        return self.catch_up()

    def catch_up(self):
        stream = read_parquet_stream(
            self.spark, str(self.folder / "inbox"), self.job.input_schema
        )
        checkpoint = str(self.folder / "checkpoint")
        with running(self.start(stream, checkpoint=checkpoint, interval=None)) as query:
            query.awaitTermination()
        return query

    def result(self, *columns):
        return values(self.job.result.read(), *columns)


@pytest.mark.parametrize(
    "name", ["hourly-summary", "abandonment-alerts", "callback-worklist"]
)
def test_job_is_stateless_and_rewrites_only_affected_partitions(spark, tmp_path, name):
    harness = StreamingJobHarness(spark, name, tmp_path)
    harness.deliver([missed(f"2024-03-0{day} 10:00") for day in (1, 2, 3)] * 5)
    paths_before = set(harness.job.result.paths())
    (progress,) = harness.deliver([missed("2024-03-01 10:01")]).recentProgress
    assert not progress.stateOperators
    assert progress.numInputRows == 1
    assert [path[-10:] for path in paths_before - set(harness.job.result.paths())] == [
        "2024-03-01"
    ]


def test_counts_on_time_ticket_from_late_arriving_file(spark, tmp_path):
    harness = StreamingJobHarness(spark, "hourly-summary", tmp_path)
    for tickets in (
        [call("10:00", 10), call("15:00")],
        [call("15:10")],
        [call("10:30", 21)],
    ):
        harness.deliver(tickets)
    metrics = harness.result("call_hour", "total_calls", "avg_handle_time_sec")
    assert metrics == [(10, 2, 15.5), (15, 2, 60)]


def test_wallboard_uses_rocksdb_state_store_regardless_of_session_config(
    spark, tmp_path
):
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    query = StreamingJobHarness(spark, "wallboard", tmp_path).deliver(
        [change(1, 1, call("10:00"))]
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_quarantines_late_and_future_tickets_without_affecting_others(spark, tmp_path):
    harness = StreamingJobHarness(spark, "hourly-summary", tmp_path)
    future_ticket = call("2024-04-01 10:00", create_date=at("10:00"))
    harness.deliver([call("10:59"), future_ticket, call("12:59:59", 0)])
    boundary_ticket = call("10:59:59", create_date=at("12:59:59"))
    harness.deliver([boundary_ticket, call("10:59:58", create_date=at("12:59:59"))])
    assert harness.result("call_hour", "total_calls") == [(10, 2), (12, 1)]
    quarantined_df = landed_table(spark, tmp_path / "late_tickets").read()
    assert values(quarantined_df, "start_time") == [
        (at("10:59:58"),),
        (future_ticket["start_time"],),
    ]


def test_alert_is_emitted_immediately_and_can_be_retracted(spark, tmp_path):
    harness = StreamingJobHarness(spark, "abandonment-alerts", tmp_path)
    harness.deliver([missed("10:01")] * 3 + [call("10:01")] * 7)
    assert harness.result("abandonment_rate") == [(0.3,)] * 6
    harness.deliver([call("10:05")])
    assert harness.result("window_start") == [(at("09:35"),)]


def test_removes_caller_from_worklist_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, "callback-worklist", tmp_path)
    missed_calls = [missed("2024-03-04 23:30", source_number=number) for number in "12"]
    harness.deliver([*missed_calls, call("00:10", source_number="3")])
    assert harness.result("caller") == [("1",), ("2",)]
    harness.deliver(
        [
            call("00:30", source_number="1"),
            call("00:30:00.000001", source_number="2"),
            missed("2024-03-04 23:30", source_number="3", create_date=at("01:00")),
        ]
    )
    assert harness.result("caller", "due_at") == [("2", at("00:30"))]


def test_late_call_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, "agent-sessions", tmp_path)
    harness.deliver([call("2024-03-04 23:50"), call("00:22")])
    assert harness.result("calls") == [(1,), (1,)]
    harness.deliver([call("00:06", create_date=at("01:00"))])
    assert harness.result("session_end", "calls", "talk_sec") == [(at("00:23"), 3, 180)]


def test_updated_ticket_is_counted_only_in_its_latest_group(spark, tmp_path):
    harness = StreamingJobHarness(spark, "restated-summary", tmp_path)
    harness.deliver([change(n, n, call(f"2024-03-0{n} 10:00")) for n in (1, 2, 3)])
    unchanged_path = harness.job.result.paths()[0]
    harness.deliver([change(4, 2, call("11:00", client_id=7)), change(5, 3, None)])
    assert harness.result("client_id", "call_hour") == [(1, 10), (7, 11)]
    assert unchanged_path in harness.job.result.paths()
