import json

import pyarrow.parquet as pq
import pytest

from ringtally.cli import build_parser, main
from ringtally.schemas import CALL_LOG, COARSE_SUMMARY, TICKET
from ringtally.streaming.jobs import build_job
from tests.rough_data import write_tables
from tests.rows import at, call, change, make_df, to_arrow, values
from tests.worked_example import TICKETS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a temp directory with input tables in ``data``."""
    (tmp_path / "data").mkdir()
    write_tables(
        tmp_path / "data",
        call_tickets=TICKETS,
        call_log=[{"fecha": at("10:00")}],
        stored_summary=[{"total_calls": 1}],
        ticket_changes=[change(1, 1, call("10:00"))],
    )

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_summary_table_lifecycle(spark, tmp_path, run):
    path_args = "--data-dir @/data --target @/summary"
    assert json.loads(run(f"adopt-summary {path_args}")) == {"rows": 1}
    assert json.loads(run(f"full-load {path_args}"))["rows_inserted"] == 4
    assert (
        json.loads(run(f"incremental-load {path_args} --now 2024-03-05T12:30"))[
            "rows_after"
        ]
        == 5
    )
    assert (
        json.loads(run(f"refresh {path_args} --now 2024-03-05T12:30"))["rows_after"]
        == 4
    )
    assert (
        len(
            json.loads(
                run(f"backfill {path_args} --first 2024-03-04 --last 2024-03-05")
            )
        )
        == 2
    )
    assert json.loads(run(f"repair {path_args} --last-load 2024-03-05T12:00")) == {
        "hours_restated": 1
    }
    run("show-summary --target @/summary --output @/copy")
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 4
    run("show-runs --target @/summary --output @/runs")
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 3


def test_loads_work_on_partitioned_inputs(run):
    run("partition-inputs --data-dir @/data --target @/dated")
    report = run("refresh --data-dir @/dated --target @/summary --now 2024-03-05T12:30")
    assert json.loads(report)["rows_read"] == len(TICKETS)


def test_cycle_runs_only_due_loads(run):
    schedule_args = "--first-run 2024-03-05T12:00 --now 2024-03-05T12:09 --whole-hours"
    command = f"cycle --data-dir @/data --target @/summary {schedule_args}"
    assert [report["rows_after"] for report in json.loads(run(command))] == [2, 3]
    assert json.loads(run(command)) == []


def test_additive_summary_serves_reports_and_rejects_incompatible_loads(run):
    path_args = "--data-dir @/data --target @/summary"
    run(f"full-load {path_args} --layout additive")
    run(f"refresh {path_args} --now 2024-03-05T12:30")
    with pytest.raises(ValueError, match="another layout"):
        run(f"incremental-load {path_args} --now 2024-03-05T12:30")
    expected_lines = run("query campaign_analysis --data-dir @/data").splitlines()
    assert set(run("report --of campaigns --summary @/summary").splitlines()) == set(
        expected_lines
    )


def test_migrated_summary_can_be_refreshed_and_published(spark, tmp_path, run):
    count_columns = [
        name for name in COARSE_SUMMARY.names if name.startswith(("total", "abandoned"))
    ]
    write_tables(tmp_path, stored_summary=[dict.fromkeys(count_columns, 0)])
    run("migrate-summary --data-dir @ --target @/new --quarantine @/aside")
    run("refresh --data-dir @/data --target @/new --now 2024-03-05T12:30")
    assert "copies" in run("show-summary --target @/new")
    run("publish --summary @/new --target @/current")
    assert spark.read.parquet(str(tmp_path / "current")).count() == 5


def test_repair_merges_late_tickets_into_streaming_summary(spark, tmp_path, run):
    (tmp_path / "inbox").mkdir()
    tickets = [call("10:00"), call("10:10", create_date=at("15:00"))]
    pq.write_table(to_arrow(tickets, TICKET), tmp_path / "inbox" / "a.parquet")
    summary = build_job(
        spark, "hourly-summary", str(tmp_path / "hourly-summary")
    ).result
    for job in ("hourly-summary", "ticket-landing"):
        run(f"stream --job {job} --inbox @/inbox --target @/{job} --until-caught-up")
    assert values(summary.read(), "total_calls") == [(1,)]
    run(
        f"repair --tickets @/ticket-landing/tickets --target {summary.path} --last-load 2024-03-05"
    )
    assert values(summary.read(), "total_calls", "handle_time_sum") == [(2, 120)]


def test_loads_read_from_ingested_and_catalog_tables(spark, tmp_path, run):
    run("merge-feed --data-dir @/data --target @/feed")
    assert (
        json.loads(run("full-load --tickets @/feed --target @/summary"))[
            "rows_inserted"
        ]
        == 1
    )

    make_df(spark, [call("10:30", 30)] * 2).select(*TICKET.names[::-1]).createTempView(
        "other"
    )
    command_prefix = "combine --target combined --sources feed=@/feed other="
    expected_counts = {"tickets_read": {"feed": 1, "other": 2}, "rows_inserted": 1}
    assert json.loads(run(f"{command_prefix}other")) == expected_counts
    with pytest.raises(ValueError, match="lacks the columns"):
        run(f"{command_prefix}@/data/call_log.parquet")
    columns = ("feed_calls", "other_calls", "avg_handle_time_sec")
    assert values(spark.table("combined"), *columns) == [(1, 2, 40)]

    erase_report = json.loads(run("erase-expired --target @/feed --now 2025-01-01"))
    assert erase_report["tickets_erased"] == 1
    superseded = json.loads(run("show-superseded --target @/feed --keep-versions 1"))
    assert erase_report["left_to_remove"] == superseded != []


def test_refresh_reads_only_date_partitions_of_appended_tickets(tmp_path, run):
    run("partition-inputs --data-dir @/data --target @/dated")
    for path in (tmp_path / "dated" / "call_tickets.parquet").rglob("part-*"):
        # Deliberately corrupt the file so that any job reading it fails.
        path.write_bytes(bytes(path.stat().st_size))
    pq.write_table(
        to_arrow([call("2024-03-07 10:00")], TICKET), tmp_path / "new.parquet"
    )
    run("append-tickets --tickets @/new.parquet --data-dir @/dated")
    report = run("refresh --data-dir @/dated --target @/summary --now 2024-03-07T11:00")
    assert json.loads(report)["rows_read"] == 1


def test_queries_accept_parameters_as_cli_options(run):
    assert "2024-03-05" in run("query daily_call_report --data-dir @/data")
    assert "2024-03-05" not in run(
        "query daily_call_report --data-dir @/data --days-back 1"
    )
    assert "2024-03-05" in run("daily-report --data-dir @/data --now 2024-03-06T00:00")


def test_ingest_and_export_commands(tmp_path, run):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.tsv").write_text(
        "header\n" + "\t" * (len(TICKET) - 1) + "\nshort\n"
    )
    load_report = json.loads(run("load-exports --files @/files --target @/exports"))
    assert load_report == {"tickets": 1, "quarantined": 1, "files": 1}
    assert json.loads(run("merge-feed --data-dir @/data --target @/feed")) == {
        "ticket_states": 1
    }
    run("export --data-dir @/data --target @/extract")
    assert len(list((tmp_path / "extract").glob("client_id=*"))) == 2
    migration_report = run(
        "migrate-summary --data-dir @/data --target @/new --quarantine @/aside"
    )
    assert json.loads(migration_report) == {"migrated": 0, "quarantined": 1}


def test_callers_are_counted_from_stored_sketches(run):
    assert json.loads(run("sketch-callers --data-dir @/data --target @/s")) == {
        "sketches": 2
    }
    output = run("count-callers --sketches @/s --first 2024-03-01 --last 2024-03-31")
    assert "|9|1|" in output.replace(" ", "")


def test_stream_runs_until_caught_up(spark, tmp_path, run):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow([{"fecha": at("10:00")}], CALL_LOG), tmp_path / "inbox" / "a.parquet"
    )
    run("stream --job daily-figures --inbox @/inbox --target @/daily --until-caught-up")
    assert (
        build_job(spark, "daily-figures", str(tmp_path / "daily")).result.read().count()
        == 1
    )


def test_saved_model_can_be_loaded_for_scoring(run):
    run(
        "train --model abandonment --data-dir @/data --target @/model --holdout-start 2024-03-06"
    )
    output = run(
        "score --model abandonment --data-dir @/data --saved @/model --first 2024-03-05"
    )
    assert "baseline_risk" in output


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "staffing_requirement" in capsys.readouterr().out
