import csv
from datetime import date
from pathlib import Path

import pytest

from ringtally.operators.summary import call_measures
from ringtally.plans.queries import summary_additive_load
from ringtally.reports import kpis
from ringtally.reports.call_log import recent_daily_figures
from ringtally.reports.extract import export_daily_figures, extract_table
from ringtally.reports.trends import daily_trend
from ringtally.schemas import CALL_LOG, CLIENT
from ringtally.sources.tables import read_tickets
from tests.compare import assert_same_rows
from tests.faults import SimulatedFailure, stopped_at_record
from tests.rows import at, call, make_df, values


def test_daily_report_is_sorted_by_date_descending(spark):
    rows = [
        (at("2024-03-01 11:59:59"), "contestada", 100),
        (at("2024-03-01 12:00"), "contestada", 1),
        (at("2024-03-01 18:00"), "perdida", 2),
        (at("2024-03-01 19:00"), None, None),
        (at("2024-04-01 09:00"), "contestada", 30),
    ]
    log_df = make_df(
        spark, [dict(zip(CALL_LOG.names, row, strict=True)) for row in rows], CALL_LOG
    )
    assert recent_daily_figures(log_df, at("2024-03-31 12:00")).collect() == [
        (date(2024, 4, 1), 1, 1, 30),
        (date(2024, 3, 1), 3, 1, 1),
    ]


@pytest.fixture(scope="module")
def stored_additive_summary(spark, rough_dir):
    return summary_additive_load(spark, rough_dir)


REPORTS = {
    "agents": kpis.kpis_by_agent,
    "campaigns": lambda measures: kpis.kpis_by(measures, kpis.CAMPAIGN_KEY),
    "drilldown": kpis.drilldown,
    "abandonment": kpis.abandonment_by_range,
    "hours": kpis.calls_by_hour,
    "trend": lambda measures: daily_trend(
        measures, date(2024, 3, 1), date(2024, 3, 18)
    ),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_from_summary_match_reports_from_tickets(
    spark, rough_dir, stored_additive_summary, name
):
    ticket_measures = call_measures(read_tickets(spark, rough_dir))
    assert_same_rows(
        REPORTS[name](stored_additive_summary), REPORTS[name](ticket_measures)
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # These synthetic campaign names cover edge cases for CSV writers and readers.
    names = [
        "",
        " ",
        '""',
        ' a,"b" ',
        "\\N",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "null",
        "ñ📞\t",
    ]
    tickets = [
        call("10:00", campaign_name=n, direction=d) for n in names for d in ("", None)
    ]
    target = extract_table(spark, tmp_path / "export")
    export_daily_figures(
        call_measures(make_df(spark, tickets)), make_df(spark, [], CLIENT), target
    )

    expected = [(name, direction) for name in sorted(names) for direction in (None, "")]
    assert values(target.read(), "campaign_name", "direction") == expected
    (path,) = Path(target.path).glob("*/*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(
            row["campaign_name"] for row in csv.DictReader(csv_file)
        ) == sorted(names * 2)


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    def run_export(*client_ids):
        tickets = make_df(
            spark, [call("10:00", client_id=client_id) for client_id in client_ids]
        )
        target = extract_table(spark, tmp_path / "export")
        export_daily_figures(call_measures(tickets), make_df(spark, [], CLIENT), target)

    run_export(1, 2)
    run_export(2, 3)
    with pytest.raises(SimulatedFailure), stopped_at_record(1):
        run_export(4)
    partition_dirs = sorted(path.name for path in (tmp_path / "export").glob("*/"))
    assert partition_dirs == ["client_id=2", "client_id=3"]
    csv_df = spark.read.csv(str(tmp_path / "export"), header=True)
    assert values(csv_df, "client_id", "total_calls") == [(2, "1"), (3, "1")]
