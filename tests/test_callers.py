import math
from collections import defaultdict
from datetime import date

import pytest

from ringtally.callers import reach
from ringtally.callers.audiences import audience_overlap
from ringtally.callers.episodes import find_episodes
from ringtally.callers.follow_ups import recovery_of_abandoned
from ringtally.callers.queries import approx_unique_callers
from ringtally.sources.tables import read_tickets
from ringtally.sqltext import load_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, call, make_df, missed, values


def test_recovery_requires_strictly_later_answer_within_one_day(spark):
    tickets = [
        missed("10:00", source_number="1"),
        call("10:00", source_number="1"),
        call("2024-03-06 10:00:00.000001", source_number="1"),
        missed("10:00", source_number="2"),
        call("2024-03-06 10:00", source_number="(2)"),
        missed("10:00", source_number="3"),
        call("11:00", source_number="3"),
        call("11:00", source_number="3", direction="OUT"),
    ]
    recovery_df = recovery_of_abandoned(make_df(spark, tickets))
    assert values(recovery_df, "caller", "recovered_at", "outcome") == [
        ("1", None, "lost"),
        ("2", at("2024-03-06 10:00"), "called_again"),
        ("3", at("11:00"), "called_back"),
    ]


def test_episode_ends_when_inactivity_gap_exceeds_one_day(spark):
    tickets = [
        missed("09:00"),
        missed("10:00"),
        call("10:00"),
        call("2024-03-06 10:00", agent_id="A2"),
        missed("2024-03-07 10:00:00.000001"),
    ]
    episodes_df = find_episodes(make_df(spark, tickets))
    assert values(
        episodes_df, "first_start", "calls", "agents", "failed_before_answer"
    ) == [
        (at("09:00"), 4, 2, 1),
        (at("2024-03-07 10:00:00.000001"), 1, 0, 1),
    ]


def test_audience_overlap_is_independent_of_tile_size(spark, rough_dir):
    tickets_df = read_tickets(spark, rough_dir)
    assert_same_rows(
        audience_overlap(tickets_df, tile_size=3), audience_overlap(tickets_df)
    )


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_approx_unique_callers_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    callers_by_client = defaultdict(lambda: defaultdict(list))
    for row in run_sql(load_sql("operators/calls"), data_dir).to_pylist():
        if row["caller"]:
            callers_by_client[row["client_id"]][row["call_date"]].append(row["caller"])

    estimates = approx_unique_callers(spark, data_dir).collect()
    assert len(estimates) == sum(map(len, callers_by_client.values()))
    for row in estimates:
        callers_by_day = callers_by_client[row.client_id]
        assert row.calls == len(callers_by_day[row.call_date])
        for column, window_days in (
            ("callers_day", 1),
            ("callers_7d", 7),
            ("callers_to_date", math.inf),
        ):
            distinct_callers = {
                c
                for day in callers_by_day
                if 0 <= (row.call_date - day).days < window_days
                for c in callers_by_day[day]
            }
            assert row[column] == pytest.approx(len(distinct_callers), rel=0.03, abs=1)


def test_stored_sketches_support_date_range_queries_and_daily_overwrites(
    spark, tmp_path
):
    def make_daily_calls(day, numbers):
        return [
            call(f"2024-03-0{day} 10:00", source_number=str(number))
            for number in numbers
        ]

    table = reach.sketch_table(spark, tmp_path)
    first_load = make_daily_calls(1, range(20)) + make_daily_calls(2, [999])
    second_load = make_daily_calls(2, range(10, 30)) + make_daily_calls(
        3, range(100, 105)
    )
    for tickets in (first_load, second_load):
        reach.store_daily_sketches(make_df(spark, tickets), table)
    assert reach.unique_callers_between(
        table.read(), date(2024, 3, 1), date(2024, 3, 2)
    ).first() == (1, 30)
