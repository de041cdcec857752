import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from ringtally.operators.summary import call_measures
from ringtally.sources.tables import read_tickets
from ringtally.sqltext import load_sql
from ringtally.workforce.activity import hourly_occupancy, overlapping_talks
from ringtally.workforce.identity import kpis_by_person, resolve_people
from ringtally.workforce.rankings import draw_review_sample
from ringtally.workforce.staffing import min_agents_for_service_level
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, call, make_df, missed, values


def test_busy_time_is_split_by_hour_without_double_counting(spark):
    tickets = [
        call("10:58", 240, post_call_time=60),
        call("10:59", 60),
        call("11:02", 120),
    ]
    assert values(
        hourly_occupancy(make_df(spark, tickets)), "hour_start", "busy_sec"
    ) == [
        (at("10:00"), 120),
        (at("11:00"), 240),
    ]


def test_adjacent_and_duplicate_calls_do_not_count_as_overlaps(spark):
    long_call = call("10:00", 600)
    tickets = [
        long_call,
        long_call,
        call("10:01", 60),
        call("10:01:30", 60),
        call("10:10", 60),
    ]
    assert overlapping_talks(make_df(spark, tickets)).collect() == [
        ("A1", 4, 3, 3, 150)
    ]


def reference_service_level(agents, load, wait_in_service_times):
    def poisson_pmf(k):
        return math.exp(k * math.log(load) - load - math.lgamma(k + 1))

    all_busy_term = poisson_pmf(agents) * agents / (agents - load)
    wait_probability = all_busy_term / (
        all_busy_term + sum(map(poisson_pmf, range(agents)))
    )
    return 1 - wait_probability * math.exp(-(agents - load) * wait_in_service_times)


@pytest.mark.parametrize(
    ("load", "wait"), [(0.001, 0.1), (10.0, 1 / 9), (50_000.5, 0.0001)]
)
def test_min_agents_matches_erlang_c_formula(spark, load, wait):
    agents, service_level = (
        spark.range(1)
        .select(min_agents_for_service_level(lit(load), lit(wait), 0.8))
        .first()[0]
    )
    assert service_level >= 0.8
    assert service_level == pytest.approx(
        reference_service_level(agents, load, wait), rel=1e-8
    )
    assert agents - 1 <= load or reference_service_level(agents - 1, load, wait) < 0.8


def test_review_sample_draws_up_to_three_distinct_eligible_calls(spark, rough_dir):
    eligible_by_group = defaultdict(set)
    for row in run_sql(load_sql("operators/calls"), rough_dir).to_pylist():
        if row["was_answered"] and (day := row["call_date"]):
            group = (row["agent_id"], day - timedelta(days=day.weekday()))
            eligible_by_group[group].add(
                (row["start_time"], row["client_id"], row["source_number"])
            )

    sampled_by_group = defaultdict(dict)
    for row in draw_review_sample(read_tickets(spark, rough_dir)).collect():
        assert row.eligible_calls == len(eligible_by_group[row[:2]])
        sampled_by_group[row[:2]][row[4:]] = row.pick
    for group, calls in eligible_by_group.items():
        assert sampled_by_group[group].keys() <= calls
        assert sorted(sampled_by_group[group].values()) == [1, 2, 3][: len(calls)]


def test_review_sample_is_uniform_and_independent_of_row_order(spark):
    calls = [
        call(f"1{hour}:00", agent_id=f"A{n}") for n in range(1000) for hour in range(10)
    ]
    sample = draw_review_sample(make_df(spark, calls))
    counts_by_hour = Counter(row.start_time.hour for row in sample.collect())
    assert all(abs(counts_by_hour[hour] - 300) < 55 for hour in range(10, 20))
    assert_same_rows(
        draw_review_sample(make_df(spark, calls[::-1]).repartition(5)), sample
    )


def shifts(agent_id, agent_name, days, **overrides):
    start_times = (f"2024-03-{day:02d} 10:00" for day in days)
    return [
        call(start, agent_id=agent_id, agent_name=agent_name, **overrides)
        for start in start_times
    ]


@pytest.fixture(scope="module")
def staff_tickets(spark):
    # All names are fictional.
    shared_login_names = [
        "Marta Quiroga",
        *(f"Guest {letter * 3}" for letter in "abcdefgh"),
    ]
    return make_df(
        spark,
        [
            *shifts("A1", "Marta Quiroga", range(1, 11)),
            *shifts("A1", "MARTA QUIROGA ", [2]),
            *shifts("A7", "Quiróga, Martha", range(10, 19)),
            *shifts("A2", "Luis Berrocal", range(1, 9)),
            *shifts("A2", "Luis Zamudio", range(9, 15)),
            *shifts("A3", "Inés Valcarce", range(1, 11)),
            *shifts("A4", "Inés Valcarce", range(1, 11)),
            *shifts("A5", "Luis Zamudio", range(20, 25), client_id=2),
            *shifts("A6", None, [1]),
            *(
                ticket
                for name in shared_login_names
                for ticket in shifts("DESK", name, [1])
            ),
            *shifts("", "luis berrocal", [3]),
            *shifts(None, "Luis Berocal", [3]),
            *shifts("N", "Inés Valcarce", [3]),
            missed("10:00"),
            *shifts("B1", "Marta Quintana", range(1, 8)),
            *shifts("B2", "Marta Quintana", range(8, 15)),
            *shifts("B3", "Maria Quintana", range(8, 15)),
            *shifts("B4", "Maria Quintana", range(1, 15)),
            *shifts("C1", "Mario Torres", range(1, 8)),
            *shifts("C2", "Maria Torres", range(8, 15)),
            *shifts("D1", "Noa Iturbide", range(1, 29, 2)),
            *shifts("D2", "Noa Iturbide", range(2, 29, 2)),
            *(
                t
                for day in range(1, 9)
                for t in shifts(f"E{day}", "Iker Solano", [day])
            ),
            *(
                t
                for login in ("F1", "F2")
                for t in shifts(login, "Eva Ruiz", range(1, 8))
            ),
            *shifts("F3", "Eva Ruiz", range(8, 15)),
            *shifts("G1", "Pablo Arrieta", range(1, 9)),
            *shifts("G2", "Pablo Arrietq", range(9, 19)),
            *shifts("G2", "Pablo Arrieta", [12]),
        ],
    )


@pytest.fixture(scope="module")
def people(staff_tickets):
    return resolve_people(staff_tickets).checkpoint()


@pytest.mark.parametrize(
    ("agent_id", "agent_name", "person_id", "matched_by"),
    [
        pytest.param("A1", "MARTA QUIROGA ", "A1", "login", id="respelt"),
        pytest.param("A2", "Luis Zamudio", "A2", "login", id="renamed"),
        pytest.param("A7", "Quiróga, Martha", "A1", "linked_login", id="new login"),
        pytest.param(
            "A4", "Inés Valcarce", "A4", "login", id="namesake on the same days"
        ),
        pytest.param(
            "A5", "Luis Zamudio", "A5", "login", id="namesake at another client"
        ),
        pytest.param("A6", "N/A", "A6", "login", id="never named"),
        pytest.param("DESK", "Marta Quiroga", "A1", "name", id="shared login"),
        pytest.param("DESK", "Guest aaa", None, "unresolved", id="stranger"),
        pytest.param("", "luis berrocal", "A2", "name", id="blank login"),
        pytest.param(
            None, "Luis Berocal", "A2", "similar_name", id="misspelt without login"
        ),
        pytest.param("N", "Inés Valcarce", None, "unresolved", id="ambiguous"),
        pytest.param(
            "B2", "Marta Quintana", "B1", "linked_login", id="beside a look-alike"
        ),
        pytest.param("B3", "Maria Quintana", "B3", "login", id="the look-alike"),
        pytest.param(
            "C2", "Maria Torres", "C2", "login", id="another name, not a typo"
        ),
        pytest.param("D2", "Noa Iturbide", "D2", "login", id="by turns for weeks"),
        pytest.param("E8", "Iker Solano", "E1", "linked_login", id="a login every day"),
        pytest.param("F3", "Eva Ruiz", "F3", "login", id="two possible predecessors"),
        pytest.param(
            "G2", "Pablo Arrietq", "G1", "linked_login", id="a ticket shows both"
        ),
    ],
)
def test_aliases_resolve_to_people(people, agent_id, agent_name, person_id, matched_by):
    rows = [row for row in people.collect() if row[:2] == (agent_id, agent_name)]
    assert [(row.person_id, row.matched_by) for row in rows] == [
        (person_id, matched_by)
    ]


def test_person_kpis_aggregate_across_aliases(staff_tickets, people):
    kpis = kpis_by_person(call_measures(staff_tickets), people)
    rows = values(kpis, "person_id", "person_name", "total_calls")
    assert rows[:4] == [
        (None, "(no agent)", 1),
        (None, "(unresolved)", 9),
        ("A1", "Marta Quiroga", 21),
        ("A2", "Luis Berrocal", 16),
    ]
    assert sum(row[2] for row in rows) == staff_tickets.count()


def test_aliases_are_unique_and_preserve_ticket_counts(spark, rough_dir):
    tickets = read_tickets(spark, rough_dir)
    aliases = resolve_people(tickets).collect()
    assert len({row[:2] for row in aliases}) == len(aliases)
    login_ticket_count = sum(
        row.tickets for row in aliases if (row.agent_id or "").startswith("A")
    )
    assert login_ticket_count == tickets.filter("agent_id LIKE 'A%'").count()
