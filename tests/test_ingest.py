from functools import partial
from itertools import permutations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from ringtally.ingest import exports
from ringtally.ingest.changes import (
    get_active_tickets,
    merge_changes,
    ticket_state_table,
)
from ringtally.ingest.exports import ExportTables, load_export_lines
from ringtally.operators.id_ranges import build_range_filter
from ringtally.schemas import CALL_LOG, EXPORT_LINE, TICKET, TICKET_CHANGE
from ringtally.session import overridden
from ringtally.sources.exports import parse_lines, read_export_files
from ringtally.sources.tables import conform
from tests.faults import SimulatedFailure, stopped_at_record
from tests.metrics import rows_read
from tests.rows import at, call, change, make_df, values


def line(**fields):
    return "\t".join(fields.get(name, "\\N") for name in TICKET.names)


def make_export_lines_df(spark, lines, file_name="a.tsv"):
    rows = [
        {"file_name": file_name, "line_no": n, "raw_line": t}
        for n, t in enumerate(lines, 1)
    ]
    return make_df(spark, rows, EXPORT_LINE)


def test_lines_are_rejected_with_first_matching_reason(spark):
    # These malformed lines are synthetic test data.
    cases = [
        (None, "field_count"),
        (line() + "\t", "field_count"),
        (line(talk_time="1.0", start_time="never"), "bad_integer"),
        (line(talk_time="2147483648"), "bad_integer"),
        (line(talk_time="7\n"), "bad_integer"),
        (line(start_time="2023-02-29 10:00:00"), "bad_timestamp"),
        (line(start_time="0000-01-01 00:00:00"), "bad_timestamp"),
        (
            line(client_id="2147483648", talk_time="-2147483648", ring_time="0" * 30),
            None,
        ),
    ]
    parsed = parse_lines(make_export_lines_df(spark, [text for text, _ in cases]))
    assert [row[1] for row in values(parsed, "line_no", "reject_reason")] == [
        r for _, r in cases
    ]


def test_sentinel_values_become_null_unless_meaningful(spark):
    zero_ts = "0000-00-00 00:00:00"
    text = line(
        start_time="2024-03-10 02:30:00.5",
        end_time=zero_ts,
        answer_time=zero_ts,
        status="",
    )
    ticket = (
        parse_lines(make_export_lines_df(spark, [text]))
        .select(*TICKET.names)
        .first()
        .asDict()
    )
    assert {name: value for name, value in ticket.items() if value is not None} == {
        "start_time": at("2024-03-10 02:30:00.5"),
        "answer_time": zero_ts,
        "status": "",
        "agent_id": "\\N",
    }


def test_conform_casts_string_columns_to_declared_schema(spark):
    raw_df = spark.sql("""
        VALUES ('2024-03-10 02:30:00', 'perdida', '7', 1), ('0000-00-00 00:00:00', '', NULL, 2)
        AS log(fecha, estado, duracion_segundos, unknown_column)""")
    typed_df = conform(raw_df, CALL_LOG)
    assert typed_df.dtypes == make_df(spark, [], CALL_LOG).dtypes
    assert typed_df.collect() == [
        (at("2024-03-10 02:30"), "perdida", 7),
        (None, "", None),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a.tsv": [f"líne {n}" * (n % 3) for n in range(400)],
        "b.tsv": ["only\rone"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{text}\n" for text in lines).encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = values(read_export_files(spark, str(tmp_path)), *EXPORT_LINE.names)
    assert actual == [
        (name, *entry) for name in files for entry in enumerate(files[name], 1)
    ]


@pytest.mark.parametrize("fatal_record", [2, 3])
def test_failed_export_load_completes_on_retry(spark, tmp_path, fatal_record):
    tables = ExportTables.at(spark, tmp_path)
    lines = make_export_lines_df(
        spark, ["header", line(talk_time="5"), line(talk_time="5"), "cut short"]
    )
    with pytest.raises(SimulatedFailure), stopped_at_record(fatal_record):
        load_export_lines(lines, tables)
    load_export_lines(lines.union(lines), tables)
    assert values(tables.tickets.read(), "line_no") == [(2,), (3,)]
    assert values(tables.quarantine.read(), "raw_line", "reject_reason") == [
        ("cut short", "field_count")
    ]
    assert values(tables.manifest.read(), "accepted", "rejected", "talk_sec") == [
        (2, 1, 10)
    ]


CHANGE_BATCHES = (
    [
        change(1, 1, call("10:00")),
        change(2, 2, call("10:00")),
        change(3, 3, call("10:00")),
    ],
    [change(4, 1, None), change(5, 2, None)],
    [change(6, 2, call("2024-03-01 09:00")), change(7, 3, call(None, agent_id=None))],
)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_independent_of_batch_order(spark, tmp_path, order):
    state_table = ticket_state_table(spark, tmp_path)
    for batch_index in order:
        merge_changes(
            make_df(spark, CHANGE_BATCHES[batch_index] * 2, TICKET_CHANGE), state_table
        )
    assert values(
        get_active_tickets(state_table.read()), "ticket_id", "start_time", "agent_id"
    ) == [
        (2, at("2024-03-01 09:00"), "A1"),
        (3, None, None),
    ]


def test_replayed_or_failed_batch_leaves_state_unchanged(spark, tmp_path):
    state_table = ticket_state_table(spark, tmp_path)
    merge_changes(make_df(spark, CHANGE_BATCHES[0], TICKET_CHANGE), state_table)
    committed_version = state_table.current()
    merge_changes(make_df(spark, CHANGE_BATCHES[0], TICKET_CHANGE), state_table)
    with pytest.raises(SimulatedFailure), stopped_at_record(1):
        merge_changes(make_df(spark, CHANGE_BATCHES[1], TICKET_CHANGE), state_table)
    assert state_table.current() == committed_version
    assert get_active_tickets(state_table.read()).count() == 3


def test_range_filter_covers_all_input_ids(spark):
    ids = [-(2**63), *(n**5 for n in range(-50, 3000, 7)), 2**63 - 1]
    ids_df = spark.range(1).select(explode(lit(ids)).alias("id"))
    assert ids_df.filter(build_range_filter(ids_df, "id")).count() == len(ids)
    assert (
        spark.range(2**62, 2**62 + 1).filter(build_range_filter(ids_df, "id")).isEmpty()
    )


def test_merge_scan_size_does_not_grow_with_history(spark, tmp_path):
    seed_df = make_df(spark, [change(1, 0, call("2024-02-01 10:00"))], TICKET_CHANGE)
    corrections = [change(2, -1, call("09:00"))]
    batch_df = make_df(
        spark, [change(3, -1, None), change(4, 10**9, call("10:00"))], TICKET_CHANGE
    )
    read_counts = []
    for size in (2000, 20_000):
        state_table = ticket_state_table(spark, tmp_path / str(size))
        history_df = seed_df.withColumn(
            "ticket_id", explode(sequence(lit(1), lit(size)))
        )
        merge_changes(
            history_df.union(make_df(spark, corrections, TICKET_CHANGE)), state_table
        )
        read_counts.append(
            rows_read(spark, partial(merge_changes, batch_df, state_table))
        )
        assert get_active_tickets(state_table.read()).count() == size + 1
    assert read_counts[1] <= read_counts[0] < 2000


def test_export_load_prunes_unrelated_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "LOADS_PER_PART", 1)
    tables = ExportTables.at(spark, tmp_path)
    history_df = make_export_lines_df(spark, [line()] * 2000, "a.tsv")
    load_export_lines(
        history_df.union(make_export_lines_df(spark, [line()] * 2, "z.tsv")), tables
    )
    for line_count in (3, 4):
        batch_df = make_export_lines_df(spark, [line()] * line_count, "m.tsv")
        assert rows_read(spark, partial(load_export_lines, batch_df, tables)) < 200
    assert values(tables.manifest.read(), "accepted", "part") == [
        (1, 0),
        (3, 1),
        (1999, 0),
    ]


def test_retry_after_intervening_load_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "LOADS_PER_PART", 1)
    tables = ExportTables.at(spark, tmp_path)
    batch_df = make_export_lines_df(spark, [line()] * 3)
    with pytest.raises(SimulatedFailure), stopped_at_record(2):
        load_export_lines(batch_df, tables)
    load_export_lines(make_export_lines_df(spark, [line()] * 2, "b.tsv"), tables)
    load_export_lines(batch_df, tables)
    assert tables.tickets.count() == 3
