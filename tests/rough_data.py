"""Small tables that exercise edge cases. All names, numbers and malformed lines are synthetic.

Low-cardinality keys and coarse timestamps make ties, boundary values and hot keys common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ringtally import schemas
from ringtally.functions.ranges import COARSE_RANGES, FINE_EDGES, FINE_RANGES
from ringtally.functions.tickets import NO_AGENT, ZERO_DATE
from tests.rows import call, change, missed

SCHEMAS = {
    "call_tickets": schemas.TICKET,
    "client_accounts": schemas.CLIENT,
    "call_log": schemas.CALL_LOG,
    "stored_summary": schemas.STORED_SUMMARY,
    "ticket_changes": schemas.TICKET_CHANGE,
    "ticket_export": schemas.EXPORT_LINE,
    "agency_tickets": schemas.TICKET,
    "agent_logins": schemas.AGENT_EVENT,
}

_DAYS = [date(2024, 2, day) for day in (4, 5, 17, 19, 29)]
_DAYS += [date(2024, 3, day) for day in (3, 4, 6, 7, 9, 10, 10, 11, 17, 18, 18, 18, 19)]
_HOURS = [0, 1, 2, 3, 13, 14, 14, 15, 16, 23]
_EXTREME_TIMES = [
    datetime(1, 1, 2),
    datetime(1900, 1, 1, 0, 0, 0, 700000),
    datetime(1969, 12, 31, 23, 59, 58, 300000),
    datetime(9999, 12, 1),
]
_PLACEHOLDER_TIMES = [datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
_NAMES = [
    "Ana",
    "ana ",
    "ANA",
    "Íñigo",
    "N/A",
    "",
    None,
    "📞" * 255 + "a",
    "📞" * 255 + "b",
]
_CAMPAIGNS = [
    "Sales",
    "Sales",
    "sales ",
    ' a,"b" ',
    "two\r\nlines\n",
    "\\",
    NO_AGENT,
    "",
    None,
]
_NUMBERS = ["5550100"] * 4 + [
    "555-0100",
    "+5550101",
    "05550101",
    "5550102",
    "anonymous",
    "",
    None,
]
_DURATIONS_SEC = [
    *FINE_EDGES,
    *(edge + 1 for edge in FINE_EDGES),
    -1,
    0,
    0,
    300,
    600,
    4000,
    None,
]
_EDGE_CASE_INTEGERS = [
    "1.5",
    " 7",
    "+7",
    "1e3",
    "2147483648",
    "9" * 20,
    "-",
    "007",
    "-0",
    "٣",
    "",
    "7\n",
]
_EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:60",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00.",
    "2024-03-10 02:30:00.1234567",
    "2024-03-10 02:30:00Z",
    "2024-03-10 02:30:00\n",
    "2024-3-1 02:30:00",
    ZERO_DATE,
    "",
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_dirty_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    accounts = [
        (1, "One"),
        (1, ' A, "first" '),
        (2, None),
        (4, "Idle"),
        (5, ""),
        (None, "No id"),
    ]
    return write_tables(
        data_dir,
        call_tickets=_add_duplicates(rng, [_random_ticket(rng) for _ in range(2500)])
        + _make_placeholder_tickets(),
        client_accounts=[
            {"client_id": client_id, "name": name} for client_id, name in accounts
        ],
        call_log=_add_duplicates(rng, [_random_call_log_row(rng) for _ in range(200)])
        + [{"fecha": time} for time in _PLACEHOLDER_TIMES],
        stored_summary=_add_duplicates(
            rng, [_random_summary_row(rng) for _ in range(1500)]
        ),
        ticket_changes=_add_duplicates(
            rng, [_random_ticket_change(rng, index) for index in range(600)]
        )
        + [
            change(n, n, ticket)
            for n, ticket in enumerate(_make_placeholder_tickets(), 1000)
        ],
        ticket_export=_add_duplicates(rng, _random_export_lines(rng)),
        agency_tickets=_add_duplicates(rng, [_random_ticket(rng) for _ in range(300)]),
        agent_logins=_add_duplicates(
            rng, [_random_agent_event(rng) for _ in range(900)]
        ),
    )


def _make_placeholder_tickets():
    """Build enough on-time tickets at the minimum and maximum timestamps to trigger alerts."""
    answered = [
        call(time, 0, queue_date=time, queue_time=0) for time in _PLACEHOLDER_TIMES
    ]
    return answered + [missed(time, 0) for time in _PLACEHOLDER_TIMES] * 4


def _random_agent_event(rng):
    return {
        "agent_id": _pick_value_or_outlier(
            rng, f"A{rng.randrange(4)}", NO_AGENT, "", "never calls", None
        ),
        "event_type": _pick_value_or_outlier(
            rng, rng.choice(["LOGIN", "LOGOUT"]), "login", "LOGOUT ", None
        ),
        "event_time": _pick_value_or_outlier(
            rng, _random_timestamp(rng), datetime(2024, 3, 18, 16, 20), None
        ),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _pick_value_or_outlier(rng, value, *outliers):
    return value if rng.random() < 0.8 else rng.choice(outliers)


def _random_timestamp(rng):
    if rng.random() < 0.02:
        return rng.choice(_EXTREME_TIMES)
    return datetime.combine(rng.choice(_DAYS), datetime.min.time()) + timedelta(
        hours=rng.choice(_HOURS),
        minutes=rng.choice([0, 0, 5, 20, 30, 55]),
        microseconds=_pick_value_or_outlier(rng, 0, -1, 1, 900000, 7000000),
    )


def _random_ticket(rng):
    start = _random_timestamp(rng)
    delay = timedelta(
        seconds=_pick_value_or_outlier(
            rng, 300, -1, 0, 3600, 7200, 7200.000001, 400000, 2000000
        )
    )
    duration = timedelta(
        seconds=rng.choice([-3, 0, 0.2, 7.5, 61, 300, 300, 900, 2700, 100000])
    )
    return {
        "client_id": _pick_value_or_outlier(rng, 1, 2, 3, 5, None),
        "create_date": _pick_value_or_outlier(rng, start + delay, start + delay, None),
        "start_time": _pick_value_or_outlier(rng, start, start, start, None),
        "answer_time": rng.choice(
            [str(start)[:19]] * 3
            + [ZERO_DATE, rng.choice([*_EDGE_CASE_TIMESTAMPS, ZERO_DATE + " ", None])]
        ),
        "end_time": _pick_value_or_outlier(
            rng, start + duration, start + duration, None
        ),
        "queue_date": _pick_value_or_outlier(
            rng, start, start + timedelta(seconds=5), None
        ),
        "queue_answer": rng.choice([ZERO_DATE, "", None]),
        "source_number": _pick_value_or_outlier(
            rng, rng.choice(_NUMBERS), f"55501{rng.randrange(100):02d}"
        ),
        "status": _pick_value_or_outlier(
            rng, "DONE", "ABANDONED", "RECORDING", "recording ", None
        ),
        "campaign_id": rng.choice([10, 10, 10, 11, 12, -1, None]),
        "campaign_name": _pick_value_or_outlier(rng, "Sales", *_CAMPAIGNS),
        "direction": _pick_value_or_outlier(
            rng, rng.choice(["IN", "IN", "OUT"]), "in", "OUT ", None
        ),
        "agent_id": _pick_value_or_outlier(
            rng,
            rng.choice(["A1", "A1", f"A{rng.randrange(9)}"]),
            NO_AGENT,
            "\\n ",
            "N",
            "",
            None,
        ),
        "agent_name": rng.choice(["Ana", None, rng.choice(_NAMES)]),
        "talk_time": rng.choice(_DURATIONS_SEC),
        "queue_time": rng.choice([*_DURATIONS_SEC, 2**31 - 1]),
        "ring_time": rng.choice([0, 3, -(2**31), None]),
        "is_answered": rng.choice([1, 1, 0, 2, None]),
        "marker_type": _pick_value_or_outlier(rng, "QUEUE", "queue", "MANUAL", None),
        "post_call_time": rng.choice([*_DURATIONS_SEC, -(2**31)]),
        "typification_code": rng.choice(
            ["I01", " i01 ", "I02", "é3", "NONE", "\tI01", " ", None]
        ),
        "typification_desc": rng.choice(
            ["Balance", "balance due", "ｚ", "🙂", "", None]
        ),
    }


def _random_call_log_row(rng):
    return {
        "fecha": _pick_value_or_outlier(
            rng, _random_timestamp(rng), datetime(2024, 2, 17, 16, 20), None
        ),
        "estado": rng.choice(
            ["contestada", "CONTESTADA", "contestada ", "perdida", None]
        ),
        "duracion_segundos": rng.choice([1, 2, -7, -100, 2**31 - 1, -(2**31), None]),
    }


def _random_summary_row(rng):
    ticket = _random_ticket(rng)
    row = {name: ticket.get(name) for name in schemas.SUMMARY_KEY}
    row |= {
        "call_date": rng.choice(
            [date(2024, 3, 18), rng.choice([*_DAYS, date(2024, 4, 1), None])]
        ),
        "call_hour": rng.choice([13, 14, 15, 16, None]),
        "total_calls": _pick_value_or_outlier(rng, 3, 1, None),
        "total_answered": _pick_value_or_outlier(rng, 1, 0, None),
        "total_unanswered": 2,
        "avg_handle_time_sec": rng.choice([Decimal("1.333333"), None]),
    }
    for bucket in rng.choice([FINE_RANGES, COARSE_RANGES]):
        row[bucket.column] = rng.choices([0, 1, None], [90, 9, 1])[0]
    return row


def _random_ticket_change(rng, index):
    op = rng.choice(["I", "U", "U", "U", "D", "d"])
    status = rng.choice(
        ["QUEUED", "DIALING", "RECORDING", "DONE", "DONE", "(deleted)", None]
    )
    ticket = _random_ticket(rng) | {"status": status}
    return (_pick_value_or_outlier(rng, {}, ticket) if op == "D" else ticket) | {
        "change_id": (index - 100) * 100003,
        "ticket_id": rng.choice([7, rng.randrange(150), rng.randrange(150)]),
        "op": op,
        "changed_at": _pick_value_or_outlier(
            rng, _random_timestamp(rng), datetime(2024, 3, 11), datetime(2024, 3, 15)
        ),
    }


def _random_export_lines(rng):
    header = "\t".join(schemas.TICKET.names)
    line_counts = {"a.tsv": 300, "b ñ/c=d.tsv": 100, "": 5, "only_header.tsv": 1}
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "raw_line": header if line_no == 1 else _random_raw_line(rng),
        }
        for name, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
    ]


def _random_raw_line(rng):
    fields = {
        name: NO_AGENT if v is None else str(v)
        for name, v in _random_ticket(rng).items()
    }
    if rng.random() < 0.25:
        fields[rng.choice(["client_id", "talk_time"])] = rng.choice(_EDGE_CASE_INTEGERS)
    if rng.random() < 0.25:
        fields[rng.choice(["start_time", "queue_date"])] = rng.choice(
            _EDGE_CASE_TIMESTAMPS
        )
    line = "\t".join(fields.values())
    return _pick_value_or_outlier(rng, line, line + "\t", line[:40], "", None)
