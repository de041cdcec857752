"""Helpers for building small test inputs. All names and phone numbers in the tests are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringtally import schemas
from ringtally.functions.tickets import NO_AGENT, ZERO_DATE


def at(time: str | datetime | None) -> datetime | None:
    """Parse a timestamp string. The date defaults to Tuesday 2024-03-05."""
    if not isinstance(time, str):
        return time
    return datetime.fromisoformat(time if "-" in time else f"2024-03-05 {time}")


def call(start: str | datetime | None, seconds: float = 60, **columns) -> dict:
    """Build a ticket for an answered inbound call, created at the call's end time."""
    start = at(start)
    end = start and start + timedelta(seconds=seconds)
    return {
        "client_id": 1,
        "create_date": end,
        "start_time": start,
        "answer_time": "2024-03-05 00:00:00",
        "end_time": end,
        "source_number": "5550100",
        "status": "DONE",
        "campaign_id": 10,
        "campaign_name": "Sales",
        "direction": "IN",
        "agent_id": "A1",
        "agent_name": "Ana",
        "talk_time": min(int(seconds), 2**31 - 1),
        "is_answered": 1,
        "marker_type": "MANUAL",
    } | columns


def missed(start: str | datetime | None, seconds: float = 10, **columns) -> dict:
    """Build a ticket for an unanswered inbound call."""
    unanswered = {"agent_id": NO_AGENT, "agent_name": None, "answer_time": ZERO_DATE}
    return call(start, seconds, **unanswered, is_answered=0) | columns


def change(change_id: int, ticket_id: int, ticket: dict | None) -> dict:
    """Build a CDC record that upserts the ticket, or deletes it if ``ticket`` is None."""
    metadata = {
        "change_id": change_id,
        "ticket_id": ticket_id,
        "changed_at": at("12:00"),
    }
    return metadata | ({"op": "U", **ticket} if ticket else {"op": "D"})


def to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.TICKET
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
