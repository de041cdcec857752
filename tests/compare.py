"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "call_tickets",
    "client_accounts",
    "call_log",
    "stored_summary",
    "ticket_changes",
    "ticket_export",
    "agency_tickets",
    "agent_logins",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*map(_comparable_values, sorted_table.columns), strict=True))


def _comparable_values(column: pa.ChunkedArray) -> list:
    """Convert to a list, casting temporal values to strings as Python only supports years 1-9999."""
    return (
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
    ).to_pylist()


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
