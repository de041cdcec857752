import pytest

from ringtally.ingest.retention import (
    ErasureReport,
    to_retained_schema,
    erase_expired,
    retained_table,
)
from tests.faults import SimulatedFailure, stopped_at_record
from tests.rows import at, call, make_df, values

TICKETS = [
    call("2024-03-01 10:00", source_number="1", typification_desc="a note"),
    call("09:59:59.999999", source_number="2"),
    call("10:00", source_number="3"),
    call(None, source_number="4"),
    call(None, source_number="5", create_date=at("2024-03-09 10:00")),
    call("2024-03-02 10:00", source_number=None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = retained_table(spark, tmp_path)
    table.replace(to_retained_schema(make_df(spark, TICKETS)))
    return table


def test_erasure_purges_expired_pii_and_preserves_other_partitions(spark, table):
    assert erase_expired(table, at("2024-04-03 00:00")) == ErasureReport(3, [])
    paths_before = set(table.paths())
    assert erase_expired(table, at("2024-04-04 10:00")) == ErasureReport(1, [])
    assert erase_expired(table, at("2024-04-04 10:00")) == ErasureReport(0, [])

    assert [path[-10:] for path in paths_before - set(table.paths())] == ["2024-03-05"]
    all_files_df = spark.read.parquet(f"{table.path}/data")
    pii_values = values(all_files_df, "source_number", "typification_desc")
    assert pii_values == [(None, None)] * 4 + [("3", None), ("5", None)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_failed_erasure_can_be_retried_without_data_loss(table, after_writing):
    with pytest.raises(SimulatedFailure), stopped_at_record(1, after_writing):
        erase_expired(table, at("2024-04-03 00:00"))
    assert erase_expired(table, at("2024-04-03 00:00")).left_to_remove == []
    assert values(table.read(), "erased") == [(False,)] * 3 + [(True,)] * 3
