from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from ringtally.schemas import BIGINT, DATE, TEXT, struct
from ringtally.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.rows import get_file_mtimes, make_df, values

SCHEMA = struct(n=BIGINT, day=DATE, note=TEXT)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
STORED_ROWS = [(1, MONDAY), (2, TUESDAY), (3, None), (4, date.min)]


def rows(spark, pairs):
    return make_df(spark, [{"n": n, "day": day} for n, day in pairs], SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "a table", SCHEMA, partition_by="day")
    table.replace(rows(spark, STORED_ROWS))
    return table


def test_round_trip_preserves_rows_and_schema(table):
    assert table.read().schema == SCHEMA
    assert values(table.read(), "n", "day") == STORED_ROWS


def test_replace_with_empty_df_leaves_empty_table(spark, table):
    table.replace(rows(spark, []))
    assert table.read().schema == SCHEMA
    assert (table.read().count(), table.count()) == (0, 0)


def test_read_scans_only_requested_partitions(table):
    (input_file,) = table.read([None]).inputFiles()
    assert "__HIVE_DEFAULT_PARTITION__" in input_file
    assert values(table.read([TUESDAY, date.min]), "n") == [(2,), (4,)]


def test_columns_are_matched_by_name(spark, table):
    table.append(rows(spark, [(5, MONDAY)]).select("day", "n"))
    assert values(table.read([MONDAY]), "n", "note") == [(1, None), (5, None)]
    with pytest.raises(ValueError, match="surprise"):
        table.append(rows(spark, []).withColumn("surprise", lit(1)))


def test_revision_commits_atomically_and_reports_row_counts(spark, table):
    with table.revise() as revision:
        revision.drop([MONDAY])
        revision.add(rows(spark, [(7, MONDAY), (8, TUESDAY), (9, TUESDAY)]))
        revision.retain([TUESDAY, None], lambda df: df.filter("n = 3"))
        assert values(table.read(), "n", "day") == STORED_ROWS
    assert values(table.read(), "n") == [(3,), (4,), (7,), (8,), (9,)]
    assert (revision.rows_deleted, revision.rows_inserted, table.count()) == (2, 3, 5)


def test_compaction_preserves_rows_and_progress(spark, table):
    with table.revise() as revision:
        revision.add(rows(spark, [(5, MONDAY)]))
        revision.progress["batch"] = 7
    table.compact([MONDAY])
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert values(table.read(), "n", "day") == [*STORED_ROWS, (5, MONDAY)]
    assert table.current().progress == {"batch": 7}


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("n", expr("if(n = 2, raise_error('lost'), n)"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert values(table.read(), "n", "day") == STORED_ROWS


def test_rejects_stale_commit_after_concurrent_write(spark, table):
    with pytest.raises(ConcurrentWriteError), table.revise() as stale_revision:
        stale_revision.clear()
        table.append(rows(spark, [(5, MONDAY)]))
    assert table.read().count() == 5


def test_read_rejects_schema_mismatch(spark, table):
    mismatched_table = VersionedTable(
        spark, table.path, struct(n=BIGINT, day=DATE), partition_by="day"
    )
    with pytest.raises(ValueError, match="note"):
        mismatched_table.read()


def test_replaced_files_are_retained_and_listed_as_superseded(spark, table):
    old_df = table.read()
    old_paths = table.paths()
    old_mtimes = get_file_mtimes(table.path)
    table.replace(rows(spark, [(5, MONDAY)]))
    assert old_mtimes.items() <= get_file_mtimes(table.path).items()
    assert values(old_df, "n", "day") == STORED_ROWS
    assert table.superseded_paths() == sorted(old_paths)
    assert table.superseded_paths(keep_versions=2) == []
    assert all(Path(path).is_dir() for path in table.paths())


def test_rejects_stale_commit_after_conflicting_version_is_vacuumed(spark, table):
    concurrent_writer = VersionedTable(
        spark, table.path, SCHEMA, "day", keep_versions=1
    )
    with pytest.raises(ConcurrentWriteError), table.revise() as stale_revision:
        stale_revision.clear()
        for n in (5, 6):
            concurrent_writer.append(rows(spark, [(n, MONDAY)]))
    assert table.count() == 6


def test_writer_vacuums_only_its_own_files(spark, table):
    initial_mtimes = get_file_mtimes(table.path)
    new_writer = VersionedTable(spark, table.path, SCHEMA, "day", keep_versions=1)
    new_writer.replace(rows(spark, [(5, MONDAY)]))
    (written_path,) = new_writer.paths()
    new_writer.replace(rows(spark, [(6, MONDAY)]))
    assert not Path(written_path).parent.exists()
    assert initial_mtimes.items() <= get_file_mtimes(table.path).items()


def test_repeated_appends_trigger_auto_compaction(spark, table):
    unchanged_files = table.read([TUESDAY]).inputFiles()
    for _ in range(10):
        table.append(rows(spark, [(1, MONDAY)]))
    assert (table.read([MONDAY]).count(), table.count()) == (11, 14)
    assert len(table.read([MONDAY]).inputFiles()) == 3
    assert table.read([TUESDAY]).inputFiles() == unchanged_files
