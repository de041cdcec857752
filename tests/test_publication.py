from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from ringtally.operators.summary import hourly_summary
from ringtally.plans.loads import summary_table, window_refresh
from ringtally.plans.publication import Publication
from ringtally.sources.files import Folder
from tests.faults import SimulatedFailure, stopped_at_record
from tests.rows import at, call, get_file_mtimes, make_df, values

ROWS_BEFORE = [(1, 1), (5, 1), (9, 1)]
ROWS_AFTER = [(1, 1), (5, 2)]


@pytest.fixture
def summary(spark, tmp_path):
    table = summary_table(spark, tmp_path / "summary")
    tickets = [call(f"2024-03-0{day} 10:00") for day, _ in ROWS_BEFORE]
    table.replace(hourly_summary(make_df(spark, tickets)))
    return table


@pytest.fixture
def path(tmp_path):
    return tmp_path / "the dashboard's"


def refresh(summary):
    window_refresh(
        make_df(summary.spark, [call("10:00")] * 2), None, summary, at("11:00")
    )


def read_with_duckdb(path):
    relation = duckdb.read_parquet(f"{path}/*/*.parquet", hive_partitioning=True)
    return sorted(relation.select("day(call_date), total_calls").fetchall())


def test_published_path_and_table_show_current_rows_with_bounded_storage(
    spark, summary, path
):
    publication = Publication(summary, path, "published_summary")
    publication.publish()
    mtimes_before = get_file_mtimes(path / "call_date=2024-03-01")
    file_counts = set()
    for _ in range(3):
        refresh(summary)
        publication.publish()
        file_counts.add(len(get_file_mtimes(path) | get_file_mtimes(f"{path}.work")))
    assert read_with_duckdb(path) == ROWS_AFTER
    assert values(spark.table("published_summary"), "total_calls") == [(1,), (2,)]
    assert get_file_mtimes(path / "call_date=2024-03-01") == mtimes_before
    assert len(file_counts) == 1


def test_failed_publish_leaves_output_unchanged_or_completes_on_retry(summary, path):
    Publication(summary, path).publish()
    refresh(summary)
    with pytest.raises(SimulatedFailure), stopped_at_record(1):
        Publication(summary, path).publish()
    assert read_with_duckdb(path) == ROWS_BEFORE

    original_move = Folder.move

    def fail_after_retiring(folder, name, new_name):
        original_move(folder, name, new_name)
        if "retired" in new_name:
            raise SimulatedFailure

    with pytest.raises(SimulatedFailure), patch.object(
        Folder, "move", fail_after_retiring
    ):
        Publication(summary, path).publish()
    retry = Publication(summary, path)
    retry.publish()
    assert read_with_duckdb(path) == ROWS_AFTER
    retired_dates = [Path(folder).name[-5:] for folder in retry.folder.retired_paths()]
    assert retired_dates == ["03-05", "03-09"]


def test_publish_rejects_path_or_name_of_another_table(spark, summary, path, tmp_path):
    spark.range(1).write.saveAsTable("somebody_elses", path=str(path))
    with pytest.raises(FileExistsError):
        Publication(summary, path).publish()
    with pytest.raises(ValueError, match="another table"):
        Publication(summary, tmp_path / "free", "somebody_elses").publish()
    assert spark.table("somebody_elses").count() == 1
