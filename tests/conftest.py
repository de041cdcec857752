"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from ringtally.session import build_session
from tests.rough_data import write_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a DST transition within the sample data's date range."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            # `rows_read` also looks up skipped stages, which Spark evicts first at this limit.
            "spark.ui.retainedStages": "1000000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """Root directory of the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Directory of small synthetic tables with many nulls, ties, duplicates and extreme values."""
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
