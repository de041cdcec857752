from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from ringtally.session import truncate_lineage, overridden, scratch_folder, shared_root


def make_session_without_checkpoint_dir(master, configured_dir=None):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert truncate_lineage(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_session_without_checkpoint_dir("yarn"))
    cluster_session = make_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    shared_root(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_scratch_folder_removes_only_its_own_directory(spark):
    with scratch_folder(spark, "outer") as outer:
        with scratch_folder(spark, "inner") as inner:
            inner.create_json("note.json", {})
        assert not Path(urlparse(inner.path).path).exists()
        assert Path(urlparse(outer.path).path).is_dir()


def test_overridden_config_is_restored_on_exit(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "3", "spark.made.up": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None
