"""Tests that intermediate results are staged in shared storage, never on a cluster node's local disk."""

from unittest.mock import Mock

import pytest

from candlemill.sources import workspace


def mock_session_without_checkpoints(master: str, shared_folder: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = shared_folder
    return spark


def test_staged_tables_are_written_to_shared_folder(spark):
    staged_df = workspace.stage_as_parquet(spark.range(5))
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert staged_df.count() == 5
    assert all(shared_folder in file for file in staged_df.inputFiles())


def test_configured_shared_folder_is_used_as_checkpoint_dir():
    spark = mock_session_without_checkpoints("yarn", "hdfs:///shared")
    workspace.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_raises_on_cluster_when_shared_folder_is_not_configured():
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(mock_session_without_checkpoints("yarn", None))
