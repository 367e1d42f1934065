from unittest import mock

import pytest

from feedpulse.workspace import output_folder, shared_folder


def mock_cluster_session(spark_conf: dict[str, str]):
    spark_context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return mock.Mock(sparkContext=spark_context, conf=spark_conf)


def test_output_folder_returns_unique_paths_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = output_folder(session)
    second_path = output_folder(session)
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/feedpulse-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))
