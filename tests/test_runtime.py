from unittest.mock import Mock

import pytest

from tidemark import runtime


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_run_folders_are_unique_and_under_configured_shared_folder():
    session = Mock()
    session.conf.get.return_value = "hdfs:///shared/"
    first, second = (runtime.new_run_folder(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second


def test_cluster_without_shared_folder_raises_instead_of_using_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_session_without_shared_dir("yarn"))


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("caller", "test")
    results = runtime.map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("caller")), range(3)
    )
    assert results == [(0, "test"), (1, "test"), (2, "test")]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, lambda n: 1 / n, [1, 0])
