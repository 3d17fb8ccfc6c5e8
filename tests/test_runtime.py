"""Tests for scratch storage, session defaults, size limits and concurrent actions."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from hailmark import runtime


def session_without_shared_folder(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_workspace_path(spark, "a") != runtime.new_workspace_path(
        spark, "a"
    )
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )
    lineage = runtime.truncate_lineage(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_explicit_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "16"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session_without_shared_folder(master))


def test_local_session_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    shared_dir = runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(runtime.SizeLimitError, match="more than 4 numbers"):
        runtime.collect_bounded(spark.range(5), "numbers", limit=4)


def test_run_concurrently_continues_after_action_failure(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(True)], at_once=1
        )
    assert completed
