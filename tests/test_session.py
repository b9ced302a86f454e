"""Tests for staging and caching intermediate data and for running steps concurrently."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from spotrisk import session
from spotrisk.sources.database import Database


def make_cluster_session(settings):
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get, spark.conf.getAll = settings.get, settings
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert session.shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_cluster_session({}))
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_session(make_cluster_session({}))


def test_staged_data_is_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = session.staged(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(KeyError), session.cached(spark.range(3)) as df:
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
