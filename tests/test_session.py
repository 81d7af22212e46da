"""Tests that the library respects the configuration of the caller's SparkSession."""

from types import SimpleNamespace

import pytest

from fleetcast.session import (
    WINDOW_BUFFER,
    WINDOW_BUFFER_ROWS,
    materialize,
    series_sized_windows,
    get_shared_dir,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_window_buffer_is_overridden_temporarily_and_only_if_unset(spark):
    session = spark.newSession()
    session.conf.unset(WINDOW_BUFFER)
    with series_sized_windows(session):
        assert session.conf.get(WINDOW_BUFFER) == WINDOW_BUFFER_ROWS
    assert session.conf.get(WINDOW_BUFFER, None) is None
    session.conf.set(WINDOW_BUFFER, "7")
    with series_sized_windows(session):
        assert session.conf.get(WINDOW_BUFFER) == "7"
