"""Tests for scratch storage of intermediate results and temporary session settings."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from sensorloom.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    passing_scratch,
    release,
    shared_folder,
)
from sensorloom.session import preferring


def test_materialized_results_are_read_from_shared_folder(spark):
    df = materialize(spark.range(10))
    assert df.count() == 10
    assert df.inputFiles()
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in df.inputFiles()
    )


def test_cleanup_deletes_only_materialized_files(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/own")
    dfs = [spark.read.parquet(f"{tmp_path}/own"), materialize(spark.range(1))]
    with passing_scratch():
        dfs.append(materialize(spark.range(1)))
        files = [Path(urlsplit(df.inputFiles()[0]).path) for df in dfs]
    assert [file.exists() for file in files] == [True, True, False]
    release(*dfs)
    assert [file.exists() for file in files] == [True, False, False]


def test_cluster_without_shared_folder_raises():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)


def test_preferred_settings_are_temporary_and_do_not_override_user_config(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.parquet.outputTimestampType"
    with preferring(spark, {user_key: "1", unset_key: "TIMESTAMP_MILLIS"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
            "8",
            "TIMESTAMP_MILLIS",
        )
    assert spark.conf.get(unset_key, None) is None
