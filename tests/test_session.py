"""Tests for the shared checkpoint directory, temporary config overrides and parallel jobs."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from reelyard.session import run_in_parallel, materialize, settings, get_shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_settings_are_restored_after_a_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [500, 1, 20]
    ) == [500, 1, 20]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda size: 1 / size, [1, 0])
