"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from spindlewatch.session import (
    materialize,
    settings,
    get_shared_dir,
    short_lived_work,
    ensure_parallelism,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_shared_dir_falls_back_to_warehouse_dir():
    mock_spark = Mock()
    mock_spark.conf = {"spark.sql.warehouse.dir": "hdfs://lake/warehouse/"}
    assert get_shared_dir(mock_spark) == "hdfs://lake/warehouse/spindlewatch-work"


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spindlewatch.unset": "1"}
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_short_lived_work_cleans_up_only_its_own_results(spark):
    retained_df = materialize(spark.range(5))
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with short_lived_work():
        assert materialize(retained_df.filter("id > 2")).count() == 2
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before
    assert retained_df.count() == 5


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(df) is df
    assert ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions() == parallelism
