"""Check that training jobs merge large histograms on the executors, regardless of task count."""

import zlib

import numpy as np
import pytest
from pyspark import RDD

from spindlewatch.model import blocks
from spindlewatch.model.boosting import BoostingSettings
from spindlewatch.plans import model_updates, training
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import EXPORTED_READING_SCHEMA
from spindlewatch.sources.models import save_model
from tests.support import (
    CSV_HEADER,
    timestamp_at,
    make_log_row,
    make_reading,
    write_fleet_tables,
)

SETTINGS = BoostingSettings(trees=1)


@pytest.fixture
def fleet(spark, tmp_path):
    """Four weeks of random sensor readings and failures, with a matching log and CSV export."""
    rng = np.random.default_rng(0)
    readings = []
    log_rows = []
    for udi in range(4000):
        sensors = {
            "rotational_speed_rpm": int(rng.integers(1200, 2900)),
            "torque_nm": float(rng.uniform(5, 75)),
            "tool_wear_min": int(rng.integers(250)),
        }
        load = sensors["torque_nm"] / 75 + sensors["tool_wear_min"] / 250
        label = int(rng.random() < load / 4)
        readings.append(
            make_reading(
                udi, event_ts=timestamp_at(600 * udi), machine_failure=label, **sensors
            )
        )
        log_rows.append(make_log_row(600 * udi, failure_target=label, **sensors))
    lines = (
        ",".join(str(row[name]) for name in EXPORTED_READING_SCHEMA.names)
        for row in readings
    )
    export_file = dict(
        file_id=1,
        file_name="a.csv",
        landed_at=timestamp_at(0),
        content="\n".join([CSV_HEADER, *lines]),
    )
    tables = dict(
        sensor_readings=readings, prediction_log=log_rows, reading_files=[export_file]
    )
    return Fleet(spark, write_fleet_tables(tmp_path, **tables))


@pytest.fixture
def received(monkeypatch):
    """Force at least 16 tasks and record the decompressed bytes the driver collects per pass."""
    original_total = blocks.ExampleBlocks.total
    original_collect = RDD.collect
    bytes_per_pass = []

    def spy_collect(self):
        results = original_collect(self)
        bytes_per_pass.append(sum(len(zlib.decompress(sums)) for _, sums in results))
        return results

    def spy_total(*args):
        with monkeypatch.context() as patch:
            patch.setattr(RDD, "collect", spy_collect)
            return original_total(*args)

    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks, "MAX_CELLS_PER_TASK", 140)
    monkeypatch.setattr(blocks.ExampleBlocks, "total", spy_total)
    return bytes_per_pass


def test_train_per_grade_limits_driver_traffic(spark, fleet, received):
    training.train_per_grade(
        spark, fleet.readings_path, fleet.output("models"), settings=SETTINGS
    )
    assert 0 < max(received) <= blocks.MAX_UNMERGED_BYTES


def test_train_score_explain_limits_driver_traffic(spark, fleet, received):
    paths = (
        fleet.exports_folder(),
        fleet.readings_path,
        fleet.output("models"),
        fleet.output("log"),
    )
    training.train_score_explain(spark, *paths, SETTINGS)
    assert 0 < max(received) <= blocks.MAX_UNMERGED_BYTES


def test_train_and_evaluate_limits_driver_traffic(spark, fleet, received):
    training.train_and_evaluate(
        spark, fleet.exports_folder(), fleet.output("models"), SETTINGS
    )
    assert 0 < max(received) <= blocks.MAX_UNMERGED_BYTES


def test_train_early_warning_limits_driver_traffic(spark, fleet, received):
    store = fleet.output("models")
    training.train_early_warning(spark, fleet.readings_path, store, settings=SETTINGS)
    assert 0 < max(received) <= blocks.MAX_UNMERGED_BYTES


def test_retrain_and_promote_limits_driver_traffic(spark, fleet, received):
    save_model(spark, fleet.model(), store := fleet.output("models"))
    model_updates.retrain_and_promote(spark, fleet.log_path, store, settings=SETTINGS)
    assert 0 < max(received) <= blocks.MAX_UNMERGED_BYTES
