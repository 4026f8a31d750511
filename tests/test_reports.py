"""Tests for reports on small inputs with hand-computed expected results."""

import math

import pytest

from spindlewatch.queries import evaluation, machine_health, quality
from tests.support import (
    timestamp_at,
    make_log_row,
    make_reading,
    values,
    write_fleet_tables,
)

# (tool wear, failure label) for one machine's consecutive readings, with two tool changes.
TOOL_WEAR_ROWS = [
    (150, 0),
    (200, 0),
    (200, 1),
    (210, 1),
    (0, 0),
    (180, 0),
    (10, 0),
    (220, 0),
]


def all_values(df):
    return values(df, *df.columns)


@pytest.fixture
def worn_tools(tmp_path):
    rows = [
        make_reading(n, tool_wear_min=w, machine_failure=f)
        for n, (w, f) in enumerate(TOOL_WEAR_ROWS)
    ]
    return write_fleet_tables(
        tmp_path, sensor_readings=[*rows, rows[2], make_reading(9, tool_wear_min=None)]
    )


def test_alert_episodes(spark, tmp_path):
    risks = [0.6, None, 0.9, 0.5, 0.2, 0.7]
    rows = [
        make_log_row(n, risk, failure_target=int(n == 2))
        for n, risk in enumerate(risks)
    ]
    data_dir = write_fleet_tables(tmp_path, prediction_log=[*rows, rows[2]])
    assert all_values(machine_health.alert_episodes(spark, data_dir)) == [
        (1, 1, timestamp_at(0), timestamp_at(2), timestamp_at(3), 3, 2, 2, 0.9),
        (1, 2, timestamp_at(5), timestamp_at(5), None, 1, 0, 0, 0.7),
    ]


def test_tool_life_cycles(spark, worn_tools):
    assert all_values(machine_health.tool_life_cycles(spark, worn_tools)) == [
        (1, 1, timestamp_at(0), timestamp_at(3), 4, 2, 210, timestamp_at(1), True),
        (1, 2, timestamp_at(4), timestamp_at(5), 2, 0, 180, None, True),
        (1, 3, timestamp_at(6), timestamp_at(7), 2, 0, 220, timestamp_at(7), False),
    ]


def test_tool_survival_curve(spark, worn_tools):
    assert all_values(machine_health.tool_survival_curve(spark, worn_tools)) == [
        (180, 3, 0, 1, 1.0),
        (200, 2, 1, 0, 0.5),
        (220, 1, 0, 1, 0.5),
    ]


def test_threshold_curve(spark, tmp_path):
    outcomes = [(0.2, 0), (0.2, 0), (0.6, 0), (0.6, 1), (0.9, 1)]
    rows = [
        make_log_row(0, risk, failure_target=label)
        for risk, label in [*outcomes, (0.4, -1)]
    ]
    data_dir = write_fleet_tables(tmp_path, prediction_log=rows)
    assert all_values(evaluation.threshold_curve(spark, data_dir)) == [
        (0.2, 2, 1, 0, 2, 2 / 3, 1.0, 1 / 3, 1, True),
        (0.6, 1, 0, 1, 3, 1.0, 0.5, 0.0, 15, False),
        (0.9, 0, 0, 2, 3, 0.0, 0.0, 0.0, 30, False),
    ]


def test_feature_drift(spark, tmp_path):
    baseline_rows = [make_reading(n, torque_nm=float(n)) for n in range(1, 11)]
    log_rows = [make_log_row(0, torque_nm=1.0), make_log_row(1, torque_nm=9.5)]
    data_dir = write_fleet_tables(
        tmp_path, sensor_readings=baseline_rows, prediction_log=log_rows
    )
    drift = {
        row.feature: row[2:] for row in quality.feature_drift(spark, data_dir).collect()
    }
    # The day's rows fall in two of ten equal-frequency bins; the other eight are floored at 0.0001.
    psi = 2 * 0.4 * math.log(5) + 8 * 0.0999 * math.log(1000)
    assert drift["Torque"] == pytest.approx((2, 5.25, 5.5, psi))
    assert drift["RPM"] == pytest.approx((2, 1500, 1500, 0))
