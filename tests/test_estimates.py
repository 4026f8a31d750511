"""Tests that approximate and randomized reports are within tolerance of the exact results."""

import math

import numpy as np
import pytest
from spindlewatch.queries import evaluation, explanations, machine_health, quality
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import DISPLAY_NAMES, LOG_SCHEMA, SENSORS
from tests.support import exact_auc, records, run_sql, values

FEATURE_NAMES = list(DISPLAY_NAMES.values())


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _load_readings(data_dir, condition):
    sql = f"WITH $readings SELECT *, $features AS x FROM unique_readings WHERE {condition}"
    return run_sql(data_dir, sql).to_pandas()


def _build_features(sensors):
    air, process, speed, torque, wear = (
        np.asarray(sensors[name], float) for name in SENSORS
    )
    air, process = air.round(2), process.round(2)
    flags = speed > 2500, wear >= 200
    return np.array(
        [air, process, (process - air).round(2), speed, torque, wear, *flags]
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    readings = _load_readings(data_dir, "true")
    outcomes = (
        readings["machine_failure"]
        .map({0: "normal", 1: "failure"})
        .fillna("unlabelled")
    )
    features = np.stack(readings["x"])
    rows = quality.approx_sensor_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * 6 * 7
    for row in rows:
        column = features[outcomes == row.outcome, FEATURE_NAMES.index(row.feature)]
        column = np.sort(column[~np.isnan(column)])
        ranks = np.flatnonzero(column == row.estimate) + 1
        assert row.value_count == len(column)
        assert (
            np.abs(ranks - len(column) * row.percent / 100).min()
            <= 0.001 * len(column) + 1
        )


def test_daily_and_rolling_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """WITH $log, alerts AS (FROM log WHERE ml_failure_probability > 0.5)
        SELECT day AS log_date, count(*) FILTER (alerts.log_date = day) AS alerts,
            count(DISTINCT machine_id) FILTER (alerts.log_date = day) AS machines,
            count(DISTINCT product_id) FILTER (alerts.log_date = day) AS products,
            count(DISTINCT machine_id) AS machines_7d, count(DISTINCT product_id) AS products_7d
        FROM (SELECT DISTINCT log_date AS day FROM alerts)
        JOIN alerts ON alerts.log_date BETWEEN day - 6 AND day GROUP BY day ORDER BY day""",
    )
    approx_counts = records(
        machine_health.approx_distinct_at_risk(spark, data_dir).orderBy("log_date")
    )
    for estimate, expected in zip(approx_counts, records(exact_counts), strict=True):
        estimate = list(estimate.values())
        expected = list(expected.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.02)


def test_daily_and_cumulative_roc_auc_are_within_tolerance(spark, data_dir):
    readings = _load_readings(
        data_dir, "complete AND labelled AND event_ts IS NOT NULL"
    )
    margins = Fleet(spark, data_dir).model().router.margins(_build_features(readings))
    days = readings["event_ts"].dt.date
    labels = readings["machine_failure"]
    rows = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row.reading_date for row in rows) == sorted(set(days))
    for row in rows:
        day_mask = days == row.reading_date
        assert [row.normals, row.failures] == np.bincount(
            labels[day_mask], minlength=2
        ).tolist()
        for estimate, mask in (
            (row.day_auc, day_mask),
            (row.to_date_auc, days <= row.reading_date),
        ):
            if labels[mask].nunique() < 2:
                assert estimate is None
            else:
                assert estimate == pytest.approx(
                    exact_auc(labels[mask], margins[mask]), abs=0.003
                )


def test_daily_attributions_match_exact_values(spark, data_dir):
    log = run_sql(data_dir, "WITH $log FROM log WHERE complete").to_pandas()
    exact_attributions = (
        Fleet(spark, data_dir)
        .model()
        .attribution_table.attributions(_build_features(log))
    )
    rows = explanations.approx_daily_attribution(spark, data_dir).collect()
    assert len(rows) == 8 * log["log_date"].nunique()
    for row in rows:
        expected = exact_attributions[
            log["log_date"] == row.log_date, FEATURE_NAMES.index(row.feature)
        ]
        assert row[2:] == pytest.approx(
            (len(expected), expected.mean(), np.abs(expected).mean())
        )


def test_permutation_importance_matches_local_reference(spark, data_dir):
    readings = _load_readings(data_dir, "complete AND labelled")
    router = Fleet(spark, data_dir).model().router
    labels = readings["machine_failure"]
    permute = np.random.default_rng(1).permutation
    rows = explanations.permutation_importance(spark, data_dir).collect()
    assert sorted(row.sensor for row in rows) == sorted(SENSORS)
    for row in rows:
        trials = [
            readings.assign(**{row.sensor: permute(readings[row.sensor])})
            for _ in range(3)
        ]
        mean_auc = np.mean(
            [exact_auc(labels, router.margins(_build_features(t))) for t in trials]
        )
        assert [row.normals, row.failures] == np.bincount(labels).tolist()
        baseline_auc = exact_auc(labels, router.margins(_build_features(readings)))
        assert row.baseline_auc == pytest.approx(baseline_auc)
        assert row.shuffled_auc == pytest.approx(
            mean_auc, abs=1 / math.sqrt(row.failures)
        )
        assert row.auc_drop == pytest.approx(row.baseline_auc - row.shuffled_auc)


def test_degraded_status_counts_match_noise_model(spark, data_dir):
    readings = _load_readings(data_dir, "complete")
    router = Fleet(spark, data_dir).model().router
    rng = np.random.default_rng(1)

    def simulate_status_levels(amplitude):
        noisy_columns = {
            f"{name}_c": (readings[f"{name}_k"] - 273.15)
            + rng.uniform(-amplitude, amplitude, len(readings))
            for name in ("air_temperature", "process_temperature")
        }
        margins = router.margins(_build_features(readings.assign(**noisy_columns)))
        return np.searchsorted([0.5, 0.7], (1 / (1 + np.exp(-margins))).round(4))

    clean_levels = simulate_status_levels(0)
    trials = np.array([simulate_status_levels(0.05) for _ in range(10)])
    rows = evaluation.degraded_sensor_evaluation(spark, data_dir).collect()
    assert sum(row.readings for row in rows) == len(readings)
    for row in rows:
        mask = clean_levels == ["HEALTHY", "WARNING", "CRITICAL"].index(
            row.clean_status
        )
        assert row.readings == mask.sum() == sum(row[3:])
        assert row.failures == (readings["machine_failure"][mask] == 1).sum()
        expected_rates = [
            0.01,
            *(0.99 * (trials[:, mask] == level).mean() for level in range(3)),
        ]
        for actual_count, rate in zip(row[3:], expected_rates):
            stddev = math.sqrt(row.readings * rate * (1 - rate))
            assert abs(actual_count - row.readings * rate) <= 3 + 5 * stddev


@pytest.mark.parametrize(
    "query, rows",
    [
        (quality.approx_sensor_quantiles, 0),
        (machine_health.approx_distinct_at_risk, 0),
        (evaluation.approx_roc_auc, 0),
        (evaluation.degraded_sensor_evaluation, 0),
        (explanations.approx_daily_attribution, 0),
        (explanations.permutation_importance, 5),
    ],
)
def test_empty_tables(spark, empty_data, query, rows):
    assert len(query(spark, empty_data).collect()) == rows
