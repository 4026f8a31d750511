"""Tests for training jobs: train/test splits, saved models and holdout metrics."""

import logging
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spindlewatch.model.boosting import BoostingSettings
from spindlewatch.plans import model_selection, model_updates, training
from spindlewatch.queries import catalog
from spindlewatch.queries import training as queries
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import READING_SCHEMA
from spindlewatch.sources.log import read_log
from spindlewatch.sources.models import (
    load_model,
    load_models,
    read_model_manifest,
    save_model,
    list_model_versions,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    exact_auc,
    make_log_row,
    make_reading,
    records,
    run_sql,
    values,
    write_fleet_tables,
    write_rows,
)

FAST_SETTINGS = BoostingSettings(trees=8, max_depth=4, learning_rate=0.4)
TRAINABLE_READINGS_SQL = "unique_readings WHERE complete AND labelled"


@pytest.fixture
def fleet(spark, medium_data):
    return Fleet(spark, medium_data)


@pytest.fixture
def store(tmp_path, monkeypatch):
    """Redirect catalog query output to a temporary directory and return the model store path."""
    monkeypatch.setattr(Fleet, "output", lambda _, name: f"{tmp_path}/work/{name}")
    return f"{tmp_path}/work/models"


def _counts(data_dir, select_sql):
    rows = records(run_sql(data_dir, f"WITH $readings {select_sql}"))
    return [tuple(row.values()) for row in rows]


def test_full_classifier_meets_holdout_metric_thresholds(
    spark, medium_data, store, caplog
):
    with caplog.at_level(logging.INFO, "spindlewatch"):
        report_df = queries.train_and_evaluate(spark, medium_data)
    normal, failure = report_df.orderBy("has_failed").collect()
    assert [(normal.records,), (failure.records,)] == _counts(
        medium_data,
        """, $csv_readings SELECT count(air_temperature_k + process_temperature_k
            + rotational_speed_rpm + torque_nm + tool_wear_min)
        FROM csv_readings WHERE machine_failure IN (0, 1)
        GROUP BY machine_failure ORDER BY machine_failure""",
    )
    assert normal.support + failure.support == math.ceil(
        (normal.records + failure.records) / 5
    )
    assert normal.roc_auc == failure.roc_auc > 0.9
    assert failure.recall > 0.7

    model = load_model(spark, store)
    assert (len(model.trees), model.depth) == (150, 5)
    assert model.nodes[0].cover == normal.train_records + 15 * failure.train_records
    assert caplog.text.index("failures") < caplog.text.index("weighted avg")


def test_train_score_explain_reuses_saved_model(spark, medium_data, store):
    first_run_df, rerun_df = (
        queries.train_score_explain(spark, medium_data) for _ in range(2)
    )
    assert list_model_versions(spark, store) == [1]
    assert first_run_df.first().roc_auc > 0.9
    assert_same_rows(rerun_df, first_run_df)
    latest_readings = run_sql(
        medium_data,
        """WITH $readings SELECT fleet_machine_id, count(*) AS readings,
            arg_max(udi, (event_ts, udi)) AS udi, max(event_ts) AS event_ts
        FROM unique_readings WHERE complete AND event_ts IS NOT NULL GROUP BY 1""",
    )
    log_df = read_log(spark, Fleet(spark, medium_data).output("log"))
    assert log_df.count() == sum(latest_readings["readings"].to_pylist())
    assert_same_rows(
        first_run_df.select(*latest_readings.column_names), latest_readings.drop_null()
    )
    for row in first_run_df.collect():
        log_odds = math.log(row.probability / (1 - row.probability))
        assert row.base_value + sum(row.attributions) == pytest.approx(
            log_odds, abs=1e-9
        )


def test_cross_validation_tests_every_reading_once(spark, medium_data):
    folds = queries.cross_validate_classifier(spark, medium_data).collect()
    [(num_readings, num_failures)] = _counts(
        medium_data,
        f"SELECT count(*), sum(machine_failure) FROM {TRAINABLE_READINGS_SQL}",
    )
    assert sum(fold.test_records for fold in folds) == num_readings
    assert [fold.test_failures for fold in folds] == [
        (num_failures + 2 - k) // 3 for k in range(3)
    ]
    assert all(fold.train_records + fold.test_records == num_readings for fold in folds)
    assert min(fold.roc_auc for fold in folds) > 0.9


def test_tuning_saves_model_with_best_f1(spark, medium_data, store):
    rows = queries.tune_classifier(spark, medium_data).collect()
    assert min(row.roc_auc for row in rows) > 0.9
    [best] = [row for row in rows if row.is_best]
    assert [row[:2] for row in rows] == [(3, 1), (3, 15), (5, 1), (5, 15)]
    assert len({row[2:5] for row in rows}) == 1
    assert best.f1 == max(row.f1 for row in rows)
    assert rows[3].recall > rows[2].recall
    saved_settings = read_model_manifest(spark, store, "tuned")["settings"]
    assert (saved_settings["max_depth"], saved_settings["failure_weight"]) == best[:2]


def test_backtest_trains_on_expanding_window_of_earlier_weeks(spark, medium_data):
    backtest_df = queries.backtest_by_week(spark, medium_data)
    assert values(backtest_df, *backtest_df.columns[:5]) == _counts(
        medium_data,
        f"""SELECT date_trunc('week', event_ts)::DATE AS week, sum(count(*)) OVER earlier,
            sum(sum(machine_failure)) OVER earlier, count(*), sum(machine_failure)
        FROM {TRAINABLE_READINGS_SQL} AND event_ts IS NOT NULL GROUP BY week
        WINDOW earlier AS (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ORDER BY week OFFSET 1""",
    )
    assert min(values(backtest_df, "roc_auc")) > 0.88


def test_metrics_are_null_for_single_class_training_set(spark, tmp_path):
    second_week = [
        make_reading(n, machine_failure=n % 2, event_ts=timestamp_at(8 * 86400))
        for n in (2, 3)
    ]
    path = write_rows(
        tmp_path / "readings", [make_reading(1), *second_week], READING_SCHEMA
    )
    [week_metrics] = model_selection.backtest(spark, path, FAST_SETTINGS).collect()
    assert week_metrics[1:] == (1, 0, 2, 1, None, None, None)


def test_trains_one_model_per_grade(spark, medium_data, store, caplog):
    with caplog.at_level(logging.INFO, "spindlewatch"):
        report_df = queries.train_per_product_type(spark, medium_data)
    counts_by_type = dict(
        _counts(
            medium_data,
            f"SELECT type, count(*) FROM {TRAINABLE_READINGS_SQL} GROUP BY type",
        )
    )
    for row in report_df.collect():
        num_readings = counts_by_type.pop(row.type)
        assert (row.train_records, row.test_records) == (
            num_readings * 4 // 5,
            math.ceil(num_readings / 5),
        )
        assert row.roc_auc > 0.8
    assert list(load_models(spark, store)) == ["type_H", "type_L", "type_M"]
    assert f"{sum(counts_by_type.values())} readings belong to no grade" in caplog.text


def test_early_warning_labels(spark, thin_slices, awkward_data):
    examples_df = training.build_early_warning_examples(
        Fleet(spark, awkward_data).readings(), 1800
    )
    assert values(examples_df, "udi", "has_failed") == _counts(
        awkward_data,
        """SELECT udi, EXISTS (
            FROM readings f WHERE f.machine_failure = 1 AND f.fleet_machine_id = e.fleet_machine_id
                AND f.event_ts > e.event_ts AND f.event_ts <= e.event_ts + INTERVAL 30 MINUTE)::INT
        FROM unique_readings e WHERE complete AND machine_failure = 0
            AND fleet_machine_id IS NOT NULL AND event_ts IS NOT NULL ORDER BY udi""",
    )


def test_early_warning_predicts_holdout_week_without_leakage(
    spark, fleet, medium_data, store, tmp_path
):
    scored_df = queries.train_early_warning(spark, medium_data)
    assert exact_auc(*zip(*values(scored_df, "fails_soon", "probability"))) > 0.7

    rows = pq.read_table(fleet.readings_path).to_pylist()
    for row in rows:
        if row["event_ts"] and row["event_ts"] >= timestamp_at(21 * 86400):
            row["machine_failure"], row["torque_nm"] = row["udi"] % 2, 1.0
    altered_path = write_rows(tmp_path / "altered", rows, READING_SCHEMA)
    training.train_early_warning(spark, altered_path, store)
    model_v1, model_v2 = (
        load_model(spark, store, "early_warning", version) for version in (1, 2)
    )
    assert model_v1.nodes == model_v2.nodes


@pytest.mark.parametrize(
    "serving, winner", [("small_model", "retrained"), ("stored_model", "current")]
)
def test_promotes_retrained_model_only_if_better(
    spark, fleet, tmp_path, request, serving, winner
):
    current_model = request.getfixturevalue(serving)
    store = str(tmp_path)
    save_model(spark, current_model, store)
    retrain_settings = BoostingSettings(trees=2, max_depth=3)
    comparison_df = model_updates.retrain_and_promote(
        spark, fleet.log_path, store, retrain_settings
    )
    assert values(comparison_df.where("serving"), "model_name") == [winner]
    assert comparison_df.orderBy("roc_auc").tail(1)[0].serving
    expected = (
        current_model if winner == "current" else load_model(spark, store, "retrained")
    )
    assert load_model(spark, store).nodes == expected.nodes
    assert load_model(spark, store, version=1).nodes == current_model.nodes


def test_retraining_evaluates_on_last_seven_calendar_days(spark, tmp_path):
    def make_row(seconds, label, tool_wear):
        return make_log_row(seconds, failure_target=label, tool_wear_min=tool_wear)

    train_rows = [make_row(86400 - 1e-6, 0, 0), make_row(0, 1, 230), make_row(1, 0, 10)]
    test_rows = [
        make_row(86400, 1, 230),
        make_row(86401, 1, 0),
        make_row(7 * 86400, 0, 0),
        make_row(8 * 86400 - 1, 0, 5),
    ]
    invalid_rows = [make_row(9 * 86400, None, 0), make_row(9 * 86400, 1, None)]
    data_dir = write_fleet_tables(
        tmp_path, prediction_log=[*train_rows, *test_rows, test_rows[0], *invalid_rows]
    )
    comparison_df = queries.retrain_and_promote(spark, data_dir)
    # AUC is 0.75: the high-wear failure ranks above both normal rows; the other ties with them.
    assert set(values(comparison_df, *comparison_df.columns[1:5])) == {(3, 4, 2, 0.75)}


def test_retrained_model_meets_auc_threshold_on_latest_week(spark, medium_data):
    assert min(values(queries.retrain_and_promote(spark, medium_data), "roc_auc")) > 0.9


def test_training_with_missing_sensors_scores_every_labelled_reading(
    spark, medium_data, store
):
    scored_pdf = queries.train_with_missing_sensors(spark, medium_data).toPandas()
    [(num_readings, num_incomplete)] = _counts(
        medium_data,
        "SELECT count(*), count_if(NOT complete) FROM unique_readings WHERE labelled",
    )
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    incomplete_pdf = scored_pdf[scored_pdf.missing_sensors > 0]
    assert (scored_pdf.udi.nunique(), scored_pdf.probability.count()) == (
        num_readings,
        num_readings,
    )
    assert (len(test_pdf), len(incomplete_pdf)) == (
        math.ceil(num_readings / 5),
        num_incomplete,
    )
    assert exact_auc(incomplete_pdf.has_failed, incomplete_pdf.probability) > 0.8
    saved_auc = read_model_manifest(spark, store, training.MISSING_TOLERANT)["metrics"][
        "roc_auc"
    ]
    assert saved_auc > 0.9 and exact_auc(
        test_pdf.has_failed, test_pdf.probability
    ) == pytest.approx(saved_auc)


def test_training_raises_without_input_or_examples_before_holdout(
    spark, empty_data, tmp_path
):
    with pytest.raises(FileNotFoundError, match="No sensor exports"):
        queries.train_and_evaluate(spark, empty_data)
    with pytest.raises(ValueError, match="no examples"):
        queries.train_early_warning(
            spark, write_fleet_tables(tmp_path, sensor_readings=[make_reading(1)])
        )


def test_refresh_leaves_saves_new_model_and_reports_every_leaf(spark, tmp_path):
    rows = [
        make_reading(1),
        make_reading(1),
        make_reading(2, machine_failure=1),
        make_reading(3, machine_failure=None),
    ]
    fleet = Fleet(spark, write_fleet_tables(tmp_path, sensor_readings=rows))
    store = fleet.output("models")
    model_updates.import_models(spark, fleet.nodes_path, store)
    leaves_df = model_updates.refresh_leaves(spark, fleet.readings_path, store, store)
    first_leaf, empty_leaf, *other_leaves = values(leaves_df, *leaves_df.columns)
    assert first_leaf == pytest.approx(
        (0, 1, 2, 16, -1.5, 0.05 * (7.5 - 0.5) / (16 / 4 + 1))
    )
    assert (empty_leaf, len(other_leaves)) == ((0, 3, 0, 0, -0.5, 0.0), 8)
    assert load_model(spark, store, "refreshed").nodes[1].leaf_value == first_leaf[-1]
    assert load_model(spark, store).nodes == fleet.model().nodes


def test_recalibration_minimizes_log_loss(spark, fleet, medium_data, store):
    calibration_df = queries.recalibrate_probabilities(spark, medium_data)
    examples = _counts(
        medium_data, f"SELECT $features, machine_failure FROM {TRAINABLE_READINGS_SQL}"
    )
    features, labels = map(np.array, zip(*examples))
    for row in calibration_df.collect():
        margins = fleet.model(row.model_name).router.margins(features.T)
        calibrated = 1 / (1 + np.exp(-(row.slope * margins + row.intercept)))
        gradient = [
            np.mean(calibrated - labels),
            np.mean((calibrated - labels) * margins),
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-12)
        assert row.log_loss_after == pytest.approx(
            -np.log(np.abs(1 - labels - calibrated)).mean()
        )
        uncalibrated_losses = np.logaddexp(0, (1 - 2 * labels) * margins)
        assert row.log_loss_before == pytest.approx(uncalibrated_losses.mean())
        assert (
            read_model_manifest(spark, store, row.model_name)["calibration"]
            == row.asDict()
        )


def test_calibration_is_null_for_separable_labels(spark, tmp_path):
    high_wear_failure = make_reading(3, machine_failure=1, tool_wear_min=230)
    rows = [make_reading(1), make_reading(2, machine_failure=1), high_wear_failure]
    calibration_df = queries.recalibrate_probabilities(
        spark, write_fleet_tables(tmp_path, sensor_readings=rows)
    )
    actual = values(calibration_df, "readings", "slope", "intercept", "log_loss_after")
    assert actual == [(3, None, None, None)] * 2
    scored_df = queries.score_with_calibration(spark, str(tmp_path))
    assert set(values(scored_df, *scored_df.columns[2:])) == {
        (None, "HEALTHY", None, None)
    }


def test_calibration_fits_with_one_failure_ranked_between_normal_readings(
    spark, tmp_path
):
    failure = make_reading(2, machine_failure=1, tool_wear_min=230)
    high_risk_normal = make_reading(3, tool_wear_min=230, torque_nm=58.0)
    rows = [
        make_reading(1),
        failure,
        failure,
        high_risk_normal,
        make_reading(4, torque_nm=None),
    ]
    data_dir = write_fleet_tables(tmp_path, sensor_readings=rows)
    calibration_df = queries.recalibrate_probabilities(spark, data_dir).where(
        "model_name = 'current'"
    )
    [(slope, intercept)] = values(calibration_df, "slope", "intercept")
    *scored_rows, incomplete_row = (
        queries.score_with_calibration(spark, data_dir).orderBy("udi").collect()
    )
    margins = np.array([-2.625, -1.625, 1.875, 0, math.log(7 / 3)])
    actual = [*(row.calibrated_probability for row in scored_rows), *incomplete_row[4:]]
    assert actual == pytest.approx(1 / (1 + np.exp(-(slope * margins + intercept))))
    assert sum(actual[:3]) == pytest.approx(1)
    assert [row.status for row in scored_rows] == ["HEALTHY", "HEALTHY", "CRITICAL"]
    assert incomplete_row[1:4] == (None, None, None)


def test_refreshed_leaves_account_for_every_reading_in_every_tree(spark, awkward_data):
    tree_counts_df = (
        queries.refresh_leaf_values(spark, awkward_data)
        .groupBy("tree_no")
        .sum("readings")
    )
    [(num_readings,)] = _counts(
        awkward_data, f"SELECT count(*) FROM {TRAINABLE_READINGS_SQL}"
    )
    assert {row[1] for row in tree_counts_df.collect()} == {num_readings}


@pytest.mark.parametrize(
    "name, rows",
    {
        "train_with_missing_sensors": 0,
        "score_with_calibration": 0,
        "cross_validate_classifier": 3,
        "tune_classifier": 4,
        "backtest_by_week": 0,
        "train_per_product_type": 0,
        "train_early_warning": 0,
        "retrain_and_promote": 2,
        "recalibrate_probabilities": 2,
        "refresh_leaf_values": 10,
    }.items(),
)
def test_empty_tables(spark, empty_data, name, rows):
    assert len(catalog()[name](spark, empty_data).collect()) == rows
