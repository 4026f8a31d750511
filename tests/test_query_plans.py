"""Tests for physical query plans: scans, shuffles and Python UDF evaluation."""

import re

import pytest

from spindlewatch.operators.explaining import explain
from spindlewatch.operators.scoring import score
from spindlewatch.queries import catalog
from spindlewatch.queries.fleet import Fleet
from spindlewatch.sources.log import read_log
from tests.support import setting


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def get_physical_plan(name: str) -> str:
        with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            catalog()[name](spark, small_data).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name", ["score", "build_features", "log_alert_feed", "conform_log"]
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_recent_predictions_avoids_global_sort(plan_of):
    plan = plan_of("recent_predictions")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["machine_risk_series", "riskiest_machines_daily", "sample_rows"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(name))


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("calibration_table")
    assert "In(machine_failure, [0,1])" in plan
    assert not {"product_id", "event_ts", "fleet_machine_id"} & set(
        re.findall(r"[a-z_]+", plan)
    )


def test_filter_is_pushed_down_through_score_and_explain(spark, small_data, capsys):
    fleet = Fleet(spark, small_data)
    explained_df = explain(score(fleet.readings(), fleet.model()), fleet.model())
    explained_df.filter(
        "udi = 5 AND probability > 0.5 AND attributions[0] > 0"
    ).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(udi,5)" in plan
    assert plan.count("[margin(") == plan.count("[attributions(") == 1


def test_log_probability_filter_is_pushed_down(spark, small_data, capsys):
    read_log(spark, Fleet(spark, small_data).log_path, above=0.5).explain()
    assert "GreaterThan(ml_failure_probability,0.5)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, table",
    [
        ("approx_daily_attribution", "prediction_log"),
        ("machine_health_board", "prediction_log"),
        ("rules_versus_model", "prediction_log"),
        ("sample_rows", "sensor_readings"),
    ],
)
def test_source_table_is_scanned_once(plan_of, name, table):
    assert plan_of(name).count(f"{table}.parquet") == 1


def test_daily_attributions_shuffle_only_partial_aggregates(plan_of):
    plan = plan_of("approx_daily_attribution")
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*partial_avg", plan))
        == 1
    )


def test_filter_on_score_evaluates_udf_once(plan_of):
    assert plan_of("alert_drivers").count("[margin(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "machine_health_board",
        "failure_warning_lead",
        "threshold_curve",
        "permutation_importance",
    ],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(plan_of, thin_slices, name):
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_of(name))
