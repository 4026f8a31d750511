"""Jobs that keep a serving model up to date: retraining, refitting leaves and recalibrating."""

import math
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.numbers import sigmoid, softplus
from spindlewatch.functions.rules import (
    CRITICAL_THRESHOLD,
    WARNING_THRESHOLD,
    health_status,
)
from spindlewatch.functions.times import utc_day
from spindlewatch.model.boosting import BoostingSettings, refit_leaves
from spindlewatch.model.mllib import from_mllib
from spindlewatch.model.xgboost_json import from_xgboost_json
from spindlewatch.operators.cleaning import deduplicate_by_udi
from spindlewatch.operators.features import (
    get_labelled_readings,
    get_labelled_rows,
    to_examples,
)
from spindlewatch.operators.scoring import leaf_counts, score, score_with_models
from spindlewatch.plans.evaluation import compute_binary_metrics
from spindlewatch.plans.training import TEST_DAYS, Trial, fit_and_evaluate
from spindlewatch.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    LABEL,
    RAW_SENSORS,
    STRING,
    schema,
)
from spindlewatch.session import materialize, short_lived_work, create_small_df
from spindlewatch.sources.locations import Location
from spindlewatch.sources.log import read_log
from spindlewatch.sources.models import (
    CURRENT,
    copy_model,
    load_model,
    load_models,
    read_model_manifest,
    list_model_names,
    model_to_df,
    save_model,
    list_model_versions,
)
from spindlewatch.sources.readings import read_history

RETRAINED = "retrained"
REFRESHED = "refreshed"

_PROMOTION_SCHEMA = schema(
    model_name=STRING,
    train_records=BIGINT,
    test_records=BIGINT,
    test_failures=BIGINT,
    current_auc=DOUBLE,
    roc_auc=DOUBLE,
    serving=BOOLEAN,
)
_CALIBRATION_SCHEMA = schema(
    model_name=STRING,
    readings=BIGINT,
    failures=BIGINT,
    slope=DOUBLE,
    intercept=DOUBLE,
    log_loss_before=DOUBLE,
    log_loss_after=DOUBLE,
)
_MAX_NEWTON_ITERATIONS = 200
_STEP_TOLERANCE = 1e-10


def import_models(spark: SparkSession, nodes_path: str, model_path: str) -> None:
    """Validate every model in a Parquet node table and save it to a model store."""
    for name in list_model_names(spark, nodes_path):
        copy_model(spark, nodes_path, model_path, name)


def import_mllib_model(
    spark: SparkSession, mllib_path: str, model_path: str, model_name: str = CURRENT
) -> None:
    """Import a Spark MLlib gradient-boosted tree classifier into a model store."""
    Location(spark, mllib_path).require("MLlib model")
    model = from_mllib(spark, mllib_path)
    save_model(spark, model, model_path, model_name, {"imported_from": mllib_path})


def import_xgboost_model(
    spark: SparkSession, json_path: str, model_path: str, model_name: str = CURRENT
) -> None:
    """Import an XGBoost classifier from JSON into a model store."""
    model_json = Location(spark, json_path).require("XGBoost model").read_text()
    save_model(
        spark,
        from_xgboost_json(model_json),
        model_path,
        model_name,
        {"imported_from": json_path},
    )


@short_lived_work()
def retrain_and_promote(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Retrain on labelled log rows and promote the model if it improves ROC AUC on the latest week.

    The new model is always saved as `retrained`. Promotion adds it to the store as the next
    version of `current`, so the previous version is retained.
    """
    current_model = load_model(spark, model_path)
    labelled_df = get_labelled_rows(read_log(spark, log_path), "failure_target")
    day = utc_day(F.col("timestamp_utc"))
    last_day = F.lit(labelled_df.agg(F.max(day)).first()[0]).cast("date")
    is_test = (F.date_diff(last_day, day) < TEST_DAYS).cast("int")
    examples_df = materialize(
        to_examples(labelled_df.distinct(), is_test.alias("part"))
    )
    [fit] = fit_and_evaluate(examples_df, [Trial(settings)])
    test_df = examples_df.filter(F.col("part") == 1)
    current_auc = compute_binary_metrics(score(test_df, current_model)).first().roc_auc
    retrained_auc = fit.meaningful_summary()["roc_auc"]
    should_promote = retrained_auc is not None and retrained_auc > current_auc

    fit.metrics["current_auc"] = current_auc
    fit.save(spark, model_path, RETRAINED)
    if should_promote:
        fit.save(spark, model_path, CURRENT)
    rows = [
        {
            **fit.summary(),
            "model_name": CURRENT,
            "roc_auc": current_auc,
            "serving": not should_promote,
        },
        {
            **fit.summary(),
            "model_name": RETRAINED,
            "roc_auc": retrained_auc,
            "serving": should_promote,
        },
    ]
    return create_small_df(spark, rows, _PROMOTION_SCHEMA)


def refresh_leaves(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    output_path: str,
    model_name: str = CURRENT,
    new_name: str = REFRESHED,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Refit a model's leaf values on new readings and save the result under a new name.

    Returns each leaf's reading count and cover with its old and new values.
    """
    if new_name == model_name:
        raise ValueError("The refreshed model needs a name of its own")
    model = load_model(spark, model_path, model_name)
    labelled_df = get_labelled_readings(read_history(spark, readings_path))
    examples_df = materialize(to_examples(labelled_df))
    refreshed_model = refit_leaves(examples_df, model, settings)
    metadata = {"refreshed_from": model_name, "settings": asdict(settings)}
    save_model(spark, refreshed_model, output_path, new_name, metadata)

    join_keys = ["tree_no", "node_no"]
    old_leaves_df, new_leaves_df = (
        model_to_df(spark, ensemble)
        .filter(F.col("feature_index") < 0)
        .select(*join_keys, F.col("leaf_value").alias(name))
        for ensemble, name in ((model, "old_value"), (refreshed_model, "new_value"))
    )
    cover = F.col("readings") + (settings.failure_weight - 1) * F.col("failures")
    return (
        old_leaves_df.join(new_leaves_df, join_keys)
        .join(leaf_counts(examples_df, model), join_keys, "left")
        .fillna(0)
        .select(
            *join_keys, "readings", cover.alias("new_cover"), "old_value", "new_value"
        )
    )


@short_lived_work()
def recalibrate(
    spark: SparkSession, readings_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Calibrate each model's probabilities with Platt scaling (Platt, 1999).

    Class weighting inflates predicted probabilities; sigmoid(slope * margin + intercept) corrects
    this. Each model is saved to the store at `output_path` with its `calibration`. If a class is
    missing or the classes are separable by margin, there is no optimum and the parameters are null.
    """
    models = load_models(spark, model_path)
    is_failure = F.col(LABEL) == 1
    margins_df = materialize(
        score_with_models(
            get_labelled_readings(read_history(spark, readings_path)), models
        )
        .groupBy("model_name", "margin")
        .agg(
            F.count_if(is_failure).alias("failures"),
            F.count_if(~is_failure).alias("normals"),
        )
    )
    failure_margin, normal_margin = (
        F.when(F.col(c) > 0, F.col("margin")) for c in ("failures", "normals")
    )
    classes_overlap = (F.min(failure_margin) < F.max(normal_margin)) & (
        F.min(normal_margin) < F.max(failure_margin)
    )
    summary_df = margins_df.groupBy("model_name").agg(
        F.sum(F.col("failures") + F.col("normals")).alias("readings"),
        F.sum("failures").alias("failures"),
        _mean_loss(F.col("margin")).alias("log_loss_before"),
        classes_overlap.alias("solvable"),
    )
    rows = {name: {"model_name": name, "readings": 0, "failures": 0} for name in models}
    rows |= {row.model_name: row.asDict() for row in summary_df.collect()}
    initial_params = {
        name: np.array(
            [0.0, np.log(row["failures"] / (row["readings"] - row["failures"]))]
        )
        for name, row in rows.items()
        if row.pop("solvable", None)
    }
    for name, (slope, intercept, loss) in _minimize_loss(
        margins_df, initial_params
    ).items():
        rows[name] |= {"slope": slope, "intercept": intercept, "log_loss_after": loss}

    for name, model in models.items():
        manifest = list_model_versions(spark, model_path, name) and read_model_manifest(
            spark, model_path, name
        )
        save_model(
            spark,
            model,
            output_path,
            name,
            {**(manifest or {}), "calibration": rows[name]},
        )
    return create_small_df(spark, rows.values(), _CALIBRATION_SCHEMA)


def score_calibrated(
    spark: SparkSession, readings_path: str, model_path: str, model_name: str = CURRENT
) -> DataFrame:
    """Score readings with a model and apply the calibration saved by `recalibrate`.

    The status is based on the uncalibrated probability. `warning_limit` and `critical_limit` are
    the status thresholds on the calibrated scale. Calibrated values are null if no calibration
    could be fitted.
    """
    Location(spark, model_path).require("saved model")
    version = max(list_model_versions(spark, model_path, model_name), default=None)
    calibration = read_model_manifest(spark, model_path, model_name, version).get(
        "calibration"
    )
    if calibration is None:
        raise ValueError(
            f"Model {model_name!r} at {model_path} has not been recalibrated"
        )
    slope, intercept = (
        F.lit(calibration.get(name)).cast(DOUBLE) for name in ("slope", "intercept")
    )

    def calibrate_threshold(probability: float) -> Column:
        return sigmoid(slope * math.log(probability / (1 - probability)) + intercept)

    readings_df = deduplicate_by_udi(read_history(spark, readings_path), *RAW_SENSORS)
    return score(
        readings_df, load_model(spark, model_path, model_name, version)
    ).select(
        "udi",
        "probability",
        sigmoid(slope * F.col("margin") + intercept).alias("calibrated_probability"),
        F.when(F.isnotnull("margin"), health_status(F.col("probability"))).alias(
            "status"
        ),
        calibrate_threshold(WARNING_THRESHOLD).alias("warning_limit"),
        calibrate_threshold(CRITICAL_THRESHOLD).alias("critical_limit"),
    )


def _mean_loss(log_odds: Column) -> Column:
    failures = F.col("failures")
    normals = F.col("normals")
    losses = failures * softplus(-log_odds) + normals * softplus(log_odds)
    return F.sum(losses) / F.sum(failures + normals)


def _minimize_loss(
    margins_df: DataFrame, initial_params: Mapping[str, np.ndarray]
) -> dict[str, tuple[float, float, float]]:
    """Fit slope and intercept by Newton's method, using one aggregation per step for all models."""
    active_params = dict(initial_params)
    best = {}
    converged = {}
    margin = F.col("margin")
    failures = F.col("failures")
    reading_count = failures + F.col("normals")
    log_odds = F.col("log_odds")
    residual = reading_count * sigmoid(log_odds) - failures
    curvature = reading_count * sigmoid(log_odds) * sigmoid(-log_odds)
    agg_exprs = (
        _mean_loss(log_odds),
        F.array(F.sum(residual * margin), F.sum(residual)),
        F.array(*[F.sum(curvature * margin**power) for power in (2, 1, 1, 0)]),
    )
    for _ in range(_MAX_NEWTON_ITERATIONS):
        if not active_params:
            return converged
        log_odds_exprs = [
            F.when(
                F.col("model_name") == name, float(slope) * margin + float(intercept)
            )
            for name, (slope, intercept) in active_params.items()
        ]
        active_df = margins_df.filter(F.col("model_name").isin(list(active_params)))
        grouped = active_df.withColumn("log_odds", F.coalesce(*log_odds_exprs)).groupBy(
            "model_name"
        )
        for name, loss, gradient, hessian in grouped.agg(*agg_exprs).collect():
            params = active_params[name]
            if name in best and loss > best[name][1] * (1 + 1e-12):
                active_params[name] = (params + best[name][0]) / 2
                continue
            best[name] = params, loss
            step = np.linalg.solve(np.reshape(hessian, (2, 2)), gradient)
            active_params[name] = params - step
            if np.abs(step).max() <= _STEP_TOLERANCE * max(1.0, np.abs(params).max()):
                converged[name] = (*active_params.pop(name).tolist(), loss)
    raise RuntimeError(f"The calibration of {sorted(active_params)} did not converge")
