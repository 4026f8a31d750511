"""Queries that apply the saved models and measure their quality and robustness."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import scoring
from spindlewatch.operators.cleaning import missing_sensors, deduplicate_by_udi
from spindlewatch.plans import evaluation, summaries, what_if
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import RAW_SENSORS
from spindlewatch.sources.models import CANDIDATE, load_model_with_defaults


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's failure probability, flag and risk label from the current model."""
    fleet = Fleet(spark, data_dir)
    scored = scoring.with_risk_labels(scoring.predict(fleet.readings(), fleet.model()))
    return scored.select(
        "udi",
        "ml_failure_probability",
        "ml_prediction_lead",
        "risk_percent",
        "risk_label",
    )


def score_incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's score, following each split's default branch where a sensor is missing."""
    fleet = Fleet(spark, data_dir)
    model = load_model_with_defaults(spark, fleet.nodes_path, fleet.defaults_path)
    readings = deduplicate_by_udi(fleet.readings(), *RAW_SENSORS)
    return scoring.with_prediction(
        scoring.score(readings, model, follow_defaults=True)
    ).select(
        "udi",
        missing_sensors(readings),
        "margin",
        "ml_failure_probability",
        "ml_prediction_lead",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's precision, recall, F1 and support, per class and averaged."""
    fleet = Fleet(spark, data_dir)
    return evaluation.build_classification_report(fleet.readings(), fleet.model())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model."""
    fleet = Fleet(spark, data_dir)
    return evaluation.model_roc_auc(fleet.readings(), fleet.models())


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the current model's daily and cumulative ROC AUC from compact daily summaries."""
    fleet = Fleet(spark, data_dir)
    summaries.summarize_margins(
        fleet.readings(), fleet.model(), fleet.output("summaries")
    )
    return summaries.roc_auc_by_day(spark, fleet.output("summaries"))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves and the minimum-cost alert threshold from the log."""
    return evaluation.threshold_curve(Fleet(spark, data_dir).log())


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed failure rates."""
    fleet = Fleet(spark, data_dir)
    return evaluation.calibration_table(fleet.readings(), fleet.models())


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production model metrics from the labels and predictions in the log."""
    return evaluation.daily_quality(Fleet(spark, data_dir).log())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how statuses would change if the candidate model replaced the current one."""
    fleet = Fleet(spark, data_dir)
    return evaluation.compare_models(
        fleet.readings(), fleet.model(), fleet.model(CANDIDATE)
    )


def loss_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's loss after every boosting round, to help tune the number of trees."""
    fleet = Fleet(spark, data_dir)
    return evaluation.loss_by_tree_count(fleet.readings(), fleet.models())


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well the torque and wear rules and the model's status detect actual failures."""
    return evaluation.rules_versus_model(Fleet(spark, data_dir).log())


def sensor_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions change when each sensor is zero-filled to simulate an outage."""
    fleet = Fleet(spark, data_dir)
    return what_if.outage_impact(fleet.readings(), fleet.model())


def degraded_sensor_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status stability under simulated temperature noise and tool wear dropout."""
    fleet = Fleet(spark, data_dir)
    return what_if.degraded_status_transitions(fleet.readings(), fleet.model())


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score skew caused by feature rounding differences between training and serving."""
    fleet = Fleet(spark, data_dir)
    return what_if.serving_skew(fleet.readings(), fleet.model())
