"""Queries that profile and audit the data."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.plans import data_quality
from spindlewatch.queries.fleet import Fleet


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and failures per product type and overall, with and without class weighting."""
    return data_quality.label_summary(Fleet(spark, data_dir).readings())


def failure_rate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed failure rates by torque, tool wear and high-speed flag."""
    return data_quality.failure_rate_by_load(Fleet(spark, data_dir).readings())


def sensor_quality_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each machine's sensors to detect missing or anomalous values."""
    return data_quality.profile_sensors(Fleet(spark, data_dir).readings())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles for normal, failed and unlabelled readings."""
    return data_quality.feature_quantiles(Fleet(spark, data_dir).readings())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of the scored features against the historical readings."""
    fleet = Fleet(spark, data_dir)
    return data_quality.feature_drift(fleet.readings(), fleet.log())


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the contents of each CSV export before it is used for training or scoring."""
    return data_quality.audit_exports(Fleet(spark, data_dir).files())


def audit_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's duplicates, partial rows, missing values and inconsistent flags per day."""
    return data_quality.audit_log(Fleet(spark, data_dir).log())


def reconcile_topic_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored records found only in the message topic, only in the log, or in both."""
    fleet = Fleet(spark, data_dir)
    return data_quality.reconcile_topic_and_log(fleet.deliveries(), fleet.log())
