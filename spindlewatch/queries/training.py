"""Queries that train or update a model."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.plans import model_selection, model_updates, training
from spindlewatch.queries.fleet import Fleet
from spindlewatch.sources.models import copy_model, save_model


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the CSV exports, evaluate it on a holdout set and save it."""
    fleet = Fleet(spark, data_dir)
    return training.train_and_evaluate(
        spark, fleet.exports_folder(), fleet.output("models")
    )


def train_with_missing_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on readings that may lack sensors, learning a default branch for every split."""
    fleet = Fleet(spark, data_dir)
    return training.train_with_missing_sensors(
        spark, fleet.readings_path, fleet.output("models")
    )


def train_score_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, score the fleet and explain each machine's latest risk."""
    fleet = Fleet(spark, data_dir)
    models_path = fleet.output("models")
    log_path = fleet.output("log")
    return training.train_score_explain(
        spark, fleet.exports_folder(), fleet.readings_path, models_path, log_path
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate classifier metrics and their variability with stratified 3-fold cross-validation."""
    return model_selection.cross_validate(spark, Fleet(spark, data_dir).readings_path)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and failure class weight on one validation set, and save the best model."""
    fleet = Fleet(spark, data_dir)
    return model_selection.tune(spark, fleet.readings_path, fleet.output("models"))


def backtest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week with a model trained only on earlier readings."""
    return model_selection.backtest(spark, Fleet(spark, data_dir).readings_path)


def train_per_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a separate classifier for each product type."""
    fleet = Fleet(spark, data_dir)
    return training.train_per_grade(spark, fleet.readings_path, fleet.output("models"))


def train_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for failures within the next 30 minutes, and score the latest week."""
    fleet = Fleet(spark, data_dir)
    return training.train_early_warning(
        spark, fleet.readings_path, fleet.output("models")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the log's labels and promote the new model if it outperforms the serving model."""
    fleet = Fleet(spark, data_dir)
    save_model(spark, fleet.model(), fleet.output("models"))
    return model_updates.retrain_and_promote(
        spark, fleet.log_path, fleet.output("models")
    )


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration that maps each model's raw margins to failure probabilities."""
    fleet = Fleet(spark, data_dir)
    return model_updates.recalibrate(
        spark, fleet.readings_path, fleet.nodes_path, fleet.output("models")
    )


def score_with_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's calibrated probability and the calibrated alert thresholds."""
    fleet = Fleet(spark, data_dir)
    models_path = fleet.output("models")
    copy_model(spark, fleet.nodes_path, models_path)
    model_updates.recalibrate(spark, fleet.readings_path, models_path, models_path)
    return model_updates.score_calibrated(spark, fleet.readings_path, models_path)


def refresh_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the current model's leaf values to the readings, tree by tree, keeping its splits."""
    fleet = Fleet(spark, data_dir)
    return model_updates.refresh_leaves(
        spark, fleet.readings_path, fleet.nodes_path, fleet.output("models")
    )
