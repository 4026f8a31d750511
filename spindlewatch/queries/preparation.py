"""Queries that ingest, clean and transform readings."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import cleaning, features, sampling
from spindlewatch.plans import ingestion, what_if
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import EXPORTED_READING_SCHEMA, FEATURES
from spindlewatch.sources import exports


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed readings from the CSV exports, resolving columns by header name."""
    exports_dir = Fleet(spark, data_dir).exports_folder()
    return exports.read_readings(spark, exports_dir).select(
        *EXPORTED_READING_SCHEMA.names
    )


def ingest_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table, quarantining malformed input."""
    fleet = Fleet(spark, data_dir)
    return ingestion.ingest_exports(
        spark,
        fleet.exports_folder(),
        fleet.output("readings"),
        fleet.output("quarantine"),
    )


def upsert_readings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into a copy of the historical readings and return the diff."""
    fleet = Fleet(spark, data_dir)
    history_path = fleet.output("history")
    ingestion.store_history(spark, fleet.readings_path, history_path)
    merged = ingestion.upsert_exports(
        spark, fleet.exports_folder(), history_path, fleet.output("quarantine")
    )
    return ingestion.diff_readings(fleet.readings(), merged)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings that are missing any of the five sensor values."""
    return cleaning.drop_incomplete(Fleet(spark, data_dir).readings())


def to_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to ten-field telemetry records in Celsius, timestamped with event time."""
    return cleaning.to_telemetry(
        Fleet(spark, data_dir).readings(), "fleet_machine_id", "event_ts"
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table with the eight model features and the label for each reading."""
    fleet = Fleet(spark, data_dir)
    return ingestion.write_feature_table(
        spark, fleet.readings_path, fleet.output("features")
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the eight model features from each log row's sensors (temperatures in Celsius)."""
    features_df = features.build_features(Fleet(spark, data_dir).log())
    return features_df.select("timestamp_utc", "machine_id", *FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact 80/20 train/test split, stratified by class."""
    fleet = Fleet(spark, data_dir)
    splits_df = ingestion.write_training_sets(
        spark, fleet.readings_path, fleet.output("sets")
    )
    return splits_df.select("udi", "has_failed", "class_weight", "split")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten readings."""
    return sampling.sample_distinct(Fleet(spark, data_dir).readings(), 10, ["udi"])


def jitter_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add reproducible noise to both temperatures, to test model robustness to sensor error."""
    return what_if.simulate_temperature_noise(Fleet(spark, data_dir).readings())


def mask_tool_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 1% of tool wear values, to test model robustness to lossy transmission."""
    return what_if.simulate_wear_dropout(Fleet(spark, data_dir).readings())
