"""Derive the eight model features from readings or log rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.features import (
    FAILURE_WEIGHT,
    class_weight,
    critical_wear_flag,
    high_speed_flag,
    kelvin_to_celsius,
    temperature_differential,
)
from spindlewatch.functions.numbers import MEASUREMENT_PLACES, round_half_even
from spindlewatch.operators.cleaning import (
    drop_incomplete,
    is_labelled,
    deduplicate_by_udi,
    get_sensor_columns,
)
from spindlewatch.schemas import DOUBLE, FEATURES, LABEL, RAW_SENSORS, SENSORS


def build_features(df: DataFrame) -> DataFrame:
    """Add the eight features to Kelvin or Celsius rows, replacing columns of the same name."""
    return df.withColumns(feature_expressions(df))


def feature_expressions(
    df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> dict[str, Column]:
    """Return the eight feature expressions by name, in model order, with sensor `overrides`."""
    sensors = get_sensor_columns(df)
    air, process, speed, torque, wear = map(F.col, sensors)
    if sensors == RAW_SENSORS:
        air = kelvin_to_celsius(air)
        process = kelvin_to_celsius(process)
    else:
        air = round_half_even(air, MEASUREMENT_PLACES)
        process = round_half_even(process, MEASUREMENT_PLACES)
    measured = dict(zip(SENSORS, (air, process, speed, torque, wear)))
    air, process, speed, torque, wear = (measured | dict(overrides or {})).values()
    differential = temperature_differential(process, air)
    flags = high_speed_flag(speed), critical_wear_flag(wear)
    return dict(
        zip(FEATURES, (air, process, differential, speed, torque, wear, *flags))
    )


def unpivot_features(
    features: DataFrame,
    keep: Sequence[str | Column],
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `feature_index` and `value` columns."""
    values = F.array(*[F.col(name).cast(DOUBLE) for name in feature_names])
    return features.select(*keep, F.posexplode(values).alias("feature_index", "value"))


def build_feature_table(readings: DataFrame) -> DataFrame:
    """Return each reading's `udi`, features in model order and label."""
    return build_features(readings).select(
        "udi", *FEATURES, F.col("machine_failure").alias(LABEL)
    )


def get_complete_readings(readings: DataFrame, *keep: str) -> DataFrame:
    """Return deduplicated readings with no null sensors: `udi`, `keep`, sensors and label."""
    complete = drop_incomplete(readings).withColumnRenamed("machine_failure", LABEL)
    return deduplicate_by_udi(complete, *keep, *RAW_SENSORS, LABEL)


def get_labelled_readings(readings: DataFrame, *keep: str) -> DataFrame:
    """Return the rows from `get_complete_readings` that have a valid label."""
    return get_complete_readings(readings, *keep).filter(is_labelled(F.col(LABEL)))


def get_labelled_rows(df: DataFrame, label: str = "machine_failure") -> DataFrame:
    """Return complete, labelled rows with the label column renamed. Duplicates are retained."""
    return (
        drop_incomplete(df)
        .filter(is_labelled(F.col(label)))
        .withColumnRenamed(label, LABEL)
    )


def to_examples(labelled_df: DataFrame, *keep: str | Column) -> DataFrame:
    """Convert labelled rows to training examples: the `keep` columns, features and label."""
    return build_features(labelled_df).select(*keep, *FEATURES, LABEL)


def add_class_weights(
    examples: DataFrame, failure_weight: float = FAILURE_WEIGHT
) -> DataFrame:
    """Add each example's training weight as `class_weight`."""
    return examples.withColumn(
        "class_weight", class_weight(F.col(LABEL), failure_weight)
    )
