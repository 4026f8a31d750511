"""Derived features shared by training, scoring and model explanation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlewatch.functions.numbers import MEASUREMENT_PLACES, round_half_even
from spindlewatch.schemas import DISPLAY_NAMES

# The Kelvin offset, the thresholds for the two flag features, and the failure class weight.
ZERO_CELSIUS_K = 273.15
HIGH_SPEED_RPM = 2500
CRITICAL_WEAR_MIN = 200
FAILURE_WEIGHT = 15


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to Celsius, rounded to two decimal places."""
    return round_half_even(kelvin - ZERO_CELSIUS_K, MEASUREMENT_PLACES)


def temperature_differential(process_temp: Column, air_temp: Column) -> Column:
    """Return process temperature minus air temperature, rounded to two decimal places."""
    return round_half_even(process_temp - air_temp, MEASUREMENT_PLACES)


def high_speed_flag(rpm: Column, limit: int = HIGH_SPEED_RPM) -> Column:
    """Return 1 if `rpm` exceeds `limit`, otherwise 0 (including for nulls)."""
    return F.when(rpm > limit, 1.0).otherwise(0.0)


def critical_wear_flag(wear: Column, limit: int = CRITICAL_WEAR_MIN) -> Column:
    """Return 1 if `wear` is at or above `limit`, otherwise 0 (including for nulls)."""
    return F.when(wear >= limit, 1.0).otherwise(0.0)


def class_weight(label: Column, failure_weight: float = FAILURE_WEIGHT) -> Column:
    """Return a row's training weight. Failures are upweighted to offset class imbalance."""
    return F.when(label == 1, float(failure_weight)).otherwise(1.0)


def feature_display_name(feature_index: Column) -> Column:
    """Look up the display name used for a feature in reports."""
    return F.get(F.lit(list(DISPLAY_NAMES.values())), feature_index)
