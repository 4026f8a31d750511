"""Alert rules. All threshold comparisons are strict, and nulls never exceed a threshold."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlewatch.functions.numbers import round_half_even

# Alert thresholds for failure probability and sensor readings.
WARNING_THRESHOLD = 0.5
CRITICAL_THRESHOLD = 0.7
HIGH_TORQUE_NM = 60
HIGH_WEAR_MIN = 200

HEALTHY = "HEALTHY"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
DEFAULT_ALERT_REASON = "Normal"


def failure_flag(probability: Column, threshold: float = WARNING_THRESHOLD) -> Column:
    """Return 1 if a failure is predicted, 0 if not, or null if the probability is null."""
    return (probability > threshold).cast("int")


def risk_percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded to two decimal places."""
    return round_half_even(100 * probability, 2)


def risk_label(flag: Column) -> Column:
    """Map the failure flag to an operator-facing label."""
    return F.when(flag == 1, "CRITICAL FAILURE RISK").when(
        flag == 0, "Normal Operations"
    )


def alert_reason(torque: Column, wear: Column) -> Column:
    """Return a label for the first sensor threshold exceeded, independent of the model."""
    return (
        F.when(torque > HIGH_TORQUE_NM, "High Torque")
        .when(wear > HIGH_WEAR_MIN, "High Tool Wear")
        .otherwise(DEFAULT_ALERT_REASON)
    )


def health_status(
    probability: Column,
    warning: float = WARNING_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
) -> Column:
    """Classify a failure probability as HEALTHY, WARNING or CRITICAL."""
    return (
        F.when(probability > critical, CRITICAL)
        .when(probability > warning, WARNING)
        .otherwise(HEALTHY)
    )


def alert_severity(status: Column) -> Column:
    """Map a health status to its display style."""
    return (
        F.when(status == CRITICAL, "danger")
        .when(status == WARNING, "warning")
        .otherwise("success")
    )


def alert_message(probability: Column, warning: float = WARNING_THRESHOLD) -> Column:
    """Build the alert message. `format_number` rounds the exact binary value; `%.2f` would not."""
    message = F.concat(F.lit("Probability: "), F.format_number(probability, 2))
    return F.when(probability > warning, message).otherwise("System Stable")
