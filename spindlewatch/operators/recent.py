"""Query the latest predictions and their health status, overall or per machine.

The log has no primary key. Rows are sorted by all twelve columns, nulls first, so only exact
duplicates tie and results are deterministic regardless of storage layout.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.functions.rules import (
    CRITICAL_THRESHOLD,
    WARNING_THRESHOLD,
    alert_message,
    alert_reason,
    alert_severity,
    health_status,
)
from spindlewatch.operators.cleaning import fill_missing
from spindlewatch.operators.features import feature_expressions
from spindlewatch.operators.ordered import top_n_rows
from spindlewatch.schemas import LOG_SCHEMA

RECENT_ROWS = 100


def get_latest_rows(
    log: DataFrame, limit: int = RECENT_ROWS, by: str | None = None
) -> DataFrame:
    """Return the latest `limit` rows, per `by` value if given, with `position` 1 for the latest.

    Spark applies the limit in each task before the shuffle, so a hot key contributes at most
    `limit` rows per task. For per-group limits, this optimization only applies up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    if by is None:
        # Find the cutoff from the timestamp column alone to skip most data in the other eleven.
        timestamps = (
            log.select("timestamp_utc").orderBy(F.desc("timestamp_utc")).limit(limit)
        )
        recent = log.filter(
            F.col("timestamp_utc") >= timestamps.agg(F.min("timestamp_utc")).scalar()
        )
        return top_n_rows(recent, LOG_SCHEMA.names, limit, descending=True)
    window = Window.partitionBy(by).orderBy(
        *[F.desc(c) for c in LOG_SCHEMA.names if c != by]
    )
    ranked = log.filter(F.isnotnull(by)).withColumn(
        "position", F.row_number().over(window)
    )
    return ranked.filter(F.col("position") <= limit)


def recent_predictions(
    log: DataFrame, limit: int = RECENT_ROWS, by: str | None = None
) -> DataFrame:
    """Return the latest predictions with their sensor values and rule-based alert reason."""
    differential_column = "temperature_differential_c"
    return get_latest_rows(log, limit, by).select(
        "position",
        "timestamp_utc",
        by or "machine_id",
        "ml_failure_probability",
        "air_temperature_c",
        "process_temperature_c",
        feature_expressions(log)[differential_column].alias(differential_column),
        "rotational_speed_rpm",
        "torque_nm",
        "tool_wear_min",
        alert_reason(F.col("torque_nm"), F.col("tool_wear_min")).alias("alert_reason"),
    )


def risk_series(
    log: DataFrame, limit: int = RECENT_ROWS, by: str | None = None
) -> DataFrame:
    """Return the latest probabilities as a chart time series, with `position` 1 for the oldest."""
    keys = [by] if by else []
    point_columns = ("timestamp_utc", "ml_failure_probability")
    # Each collected list is bounded by `limit` points.
    points = F.sort_array(
        F.collect_list(F.struct("position", *point_columns)), asc=False
    )
    series = get_latest_rows(log, limit, by).groupBy(*keys).agg(points.alias("points"))
    return series.select(*keys, F.posexplode("points")).select(
        *keys,
        (F.col("pos") + 1).alias("position"),
        *[f"col.{name}" for name in point_columns],
    )


def get_latest_prediction(log: DataFrame, by: str | None = None) -> DataFrame:
    """Return the latest row, per `by` value if given."""
    return get_latest_rows(log, 1, by).drop("position")


def recent_count(log: DataFrame, limit: int | None = RECENT_ROWS) -> DataFrame:
    """Count the rows in the recent view, or in the whole log if `limit` is None."""
    return (log if limit is None else log.limit(limit)).agg(
        F.count("*").alias("recent_count")
    )


def with_health_status(
    log: DataFrame,
    warning: float = WARNING_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Zero-fill missing sensors and probabilities, and add health status columns for display.

    The new columns are `imputed`, `probability`, `status`, `severity`, `alert` and `alert_reason`.
    """
    probability = F.col("ml_failure_probability")
    status = health_status(probability, warning, critical)
    return fill_missing(log).withColumns(
        {
            "probability": probability,
            "status": status,
            "severity": alert_severity(status),
            "alert": alert_message(probability, warning),
            "alert_reason": alert_reason(F.col("torque_nm"), F.col("tool_wear_min")),
        }
    )
