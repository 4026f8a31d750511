"""Dashboard views of the prediction log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlewatch.functions.rules import (
    CRITICAL_THRESHOLD,
    HEALTHY,
    DEFAULT_ALERT_REASON,
    WARNING_THRESHOLD,
)
from spindlewatch.functions.times import seconds_between
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.explaining import explain, feature_impact, top_feature_name
from spindlewatch.operators.recent import (
    RECENT_ROWS,
    get_latest_rows,
    with_health_status,
)
from spindlewatch.schemas import LOG_SCHEMA
from spindlewatch.session import materialize, create_small_df
from spindlewatch.sources.log import read_log_tail, with_log_date
from spindlewatch.sources.models import CURRENT, load_model

HEALTH_COLUMNS = (
    "timestamp_utc",
    "probability",
    "imputed",
    "status",
    "severity",
    "alert",
)
_CHART_POINT_COLUMNS = ("timestamp_utc", "ml_failure_probability")
_EMPTY_LOG_DEFAULTS = {"recent_count": 0, "status": "N/A", "alert": "Waiting..."}


def refresh_dashboard(
    spark: SparkSession, log_path: str, model_path: str, model_name: str = CURRENT
) -> DataFrame:
    """Build the chart, status, alert and attributions from the latest rows of a stored log."""
    log_df = read_log_tail(spark, log_path, RECENT_ROWS)
    return build_dashboard(log_df, load_model(spark, model_path, model_name))


def show_health(
    spark: SparkSession, log_path: str, model_path: str, model_name: str = CURRENT
) -> DataFrame:
    """Return the latest prediction in a stored log with its status and feature attributions."""
    log_df = read_log_tail(spark, log_path, RECENT_ROWS)
    return health_snapshot(log_df, load_model(spark, model_path, model_name))


def build_dashboard(log_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return chart points, oldest first, each with the latest point's status and attributions.

    All values come from the same set of rows, so they stay consistent under concurrent appends.
    An empty log returns one placeholder row.
    """
    explained_df = explain(
        with_health_status(_summarize_recent_rows(log_df, by=None)), model
    )
    summary_cols = (
        "recent_count",
        "imputed",
        "status",
        "severity",
        "alert",
        "attributions",
    )
    points_df = explained_df.select(*summary_cols, F.posexplode("chart")).select(
        (F.col("pos") + 1).alias("position"),
        *(f"col.{name}" for name in _CHART_POINT_COLUMNS),
        *summary_cols,
    )
    if log_df.isEmpty():
        return create_small_df(
            log_df.sparkSession, [_EMPTY_LOG_DEFAULTS], points_df.schema.toNullable()
        )
    return points_df


def health_snapshot(
    log_df: DataFrame, model: TreeEnsemble, by: str | None = None
) -> DataFrame:
    """Return the latest prediction's status and alert, with one row per feature attribution.

    The probability comes from the log; the model only computes attributions on the zero-filled
    sensor values. With `by`, returns one snapshot per group. Without it, an empty log returns one
    placeholder row.
    """
    group_cols = [by] if by else []
    impact_df = feature_impact(
        explain(with_health_status(_summarize_recent_rows(log_df, by)), model)
    )
    snapshot_df = impact_df.select(
        *group_cols,
        "feature",
        "attribution",
        "direction",
        "recent_count",
        *HEALTH_COLUMNS,
    )
    if by is None and log_df.isEmpty():
        return create_small_df(
            log_df.sparkSession, [_EMPTY_LOG_DEFAULTS], snapshot_df.schema.toNullable()
        )
    return snapshot_df


def build_health_board(log_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each machine's recent risk, latest status, top feature and time since last seen."""
    agg_exprs = F.count("*").alias("predictions"), F.max("timestamp_utc").alias(
        "last_heard"
    )
    totals_df = materialize(log_df.groupBy("machine_id").agg(*agg_exprs))
    latest_time = totals_df.agg(F.max("last_heard")).scalar()
    machines_df = _summarize_recent_rows(log_df, "machine_id").join(
        totals_df, "machine_id"
    )
    return explain(with_health_status(machines_df), model).select(
        "machine_id",
        "predictions",
        "recent_count",
        "recent_mean_probability",
        "timestamp_utc",
        "probability",
        "imputed",
        "status",
        "alert_reason",
        top_feature_name(F.col("attributions")).alias("top_driver"),
        F.array_max("attributions").alias("top_attribution"),
        seconds_between(F.col("timestamp_utc"), latest_time).alias("silent_seconds"),
    )


def alert_feed(log_df: DataFrame) -> DataFrame:
    """Return every prediction flagged by the model or a sensor rule."""
    return (
        with_health_status(log_df)
        .filter(
            (F.col("status") != HEALTHY)
            | (F.col("alert_reason") != DEFAULT_ALERT_REASON)
        )
        .select(
            "timestamp_utc",
            "machine_id",
            "product_id",
            "probability",
            "status",
            "severity",
            "alert",
            "alert_reason",
        )
    )


def daily_counts(log_df: DataFrame) -> DataFrame:
    """Count `predictions` and `alerts` per day."""
    alert_count = F.count_if(F.col("ml_failure_probability") > WARNING_THRESHOLD).alias(
        "alerts"
    )
    return (
        with_log_date(log_df)
        .groupBy("log_date")
        .agg(F.count("*").alias("predictions"), alert_count)
    )


def risk_rollup(log_df: DataFrame) -> DataFrame:
    """Aggregate predictions and statuses by day and product type, with subtotals and a grand total."""
    probability = F.col("ml_failure_probability")
    status_conditions = {
        "critical": probability > CRITICAL_THRESHOLD,
        "warning": (probability > WARNING_THRESHOLD)
        & (probability <= CRITICAL_THRESHOLD),
        "healthy": probability <= WARNING_THRESHOLD,
        "unscored": probability.isNull(),
    }
    # Pre-aggregate by machine, because the four grouping sets replicate every input row.
    per_machine_df = (
        with_log_date(log_df)
        .groupBy("log_date", "type", "machine_id")
        .agg(
            F.count("*").alias("predictions"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            ],
            F.sum(probability).alias("probability_sum"),
            F.max(probability).alias("max_probability"),
        )
    )
    grouping_sets = [["log_date", "type"], ["log_date"], ["type"], []]
    scored_count = F.sum("predictions") - F.sum("unscored")
    totals_df = per_machine_df.groupingSets(grouping_sets, "log_date", "type").agg(
        F.lit(["day_type", "day", "type", "all"])[F.grouping_id()].alias("level"),
        F.sum("predictions").alias("predictions"),
        F.count_distinct("machine_id").alias("machines"),
        *[F.sum(name).alias(name) for name in status_conditions],
        F.try_divide(F.sum("probability_sum"), scored_count).alias("mean_probability"),
        F.max("max_probability").alias("max_probability"),
    )
    return totals_df.select(
        "level", *[name for name in totals_df.columns if name != "level"]
    )


def riskiest_machines(log_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` machines for maintenance, ranked by alert severity and count."""
    probability = F.col("ml_failure_probability")
    daily_df = (
        with_log_date(
            log_df.filter(F.isnotnull("machine_id") & probability.isNotNull())
        )
        .groupBy("log_date", "machine_id")
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(probability > WARNING_THRESHOLD).alias("alerts"),
            F.count_if(probability > CRITICAL_THRESHOLD).alias("criticals"),
            F.max(probability).alias("peak_probability"),
        )
        .filter(F.col("alerts") > 0)
    )
    risk_window = Window.partitionBy("log_date").orderBy(
        F.desc("criticals"), F.desc("alerts"), F.desc("peak_probability"), "machine_id"
    )
    rank = F.row_number().over(risk_window).alias("risk_rank")
    return daily_df.select("log_date", rank, *daily_df.columns[1:]).filter(
        F.col("risk_rank") <= top_n
    )


def _summarize_recent_rows(log_df: DataFrame, by: str | None) -> DataFrame:
    """Return the latest row with the count, mean probability and `chart` points of recent rows."""
    return (
        get_latest_rows(log_df, RECENT_ROWS, by)
        .groupBy(*([by] if by else []))
        .agg(
            F.min_by(F.struct(*LOG_SCHEMA.names), "position").alias("newest"),
            F.count("*").alias("recent_count"),
            F.avg("ml_failure_probability").alias("recent_mean_probability"),
            F.sort_array(
                F.collect_list(F.struct("position", *_CHART_POINT_COLUMNS)), asc=False
            ).alias("chart"),
        )
        .select("newest.*", "recent_count", "recent_mean_probability", "chart")
    )
