"""Queries for current and historical machine health."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.functions.rules import WARNING_THRESHOLD
from spindlewatch.operators import recent
from spindlewatch.plans import health, summaries, timelines, what_if
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import SENSORS
from spindlewatch.sources.log import read_log


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 predictions with their sensor values and rule-based alert reason."""
    return recent.recent_predictions(Fleet(spark, data_dir).recent_log())


def recent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions in the recent view."""
    return recent.recent_count(Fleet(spark, data_dir).recent_log())


def risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's latest 100 failure probabilities as a time series, oldest first."""
    return recent.risk_series(Fleet(spark, data_dir).recent_log())


def machine_risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure probability time series for each machine."""
    return recent.risk_series(Fleet(spark, data_dir).log(), by="machine_id")


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log row for each machine."""
    return recent.get_latest_prediction(Fleet(spark, data_dir).log(), by="machine_id")


def health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, alert and feature attributions for the latest prediction."""
    fleet = Fleet(spark, data_dir)
    return health.show_health(spark, fleet.log_path, fleet.nodes_path)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's chart, count, status, alert and attributions from the same 100 rows."""
    fleet = Fleet(spark, data_dir)
    return health.refresh_dashboard(spark, fleet.log_path, fleet.nodes_path)


def machine_health_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `health_snapshot` for each machine."""
    fleet = Fleet(spark, data_dir)
    return health.health_snapshot(fleet.log(), fleet.model(), by="machine_id")


def health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row, zero-filled for display, with its status, alert and alert reason."""
    status_df = recent.with_health_status(Fleet(spark, data_dir).log())
    return status_df.select(
        "machine_id", *SENSORS, *health.HEALTH_COLUMNS, "alert_reason"
    )


def machine_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent risk, latest status, alert reason, top risk driver and staleness by machine."""
    fleet = Fleet(spark, data_dir)
    return health.build_health_board(fleet.log(), fleet.model())


def log_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged predictions that trigger an alert, with their status, message and reason."""
    return health.alert_feed(Fleet(spark, data_dir).log())


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions and statuses by day and product type, with subtotals."""
    return health.risk_rollup(Fleet(spark, data_dir).log())


def riskiest_machines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk machines per day, to prioritize maintenance."""
    return health.riskiest_machines(Fleet(spark, data_dir).log())


def approx_distinct_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of at-risk machines and workpieces per day and trailing week."""
    fleet = Fleet(spark, data_dir)
    alerts = read_log(spark, fleet.log_path, above=WARNING_THRESHOLD)
    summaries.summarize_alerts(alerts, fleet.output("summaries"))
    return summaries.distinct_at_risk(spark, fleet.output("summaries"))


def rolling_machine_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-hour rolling risk per machine, to distinguish sustained risk from spikes."""
    return timelines.rolling_risk(Fleet(spark, data_dir).log())


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each machine's consecutive alerts into episodes."""
    return timelines.alert_episodes(Fleet(spark, data_dir).log())


def failure_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each actual failure had a warning in the preceding hour, and its lead time."""
    return timelines.warning_lead_times(Fleet(spark, data_dir).log())


def tool_life_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's tool life cycles, flagging those with critical wear or a failure."""
    return timelines.segment_tool_life_cycles(Fleet(spark, data_dir).readings())


def tool_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tool survival probability at each wear value, to validate the wear threshold."""
    return timelines.estimate_tool_survival(Fleet(spark, data_dir).readings())


def score_dropped_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with missing tool wear, using both forward fill and zero fill."""
    fleet = Fleet(spark, data_dir)
    return timelines.score_with_forward_filled_wear(fleet.readings(), fleet.model())


def wear_until_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's remaining minutes of tool wear before the model triggers an alert."""
    fleet = Fleet(spark, data_dir)
    return what_if.wear_until_alert(fleet.log(), fleet.model())
