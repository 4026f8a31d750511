"""Per-machine time series analysis. No plan processes a machine's full history in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.features import CRITICAL_WEAR_MIN
from spindlewatch.functions.rules import (
    CRITICAL_THRESHOLD,
    HEALTHY,
    WARNING_THRESHOLD,
    health_status,
)
from spindlewatch.functions.times import HOUR, seconds_between
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.cleaning import all_not_null, deduplicate_by_udi
from spindlewatch.operators.ordered import (
    max_agg,
    min_agg,
    nearest_non_null,
    product_agg,
    running,
    total,
    with_rolling_aggregates,
)
from spindlewatch.operators.scoring import score
from spindlewatch.schemas import LOG_SCHEMA, RAW_SENSORS

MACHINE_KEY = ("fleet_machine_id",)
READING_ORDER = ("event_ts", "udi")


def filter_timeline_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null machine ID and event timestamp."""
    return readings.filter(all_not_null([*MACHINE_KEY, "event_ts"]))


def filter_machine_predictions(log: DataFrame) -> DataFrame:
    """Return log rows with a non-null machine ID and failure probability."""
    return log.filter(all_not_null(["machine_id", "ml_failure_probability"]))


def rolling_risk(log: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Aggregate risk per machine and timestamp over a trailing window (one hour by default)."""
    probability = F.col("ml_failure_probability")
    per_timestamp = (
        filter_machine_predictions(log)
        .groupBy("machine_id", "timestamp_utc")
        .agg(
            F.count("*").alias("rows_now"),
            F.count_if(probability > WARNING_THRESHOLD).alias("alerts_now"),
            F.sum(probability).alias("sum_now"),
            F.max(probability).alias("max_now"),
        )
    )
    aggs = {
        "predictions": total(F.col("rows_now")),
        "alerts": total(F.col("alerts_now")),
        "probability_sum": total(F.col("sum_now")),
        "max_probability": max_agg(F.col("max_now")),
    }
    return with_rolling_aggregates(
        per_timestamp, ["machine_id"], "timestamp_utc", window_seconds, aggs
    ).select(
        "machine_id",
        "timestamp_utc",
        "predictions",
        "alerts",
        (F.col("probability_sum") / F.col("predictions")).alias("mean_probability"),
        "max_probability",
    )


def alert_episodes(log: DataFrame) -> DataFrame:
    """Group each machine's consecutive alerts into episodes with start, end, peak and failure count."""
    probability, timestamp, row_count = map(
        F.col, ("ml_failure_probability", "timestamp_utc", "copies")
    )
    is_alert = probability > WARNING_THRESHOLD
    distinct_rows = (
        filter_machine_predictions(log)
        .groupBy(*LOG_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
    )
    # Gaps and islands: an episode's rows and the row that clears it have the same number of
    # preceding non-alert rows.
    with_episode_key = running(
        distinct_rows,
        ["machine_id"],
        [name for name in LOG_SCHEMA.names if name != "machine_id"],
        before={"calm_rows": total((~is_alert).cast("int"))},
    )

    def count_alerts(condition: Column) -> Column:
        return F.sum(F.when(is_alert & condition, row_count).otherwise(0))

    episodes = with_episode_key.groupBy("machine_id", "calm_rows").agg(
        F.min(timestamp).alias("started_at"),
        F.max(F.when(is_alert, timestamp)).alias("last_alert_at"),
        F.max(F.when(~is_alert, timestamp)).alias("cleared_at"),
        count_alerts(F.lit(True)).alias("alerts"),
        count_alerts(probability > CRITICAL_THRESHOLD).alias("criticals"),
        count_alerts(F.col("failure_target") == 1).alias("failures"),
        F.max(probability).alias("peak_probability"),
    )
    numbered = running(
        episodes.filter(F.col("alerts") > 0),
        ["machine_id"],
        ["calm_rows"],
        before={"earlier": total(F.lit(1))},
    )
    episode_no = (F.col("earlier") + 1).alias("episode_no")
    return numbered.select("machine_id", episode_no, *episodes.columns[2:])


def detect_status_changes(predictions: DataFrame) -> DataFrame:
    """Return each machine's status transitions. Expects one `probability` per machine and timestamp."""
    with_status = predictions.withColumn("status", health_status(F.col("probability")))
    with_previous = running(
        with_status,
        ["machine_id"],
        ["timestamp_utc"],
        before={"before": nearest_non_null(F.col("status"))},
    )
    previous = F.coalesce("before", F.lit(HEALTHY)).alias("previous_status")
    return with_previous.select(*predictions.columns, previous, "status").filter(
        "status != previous_status"
    )


def warning_lead_times(log: DataFrame, lookback_seconds: int = HOUR) -> DataFrame:
    """Summarize model warnings in the window before each actual failure (one hour by default)."""
    timestamp = F.col("timestamp_utc")
    is_failure = F.col("failure_target") == 1
    is_warning = F.col("ml_prediction_lead") == 1
    # Shift warnings one microsecond later so they never count for a failure at the same timestamp.
    events = F.array_compact(
        F.array(F.when(is_failure, False), F.when(is_warning, True))
    )
    effective_ts = F.timestamp_micros(
        F.unix_micros(timestamp) + F.col("is_warning").cast("int")
    )
    per_timestamp = (
        log.filter(F.isnotnull("machine_id") & (is_failure | is_warning))
        .withColumn("is_warning", F.explode(events))
        .groupBy("machine_id", effective_ts.alias("moment"))
        .agg(
            F.bool_or(~F.col("is_warning")).alias("failed"),
            F.max(F.when(F.col("is_warning"), timestamp)).alias("warned_at"),
        )
    )
    aggs = {
        "warnings": total(F.isnotnull("warned_at").cast("bigint")),
        "first_warning_at": min_agg(F.col("warned_at")),
        "last_warning_at": max_agg(F.col("warned_at")),
    }
    failures = with_rolling_aggregates(
        per_timestamp, ["machine_id"], "moment", lookback_seconds, aggs
    ).filter("failed")
    lead_time = seconds_between(F.col("first_warning_at"), F.col("moment"))
    return failures.select(
        "machine_id",
        F.col("moment").alias("failed_at"),
        *aggs,
        lead_time.alias("lead_seconds"),
    )


def segment_tool_life_cycles(readings: DataFrame) -> DataFrame:
    """Split each machine's history into tool life cycles, starting a new cycle when wear decreases."""
    wear = F.col("tool_wear_min")
    timestamp = F.col("event_ts")
    failure_flag = F.when(F.col("machine_failure") == 1, 1).otherwise(0)
    wear_readings = filter_timeline_readings(readings).filter(wear.isNotNull())
    with_counts = running(
        deduplicate_by_udi(
            wear_readings, *MACHINE_KEY, "event_ts", "tool_wear_min", "machine_failure"
        ),
        MACHINE_KEY,
        READING_ORDER,
        before={
            "wear_before": nearest_non_null(wear),
            "place": total(F.lit(1)),
            "failed": total(failure_flag),
        },
        after={"wear_after": nearest_non_null(wear)},
    )
    # Given the running counts, only a cycle's first, first critical and last readings are needed.
    is_cycle_start = F.coalesce(wear < F.col("wear_before"), F.lit(True))
    is_cycle_end = F.coalesce(wear > F.col("wear_after"), F.lit(True))
    becomes_critical = (wear >= CRITICAL_WEAR_MIN) & (
        F.col("wear_before") < CRITICAL_WEAR_MIN
    )
    cycle_events = running(
        with_counts.filter(is_cycle_start | becomes_critical | is_cycle_end),
        MACHINE_KEY,
        ["place"],
        before={"tools_before": total(is_cycle_start.cast("int"))},
    )
    cycle_no = F.col("tools_before") + is_cycle_start.cast("int")
    return cycle_events.groupBy(*MACHINE_KEY, cycle_no.alias("cycle_no")).agg(
        F.min(timestamp).alias("started_at"),
        F.max(timestamp).alias("ended_at"),
        (F.max("place") - F.min("place") + 1).alias("readings"),
        (F.max(F.col("failed") + failure_flag) - F.min("failed")).alias("failures"),
        F.max(wear).alias("max_wear_min"),
        F.min(F.when(wear >= CRITICAL_WEAR_MIN, timestamp)).alias("critical_at"),
        F.bool_and(F.isnotnull("wear_after")).alias("replaced"),
    )


def estimate_tool_survival(readings: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve by wear value, across all tools.

    A tool is at risk from its first recorded wear to the wear at its first failure. A tool that
    never fails is right-censored at its last wear, whether it was replaced or is still in use.
    """
    wear = F.col("tool_wear_min")
    is_failure = F.col("machine_failure") == 1
    wear_readings = filter_timeline_readings(readings).filter(wear.isNotNull())
    with_adjacent_wear = running(
        deduplicate_by_udi(
            wear_readings, *MACHINE_KEY, "event_ts", "tool_wear_min", "machine_failure"
        ),
        MACHINE_KEY,
        READING_ORDER,
        before={"wear_before": nearest_non_null(wear)},
        after={"wear_after": nearest_non_null(wear)},
    )
    is_cycle_start = F.coalesce(wear < F.col("wear_before"), F.lit(True))
    is_cycle_end = F.coalesce(wear > F.col("wear_after"), F.lit(True))
    cycle_events = running(
        with_adjacent_wear.filter(is_cycle_start | is_failure | is_cycle_end),
        MACHINE_KEY,
        READING_ORDER,
        before={"tool": total(is_cycle_end.cast("int"))},
    )
    life_cycles = cycle_events.groupBy(*MACHINE_KEY, "tool").agg(
        F.min(wear).alias("entered"),
        F.min(F.when(is_failure, wear)).alias("failed"),
        F.when(F.count_if(is_failure) == 0, F.max(wear)).alias("censored"),
    )
    event_types = ["entered", "failed", "censored"]
    counts_by_wear = (
        life_cycles.unpivot([], event_types, "event", "tool_wear_min")
        .filter(wear.isNotNull())
        .groupBy(wear)
        .agg(*[F.count_if(F.col("event") == name).alias(name) for name in event_types])
    )
    exit_count = F.col("failed") + F.col("censored")
    order_by = ["tool_wear_min"]
    risk_table = running(
        counts_by_wear,
        [],
        order_by,
        before={"in_use": total(F.col("entered") - exit_count)},
    )
    risk_table = risk_table.filter(exit_count > 0).withColumn(
        "at_risk", F.col("in_use") + F.col("entered")
    )
    conditional_survival = 1 - F.col("failed") / F.col("at_risk")
    curve = running(
        risk_table, [], order_by, before={"so_far": product_agg(conditional_survival)}
    )
    survival = F.coalesce("so_far", F.lit(1.0)) * conditional_survival
    return curve.select(
        wear, "at_risk", "failed", "censored", survival.alias("survival")
    )


def score_with_forward_filled_wear(
    readings: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Score readings missing only tool wear, using both per-machine forward fill and zero fill."""
    has_wear = F.isnotnull("tool_wear_min")
    other_sensors = [name for name in RAW_SENSORS if name != "tool_wear_min"]
    # Readings with wear only supply fill values, so null their other sensors to reduce shuffle size.
    eligible = (
        filter_timeline_readings(readings)
        .filter(has_wear | all_not_null(other_sensors))
        .withColumns({name: F.when(~has_wear, F.col(name)) for name in other_sensors})
    )
    missing_wear = running(
        deduplicate_by_udi(eligible, *MACHINE_KEY, "event_ts", *RAW_SENSORS),
        MACHINE_KEY,
        READING_ORDER,
        before={
            "source": nearest_non_null(
                F.when(has_wear, F.struct("udi", "tool_wear_min"))
            )
        },
    ).filter(~has_wear)
    forward_filled = score(
        missing_wear.withColumn("tool_wear_min", F.col("source.tool_wear_min")), model
    )
    zero_filled = forward_filled.withColumns(
        {"carried_probability": F.col("probability"), "tool_wear_min": F.lit(0)}
    )
    return score(zero_filled, model).select(
        "udi",
        *MACHINE_KEY,
        F.col("source.udi").alias("source_udi"),
        F.col("source.tool_wear_min").alias("carried_wear_min"),
        "carried_probability",
        F.col("probability").alias("zero_fill_probability"),
    )
