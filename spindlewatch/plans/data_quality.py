"""Data profiling and audits for the readings, exports, topic and log. No model is required."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.features import (
    FAILURE_WEIGHT,
    HIGH_SPEED_RPM,
    feature_display_name,
)
from spindlewatch.functions.numbers import floored
from spindlewatch.functions.rules import WARNING_THRESHOLD
from spindlewatch.operators.cleaning import (
    all_not_null,
    drop_incomplete,
    is_labelled,
    deduplicate_by_udi,
)
from spindlewatch.operators.features import (
    build_features,
    get_complete_readings,
    unpivot_features,
    get_labelled_readings,
)
from spindlewatch.operators.ordered import cumulative_counts, count_quantiles_up_to
from spindlewatch.schemas import (
    DOUBLE,
    LABEL,
    LOG_SCHEMA,
    MEASURED_FEATURES,
    RAW_SENSORS,
    SENSORS,
)
from spindlewatch.session import materialize
from spindlewatch.sources.exports import parse_export_files, with_header, with_layout
from spindlewatch.sources.log import RECORD_KEY, with_log_date
from spindlewatch.sources.messages import SCORED, decode_messages

_MIN_BIN_FRACTION = 0.0001


def label_summary(
    readings: DataFrame, failure_weight: float = FAILURE_WEIGHT
) -> DataFrame:
    """Return record and failure counts and weighted class balance, per product type and overall."""
    label = F.col("machine_failure")
    conditions = {
        "records": F.isnotnull("udi"),
        "labelled": is_labelled(label),
        "failures": label == 1,
        "trainable": is_labelled(label) & all_not_null(RAW_SENSORS),
    }
    per_type = readings.groupBy("type").agg(
        *[F.count_if(c).alias(n) for n, c in conditions.items()]
    )
    overall = per_type.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in conditions]
    )
    summary = per_type.select(F.lit(False).alias("is_total"), "*").unionByName(
        overall.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    weighted_failures = failure_weight * F.col("failures")
    normals = F.col("labelled") - F.col("failures")
    return summary.withColumns(
        {
            "failure_rate": F.try_divide("failures", "labelled"),
            "weighted_failure_share": F.try_divide(
                weighted_failures, weighted_failures + normals
            ),
        }
    )


def failure_rate_by_load(
    readings: DataFrame, torque_bin_width: int = 10, wear_bin_width: int = 25
) -> DataFrame:
    """Compute observed failure rates by torque and wear bin to validate the fixed alert limits."""
    wear = F.col("tool_wear_min")
    bin_counts = (
        get_labelled_readings(readings)
        .groupBy(
            (torque_bin_width * floored(F.col("torque_nm") / torque_bin_width)).alias(
                "torque_from"
            ),
            F.try_subtract(wear, F.pmod(wear, wear_bin_width)).alias("wear_from"),
            (F.col("rotational_speed_rpm") > HIGH_SPEED_RPM).alias("high_speed"),
        )
        .agg(F.count("*").alias("readings"), F.sum(LABEL).alias("failures"))
    )
    overall_rate = bin_counts.agg(F.sum("failures") / F.sum("readings")).scalar()
    rate = F.col("failures") / F.col("readings")
    return bin_counts.withColumns(
        {"failure_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Compute null counts and summary statistics per machine and sensor."""
    values = {name: F.col(name).cast(DOUBLE) for name in RAW_SENSORS}
    null_sensor_count = sum(value.isNull().cast("int") for value in values.values())

    def build_profile(name: str) -> Column:
        value = values[name]
        return F.struct(
            F.lit(name).alias("sensor"),
            F.count("*").alias("readings"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(value.isNull() & (null_sensor_count == 1)).alias("sole_cause"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
        )

    return (
        deduplicate_by_udi(readings, "fleet_machine_id", *RAW_SENSORS)
        .groupBy("fleet_machine_id")
        .agg(F.array(*map(build_profile, RAW_SENSORS)).alias("profiles"))
        .select("fleet_machine_id", F.inline("profiles"))
    )


def feature_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute percentiles per feature and outcome as the value at rank ceil(n * percent / 100).

    Sensor values have low cardinality, so counting by value is exact and cheaper than merging
    quantile sketches from thousands of tasks.
    """
    label = F.col("machine_failure")
    outcome = (
        F.when(label == 0, "normal").when(label == 1, "failure").otherwise("unlabelled")
    )
    features = build_features(
        deduplicate_by_udi(readings, *RAW_SENSORS, "machine_failure")
    )
    values = unpivot_features(features, [outcome.alias("outcome")], MEASURED_FEATURES)
    counts = cumulative_counts(values.dropna(), ["outcome", "feature_index"], "value")
    lower, upper = (
        count_quantiles_up_to(F.col(c), F.lit(100))
        for c in ("rows_below", "rows_up_to")
    )
    matching_percentiles = F.filter(
        F.lit(list(percentiles)), lambda p: (lower < p) & (p <= upper)
    )
    return counts.select(
        "outcome",
        feature_display_name(F.col("feature_index")).alias("feature"),
        F.explode(matching_percentiles).alias("percent"),
        F.col("all_rows").alias("value_count"),
        F.col("value").alias("estimate"),
    )


def feature_drift(readings: DataFrame, log: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against historical readings.

    Bin edges are the exact quantiles of the historical readings.
    """
    history = unpivot_features(
        build_features(get_complete_readings(readings)), [], MEASURED_FEATURES
    )
    value = F.col("value")
    quantile_count = count_quantiles_up_to(F.col("rows_up_to"), F.lit(num_bins))
    inner_edges = range(1, num_bins)

    def collect_at_edges(column: Column) -> Column:
        return F.array(
            *[F.min(F.when(quantile_count >= edge, column)) for edge in inner_edges]
        )

    baseline = (
        cumulative_counts(history, ["feature_index"], "value")
        .groupBy("feature_index")
        .agg(
            collect_at_edges(value).alias("cuts"),
            collect_at_edges(F.col("rows_up_to")).alias("baseline_up_to"),
            F.sum("rows").alias("baseline_rows"),
            (F.sum(value * F.col("rows")) / F.sum("rows")).alias("baseline_mean"),
        )
    )
    # The baseline has one row per feature, so it is small enough to broadcast.
    baseline = F.broadcast(materialize(baseline))
    log_features = build_features(with_log_date(drop_incomplete(log)))
    cumulative_bin_counts = F.array(
        *[F.count_if(value <= F.col("cuts")[edge - 1]) for edge in inner_edges]
    )
    daily_stats = (
        unpivot_features(log_features, ["log_date"], MEASURED_FEATURES)
        .join(baseline, "feature_index")
        .groupBy("log_date", "feature_index")
        .agg(
            F.count("*").alias("predictions"),
            F.avg(value).alias("day_mean"),
            cumulative_bin_counts.alias("up_to"),
        )
    )

    def get_bin_fractions(cumulative_col: str, total_col: str) -> list[Column]:
        bounds = [
            F.lit(0),
            *[F.col(cumulative_col)[edge - 1] for edge in inner_edges],
            F.col(total_col),
        ]
        return [
            F.greatest((end - start) / F.col(total_col), F.lit(_MIN_BIN_FRACTION))
            for start, end in zip(bounds, bounds[1:])
        ]

    pairs = zip(
        get_bin_fractions("up_to", "predictions"),
        get_bin_fractions("baseline_up_to", "baseline_rows"),
    )
    return daily_stats.join(baseline, "feature_index").select(
        "log_date",
        feature_display_name(F.col("feature_index")).alias("feature"),
        "predictions",
        "day_mean",
        "baseline_mean",
        sum(
            (actual - expected) * F.log(actual / expected) for actual, expected in pairs
        ).alias("psi"),
    )


def audit_exports(files: DataFrame) -> DataFrame:
    """Report each export's validation status, row counts and the file it duplicates, if any."""
    is_valid = F.isnull("reason")
    counts = (
        parse_export_files(files)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(is_valid).alias("readings"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_if(is_valid & ~all_not_null(RAW_SENSORS)).alias("incomplete"),
            F.count_if(is_valid & (F.col("machine_failure") == 1)).alias("failures"),
            F.count_distinct(F.when(is_valid, F.col("udi"))).alias("distinct_udis"),
        )
    )
    status = F.when(F.col("is_empty"), "empty").when(F.col("usable"), "usable")
    headers = with_layout(with_header(files)).select(
        "file_id",
        status.otherwise("bad_header").alias("verdict"),
        "missing_headers",
        F.sha2("content", 256).alias("digest"),
    )
    headers = materialize(headers)
    originals = headers.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        headers.join(originals, "digest")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "verdict",
            "missing_headers",
            *[F.zeroifnull(name).alias(name) for name in counts.columns[1:]],
            F.nullif("original", "file_id").alias("copy_of"),
        )
    )


def audit_log(log: DataFrame) -> DataFrame:
    """Count duplicates, short rows, missing values and flag/probability mismatches per day."""
    probability = F.col("ml_failure_probability")
    flag = F.col("ml_prediction_lead")
    optional_cols = (
        "machine_id",
        "product_id",
        "type",
        "failure_target",
        "ml_prediction_lead",
    )
    checks = {
        "short_rows": ~F.greatest(*map(F.isnotnull, optional_cols)),
        "incomplete": ~all_not_null(SENSORS),
        "unlabelled": ~is_labelled(F.col("failure_target")),
        "no_probability": probability.isNull(),
        "flagged_but_healthy": (flag == 1) & (probability == WARNING_THRESHOLD),
        "contradictions": ((flag == 1) & (probability < WARNING_THRESHOLD))
        | ((flag == 0) & (probability > WARNING_THRESHOLD)),
    }
    row_count = F.col("copies")
    return (
        with_log_date(log.groupBy(*LOG_SCHEMA.names).agg(F.count("*").alias("copies")))
        .groupBy("log_date")
        .agg(
            F.sum(row_count).alias("predictions"),
            F.sum(row_count - 1).alias("repeats"),
            *[
                F.sum(F.when(check, row_count).otherwise(0)).alias(n)
                for n, check in checks.items()
            ],
        )
    )


def reconcile_topic_and_log(topic_records: DataFrame, log: DataFrame) -> DataFrame:
    """Count scored records found in the topic only, the log only, or both, per day and machine.

    The topic has limited retention, so only days still present in it are compared.
    """
    messages = decode_messages(topic_records).filter(F.col("kind") == SCORED)
    published = materialize(with_log_date(messages.select(*RECORD_KEY)))
    topic_dates = [
        row.log_date for row in published.select("log_date").distinct().collect()
    ]
    logged = with_log_date(log.filter(F.isnotnull("machine_id")).select(*RECORD_KEY))
    combined = published.withColumn("from_topic", F.lit(True)).unionByName(
        logged.filter(F.col("log_date").isin(topic_dates)).withColumn(
            "from_topic", F.lit(False)
        )
    )
    records = combined.groupBy("log_date", *RECORD_KEY).agg(
        F.bool_or("from_topic").alias("in_topic"),
        F.bool_or(~F.col("from_topic")).alias("in_log"),
    )
    in_topic = F.col("in_topic")
    in_log = F.col("in_log")
    return records.groupBy("log_date", "machine_id").agg(
        F.count_if(in_topic & in_log).alias("in_both"),
        F.count_if(~in_log).alias("topic_only"),
        F.count_if(~in_topic).alias("log_only"),
    )
