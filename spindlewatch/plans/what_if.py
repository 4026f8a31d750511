"""Sensitivity analysis of model predictions to sensor outages, noise, rounding and tool wear."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.draws import SEED
from spindlewatch.functions.features import (
    CRITICAL_WEAR_MIN,
    ZERO_CELSIUS_K,
    temperature_differential,
)
from spindlewatch.functions.numbers import MEASUREMENT_PLACES, round_half_even, sigmoid
from spindlewatch.functions.rules import (
    CRITICAL,
    CRITICAL_THRESHOLD,
    HEALTHY,
    WARNING,
    WARNING_THRESHOLD,
    failure_flag,
)
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.cleaning import drop_incomplete, deduplicate_by_udi
from spindlewatch.operators.features import (
    build_features,
    get_complete_readings,
    feature_expressions,
    get_labelled_readings,
)
from spindlewatch.operators.recent import get_latest_prediction
from spindlewatch.operators.sampling import (
    degrade_sensors,
    jitter_sensors,
    mask_values,
    shuffle_columns,
)
from spindlewatch.operators.scoring import (
    build_margin_function,
    score,
    rounded_health_status,
)
from spindlewatch.plans.evaluation import compute_binary_metrics
from spindlewatch.schemas import FEATURES, LABEL, RAW_SENSORS, SENSORS

_CELSIUS_TO_KELVIN_COLUMNS = dict(zip(SENSORS[:2], RAW_SENSORS[:2]))
_MARGIN_TOLERANCE = 1e-9


def simulate_temperature_noise(readings: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each reading's temperatures in Celsius, with and without simulated sensor noise."""
    noisy_columns = {
        "air_noisy_c": "air_temperature_k",
        "process_noisy_c": "process_temperature_k",
    }
    features = feature_expressions(readings)
    celsius = deduplicate_by_udi(readings, *noisy_columns.values()).select(
        "udi",
        *[features[name].alias(name) for name in _CELSIUS_TO_KELVIN_COLUMNS],
        *[
            (F.col(kelvin) - ZERO_CELSIUS_K).alias(name)
            for name, kelvin in noisy_columns.items()
        ],
    )
    return jitter_sensors(celsius, list(noisy_columns), ["udi"], seed=seed)


def simulate_wear_dropout(readings: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each reading's tool wear and a randomly masked copy that simulates transmission loss."""
    wear_readings = deduplicate_by_udi(readings, "tool_wear_min")
    unmasked = wear_readings.withColumn("masked_wear_min", F.col("tool_wear_min"))
    masked = mask_values(unmasked, "masked_wear_min", ["udi"], seed=seed)
    return masked.select(*wear_readings.columns, "masked", "masked_wear_min")


def degraded_status_transitions(
    readings: DataFrame, model: TreeEnsemble, seed: int = SEED
) -> DataFrame:
    """Count status transitions under simulated temperature noise and tool wear dropout."""
    clean = score(_convert_to_celsius(get_complete_readings(readings)), model)
    clean = clean.withColumn(
        "clean_status", rounded_health_status(F.col("probability"))
    )
    degraded = score(degrade_sensors(clean, ["udi"], seed), model)
    status = F.when(~F.col("masked"), rounded_health_status(F.col("probability")))
    return degraded.groupBy("clean_status").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col(LABEL) == 1).alias("failures"),
        F.count_if("masked").alias("unscored"),
        *[
            F.count_if(status == s).alias(f"to_{s.lower()}")
            for s in (HEALTHY, WARNING, CRITICAL)
        ],
    )


def outage_impact(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Count the alerts lost and gained when each sensor is zero-filled to simulate an outage."""
    complete = get_complete_readings(readings)
    variants = {
        sensor: feature_expressions(complete, {sensor: F.lit(0)}) for sensor in SENSORS
    }
    baseline_prob = sigmoid(F.col("margin"))
    outage_prob = sigmoid(F.col("variant_margin"))
    is_alert_lost = (baseline_prob > WARNING_THRESHOLD) & (
        outage_prob <= WARNING_THRESHOLD
    )
    return (
        _score_variants(complete, model, variants)
        .groupBy(F.col("variant").alias("sensor"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_alert_lost).alias("alerts_lost"),
            F.count_if(
                (baseline_prob <= WARNING_THRESHOLD) & (outage_prob > WARNING_THRESHOLD)
            ).alias("alerts_gained"),
            F.count_if(is_alert_lost & (F.col(LABEL) == 1)).alias("failures_lost"),
            F.avg(F.abs(outage_prob - baseline_prob)).alias("mean_abs_change"),
        )
    )


def serving_skew(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Measure training-serving skew caused by feature rounding differences in three serving paths."""
    complete = get_complete_readings(readings)
    train_features = feature_expressions(complete)
    air_c, process_c = (
        F.col(kelvin) - ZERO_CELSIUS_K for kelvin in _CELSIUS_TO_KELVIN_COLUMNS.values()
    )
    stream_features = {
        **train_features,
        "torque_nm": round_half_even(F.col("torque_nm"), MEASUREMENT_PLACES),
    }
    raw_difference = (
        train_features["process_temperature_c"] - train_features["air_temperature_c"]
    )
    variants = {
        "stream": stream_features,
        "spot_check": {
            **train_features,
            "air_temperature_c": air_c,
            "process_temperature_c": process_c,
            "temperature_differential_c": temperature_differential(process_c, air_c),
        },
        "dashboard": {**stream_features, "temperature_differential_c": raw_difference},
    }
    margin = F.col("margin")
    serving_margin = F.col("variant_margin")
    abs_change = F.abs(sigmoid(serving_margin) - sigmoid(margin))
    is_flag_flipped = (sigmoid(margin) > WARNING_THRESHOLD) != (
        sigmoid(serving_margin) > WARNING_THRESHOLD
    )
    return (
        _score_variants(complete, model, variants)
        .groupBy("variant")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.abs(serving_margin - margin) > _MARGIN_TOLERANCE).alias(
                "changed"
            ),
            F.count_if(is_flag_flipped).alias("flag_flips"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def wear_dependence(
    readings: DataFrame,
    model: TreeEnsemble,
    wear_grid: Sequence[int] = range(0, 261, 20),
) -> DataFrame:
    """Compute the partial dependence of fleet risk on tool wear, to help choose a replacement limit."""
    grid_value = F.explode(F.lit(list(wear_grid)).cast("array<bigint>"))
    probability = F.col("probability")
    row_count = F.col("count")
    # Group readings that differ only in wear so they are scored once per grid value.
    other_sensors = [name for name in RAW_SENSORS if name != "tool_wear_min"]
    operating_conditions = (
        get_complete_readings(readings).groupBy(*other_sensors).count()
    )
    return (
        score(operating_conditions.withColumn("tool_wear_min", grid_value), model)
        .groupBy("tool_wear_min")
        .agg(
            F.sum(row_count).alias("readings"),
            (F.sum(row_count * probability) / F.sum(row_count)).alias(
                "mean_probability"
            ),
            F.sum(row_count * failure_flag(probability, WARNING_THRESHOLD)).alias(
                "above_warning"
            ),
            F.sum(row_count * failure_flag(probability, CRITICAL_THRESHOLD)).alias(
                "above_critical"
            ),
        )
    )


def wear_until_alert(
    log: DataFrame, model: TreeEnsemble, horizon_min: int = 300
) -> DataFrame:
    """Estimate each machine's remaining minutes of wear before an alert, holding other sensors fixed.

    The score changes only when wear crosses a threshold, so only those wear values are evaluated.
    """
    wear_index = FEATURES.index("tool_wear_min")
    breakpoints = {
        math.floor(n.threshold) + 1
        for n in model.nodes
        if n.feature_index == wear_index
    }
    current_wear = F.col("wear_now")
    upcoming_breakpoints = F.filter(
        F.lit(sorted(breakpoints | {CRITICAL_WEAR_MIN})).cast("array<bigint>"),
        lambda wear: (wear > current_wear) & (wear - horizon_min <= current_wear),
    )
    latest = get_latest_prediction(drop_incomplete(log), "machine_id")
    candidates = latest.withColumnRenamed("tool_wear_min", "wear_now").withColumn(
        "tool_wear_min", F.explode(F.array_append(upcoming_breakpoints, current_wear))
    )
    probability = F.col("probability")
    minutes = (F.col("tool_wear_min") - current_wear).cast("int")
    return (
        score(candidates, model)
        .groupBy("machine_id", "timestamp_utc", "wear_now")
        .agg(
            F.min_by(probability, minutes).alias("probability"),
            F.min(F.when(probability > WARNING_THRESHOLD, minutes)).alias(
                "minutes_to_warning"
            ),
            F.min(F.when(probability > CRITICAL_THRESHOLD, minutes)).alias(
                "minutes_to_critical"
            ),
        )
        .withColumnRenamed("wear_now", "tool_wear_min")
    )


def permutation_importance(
    readings: DataFrame, model: TreeEnsemble, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each sensor's values are permuted across readings."""
    examples = build_features(get_labelled_readings(readings)).select(
        "udi", *SENSORS, LABEL
    )
    with_permuted = shuffle_columns(examples, SENSORS, ["udi"], seed)
    permuted_features = [
        feature_expressions(with_permuted, {s: F.col(f"shuffled.{s}")}) for s in SENSORS
    ]
    # Integer variant keys are faster to group and sort than strings.
    variant_names = ["baseline", *SENSORS]
    variants = dict(enumerate([feature_expressions(with_permuted), *permuted_features]))
    scored = _score_variants(with_permuted, model, variants)
    margin = F.col("variant_margin")
    scored = scored.withColumns({"margin": margin, "probability": sigmoid(margin)})

    def get_auc(variant: str) -> Column:
        return F.max(
            F.when(F.col("variant") == variant_names.index(variant), F.col("roc_auc"))
        )

    pivoted = compute_binary_metrics(scored, "variant").agg(
        *[F.zeroifnull(F.max(name)).alias(name) for name in ("failures", "normals")],
        get_auc("baseline").alias("baseline_auc"),
        *[get_auc(sensor).alias(sensor) for sensor in SENSORS],
    )
    id_columns = ["failures", "normals", "baseline_auc"]
    auc_drop = F.col("baseline_auc") - F.col("shuffled_auc")
    return pivoted.unpivot(id_columns, list(SENSORS), "sensor", "shuffled_auc").select(
        "sensor", *id_columns, "shuffled_auc", auc_drop.alias("auc_drop")
    )


def _convert_to_celsius(readings: DataFrame) -> DataFrame:
    celsius = {
        name: F.col(kelvin) - ZERO_CELSIUS_K
        for name, kelvin in _CELSIUS_TO_KELVIN_COLUMNS.items()
    }
    return readings.withColumns(celsius).drop(*_CELSIUS_TO_KELVIN_COLUMNS.values())


def _score_variants(
    df: DataFrame,
    model: TreeEnsemble,
    variants: Mapping[str | int, Mapping[str, Column]],
) -> DataFrame:
    """Return one row per input row and feature `variant`, with `margin` and `variant_margin`."""
    margin_fn = build_margin_function(df.sparkSession, model)
    margins = F.array(
        *[margin_fn(*features.values()) for features in variants.values()]
    )
    scored = df.withColumns(
        {"margin": margin_fn(*feature_expressions(df).values()), "all": margins}
    )
    exploded = scored.select(
        "*", F.posexplode("all").alias("variant", "variant_margin")
    ).drop("all")
    return exploded.withColumn(
        "variant", F.get(F.lit(list(variants)), F.col("variant"))
    )
