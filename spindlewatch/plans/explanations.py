"""Feature attribution reports: per reading, per machine, per day and overall."""

from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.functions.features import feature_display_name
from spindlewatch.functions.numbers import PROBABILITY_PLACES, round_half_even
from spindlewatch.functions.rules import CRITICAL_THRESHOLD, WARNING_THRESHOLD
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.cleaning import drop_incomplete, deduplicate_by_udi
from spindlewatch.operators.explaining import (
    explain,
    explain_pairs,
    feature_impact,
    top_feature_name,
)
from spindlewatch.operators.features import get_complete_readings, feature_expressions
from spindlewatch.operators.ordered import top_n_rows, nearest_non_null, running
from spindlewatch.operators.scoring import score
from spindlewatch.plans.timelines import (
    MACHINE_KEY,
    READING_ORDER,
    filter_timeline_readings,
)
from spindlewatch.schemas import DISPLAY_NAMES, FEATURES, LABEL, RAW_SENSORS
from spindlewatch.sources.log import with_log_date


def explain_readings(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each reading's score and per-feature `_impact` columns, or nulls if incomplete."""
    impacts = [
        F.col("attributions")[index].alias(f"{name.lower().replace(' ', '_')}_impact")
        for index, name in enumerate(DISPLAY_NAMES.values())
    ]
    return explain(
        score(deduplicate_by_udi(readings, *RAW_SENSORS), model), model
    ).select(
        "udi",
        "margin",
        "probability",
        F.when(F.isnotnull("margin"), model.base_value).alias("base_value"),
        *impacts,
    )


def feature_importance(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank features by mean absolute attribution over all complete readings."""
    attribution = F.col("attribution")
    index = F.col("feature_index")
    split_counts = Counter(node.feature_index for node in model.nodes)
    means = (
        feature_impact(explain(get_complete_readings(readings), model))
        .groupBy("feature_index")
        .agg(
            F.avg(F.abs(attribution)).alias("mean_abs_attribution"),
            F.avg((attribution > 0).cast("int")).alias("risk_share"),
            F.avg(F.when(F.col(LABEL) == 1, attribution)).alias(
                "failure_mean_attribution"
            ),
        )
    )
    ranked = top_n_rows(
        means.withColumn("precedence", -index),
        ["mean_abs_attribution", "precedence"],
        len(FEATURES),
        descending=True,
    )
    return ranked.select(
        feature_display_name(index).alias("feature"),
        *means.columns[1:],
        F.lit([split_counts[i] for i in range(len(FEATURES))])[index]
        .cast("bigint")
        .alias("splits"),
        F.col("position").alias("importance_rank"),
    )


def feature_interactions(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank feature pairs that share a decision path by mean absolute interaction."""
    pairs = list(combinations(range(len(FEATURES)), 2))
    pair_index = F.col("pair")
    interaction = F.col("interaction")
    means = (
        explain_pairs(get_complete_readings(readings), model)
        .select(LABEL, F.posexplode("interactions").alias("pair", "interaction"))
        .filter(pair_index.isin([pairs.index(pair) for pair in model.tested_pairs]))
        .groupBy("pair")
        .agg(
            F.count("*").alias("readings"),
            F.avg(F.abs(interaction)).alias("mean_abs_interaction"),
            F.avg(F.when(F.col(LABEL) == 1, interaction)).alias(
                "failure_mean_interaction"
            ),
        )
    )
    sort_cols = ["mean_abs_interaction", "precedence"]
    ranked = top_n_rows(
        means.withColumn("precedence", -pair_index),
        sort_cols,
        len(pairs),
        descending=True,
    )
    feature_a, feature_b = (
        feature_display_name(F.lit(list(indices))[pair_index])
        for indices in zip(*pairs)
    )
    return ranked.select(
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
        *means.columns[1:],
        F.col("position").alias("interaction_rank"),
    )


def alert_causes(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Summarize each machine's alerts by top contributing feature to guide inspections."""
    machine_readings = readings.filter(F.isnotnull("fleet_machine_id"))
    # Score first so that only the few flagged readings are shuffled and explained.
    flagged = score(machine_readings, model).filter(
        F.col("probability") > WARNING_THRESHOLD
    )
    causes = (
        explain(
            deduplicate_by_udi(flagged, *MACHINE_KEY, *RAW_SENSORS, "machine_failure"),
            model,
        )
        .groupBy(*MACHINE_KEY, top_feature_name(F.col("attributions")).alias("driver"))
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("machine_failure") == 1).alias("failures"),
            F.avg(F.array_max("attributions")).alias("mean_attribution"),
        )
    )
    machine_alerts = F.sum("alerts").over(Window.partitionBy(*MACHINE_KEY))
    return causes.withColumn("share_of_alerts", F.col("alerts") / machine_alerts)


def alert_onsets(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Find each alert onset and the feature whose attribution rose most since the prior reading."""
    scored = score(
        get_complete_readings(
            filter_timeline_readings(readings), *MACHINE_KEY, "event_ts"
        ),
        model,
    )
    with_previous = running(
        scored.drop("margin", LABEL),
        MACHINE_KEY,
        READING_ORDER,
        before={
            "previous": nearest_non_null(F.struct("udi", "probability", *RAW_SENSORS))
        },
    )
    onsets = with_previous.filter(
        (F.col("probability") > WARNING_THRESHOLD)
        & (F.col("previous.probability") <= WARNING_THRESHOLD)
    )
    with_previous_sensors = explain(onsets, model).withColumns(
        {
            "at_onset": F.col("attributions"),
            **{s: F.col(f"previous.{s}") for s in RAW_SENSORS},
        }
    )
    deltas = F.zip_with(
        "at_onset", "attributions", lambda current, previous: current - previous
    )
    return (
        explain(with_previous_sensors, model)
        .withColumn("rises", deltas)
        .select(
            "udi",
            *MACHINE_KEY,
            "event_ts",
            "probability",
            F.col("previous.udi").alias("previous_udi"),
            F.col("previous.probability").alias("previous_probability"),
            top_feature_name(F.col("rises")).alias("driver"),
            F.array_max("rises").alias("attribution_rise"),
        )
    )


def filter_critical_readings(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return deduplicated readings whose `probability`, rounded as in the log, is critical."""
    scored = score(drop_incomplete(readings), model)
    rounded = scored.withColumn(
        "probability", round_half_even(F.col("probability"), PROBABILITY_PLACES)
    )
    critical = rounded.filter(F.col("probability") > CRITICAL_THRESHOLD)
    return deduplicate_by_udi(
        critical, *MACHINE_KEY, "event_ts", "probability", *RAW_SENSORS
    )


def top_positive_attributions(
    df: DataFrame, model: TreeEnsemble, count: int = 3
) -> DataFrame:
    """Explode each row into its top `count` positive attributions, ranked in `reason_rank`."""
    attribution_structs = [
        F.struct(
            (-F.col("attributions")[index]).alias("relief"),
            F.lit(index).alias("index"),
            value.cast("double").alias("value"),
        )
        for index, value in enumerate(feature_expressions(df).values())
    ]
    top_attributions = F.posexplode(
        F.slice(F.sort_array(F.array(*attribution_structs)), 1, count)
    )
    return (
        explain(df, model)
        .select(*df.columns, top_attributions)
        .filter(F.col("col.relief") < 0)
        .select(
            *df.columns,
            (F.col("pos") + 1).alias("reason_rank"),
            feature_display_name(F.col("col.index")).alias("feature"),
            F.col("col.value").alias("feature_value"),
            (-F.col("col.relief")).alias("attribution"),
        )
    )


def daily_attribution(log: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute daily mean attributions over all complete rows. Only partial sums are shuffled."""
    return (
        feature_impact(explain(with_log_date(drop_incomplete(log)), model))
        .groupBy("log_date", "feature")
        .agg(
            F.count("*").alias("predictions"),
            F.avg("attribution").alias("mean_attribution"),
            F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
        )
    )
