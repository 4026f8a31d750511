"""Evaluation of saved models on labelled readings and the prediction log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.functions.features import FAILURE_WEIGHT, class_weight
from spindlewatch.functions.numbers import (
    PROBABILITY_PLACES,
    ratio_or_zero,
    round_half_even,
)
from spindlewatch.functions.rules import alert_reason, failure_flag, health_status
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.cleaning import is_labelled
from spindlewatch.operators.features import (
    get_complete_readings,
    get_labelled_readings,
    get_labelled_rows,
)
from spindlewatch.operators.metrics import (
    binary_metrics,
    class_scores,
    classification_report,
)
from spindlewatch.operators.ordered import running, total
from spindlewatch.operators.scoring import (
    leaf_counts,
    score,
    score_with_models,
    compute_staged_errors,
    rounded_health_status,
)
from spindlewatch.operators.trees import with_paths
from spindlewatch.schemas import LABEL, STRING, schema
from spindlewatch.session import create_small_df
from spindlewatch.sources.log import with_log_date
from spindlewatch.sources.models import model_to_df


def compute_binary_metrics(scored: DataFrame, *by: str) -> DataFrame:
    """Compute `binary_metrics` for scored, labelled rows."""
    prediction = failure_flag(F.col("probability"))
    return binary_metrics(scored, by, F.col(LABEL), prediction, F.col("margin"))


def build_classification_report(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute the model's precision, recall, F1 and support over all complete, labelled rows."""
    scored = score(get_labelled_rows(readings), model)
    return classification_report(
        scored, F.col(LABEL), failure_flag(F.col("probability"))
    )


def model_roc_auc(readings: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Compute each model's exact ROC AUC over all complete, labelled rows."""
    metrics = compute_binary_metrics(
        score_with_models(get_labelled_rows(readings), models), "model_name"
    )
    name_rows = [{"model_name": name} for name in models]
    all_models = create_small_df(
        readings.sparkSession, name_rows, schema(model_name=STRING)
    )
    return all_models.join(metrics, "model_name", "left").select(
        "model_name",
        *[F.zeroifnull(name).alias(name) for name in ("failures", "normals")],
        round_half_even(F.col("roc_auc"), PROBABILITY_PLACES).alias("roc_auc"),
    )


def threshold_curve(
    log: DataFrame, false_negative_cost: int = FAILURE_WEIGHT
) -> DataFrame:
    """Compute the confusion matrix and cost of flagging rows above each logged probability.

    A false positive costs 1. `is_best` marks the lowest-cost threshold; ties go to the highest.
    """
    label = F.col("failure_target")
    probability = F.col("ml_failure_probability")
    label_counts = (
        log.filter(is_labelled(label) & probability.isNotNull())
        .groupBy(probability.alias("threshold"))
        .agg(
            F.count_if(label == 1).alias("failures"),
            F.count_if(label == 0).alias("normals"),
        )
    )
    failures = total(F.col("failures"))
    normals = total(F.col("normals"))
    running_totals = running(
        label_counts,
        [],
        ["threshold"],
        after={"tp": failures, "fp": normals},
        overall={"all_failures": failures, "all_normals": normals},
    )
    confusion_counts = running_totals.withColumns(
        {
            "fn": F.col("all_failures") - F.col("tp"),
            "tn": F.col("all_normals") - F.col("fp"),
        }
    )
    curve = confusion_counts.select(
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        *[class_scores()[name].alias(name) for name in ("precision", "recall")],
        ratio_or_zero(F.col("fp"), F.col("all_normals")).alias("false_positive_rate"),
        (false_negative_cost * F.col("fn") + F.col("fp")).alias("cost"),
    )
    best_threshold = curve.agg(
        F.min_by("threshold", F.struct("cost", -F.col("threshold")))
    ).scalar()
    return curve.withColumn("is_best", F.col("threshold") == best_threshold)


def calibration_table(
    readings: DataFrame, models: Mapping[str, TreeEnsemble], num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed failure rates per model and probability bin."""
    probability = F.col("probability")
    label = F.col(LABEL)
    bin_index = F.least(F.floor(num_bins * probability), F.lit(num_bins - 1)).cast(
        "int"
    )
    return (
        score_with_models(get_labelled_readings(readings), models)
        .groupBy("model_name", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(label).alias("failures"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("failure_rate"),
            F.avg((probability - label) ** 2).alias("brier_score"),
        )
    )


def daily_quality(log: DataFrame) -> DataFrame:
    """Compute daily classification metrics from the logged flags, probabilities and labels."""
    label = F.col("failure_target")
    flag = F.col("ml_prediction_lead")
    probability = F.col("ml_failure_probability")
    has_prediction = flag.isin(0, 1) & probability.isNotNull()
    valid_rows = with_log_date(log.filter(is_labelled(label) & has_prediction))
    return binary_metrics(valid_rows, ["log_date"], label, flag, probability).select(
        "log_date", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "roc_auc"
    )


def compare_models(
    readings: DataFrame, current: TreeEnsemble, candidate: TreeEnsemble
) -> DataFrame:
    """Summarize status changes from the current to the candidate model, with failure counts."""
    current_prob = F.col("current_probability")
    candidate_prob = F.col("probability")
    scored = score(get_complete_readings(readings, "fleet_machine_id"), current)
    scored_by_both = score(
        scored.withColumnRenamed("probability", "current_probability"), candidate
    )
    return scored_by_both.groupBy(
        rounded_health_status(current_prob).alias("current_status"),
        rounded_health_status(candidate_prob).alias("candidate_status"),
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col(LABEL) == 1).alias("failures"),
        F.count_distinct("fleet_machine_id").alias("machines"),
        F.avg(F.abs(candidate_prob - current_prob)).alias("mean_abs_change"),
        F.max(F.abs(candidate_prob - current_prob)).alias("max_abs_change"),
    )


def loss_by_tree_count(
    readings: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Compute each model's log loss and error counts using its first n trees, for every n."""
    label = F.col(LABEL)
    loss = F.col("loss")
    readings_count = F.col("readings")
    weight = class_weight(label)
    staged_metrics = (
        compute_staged_errors(get_labelled_readings(readings), models)
        .groupBy("model_name", "trees")
        .agg(
            (F.sum(loss) / F.sum(readings_count)).alias("log_loss"),
            (F.sum(weight * loss) / F.sum(weight * readings_count)).alias(
                "weighted_log_loss"
            ),
            F.sum((1 - label) * F.col("mistakes")).alias("false_alarms"),
            F.sum(label * F.col("mistakes")).alias("missed_failures"),
        )
    )
    loss_window = Window.partitionBy("model_name").orderBy("weighted_log_loss", "trees")
    return staged_metrics.withColumn("is_best", F.row_number().over(loss_window) == 1)


def rules_versus_model(log: DataFrame) -> DataFrame:
    """Cross-tabulate rule-based alerts and model health status, with failure counts and rates."""
    label = F.col("failure_target")
    # The unpartitioned window is safe because the crosstab has at most nine rows.
    total_failures = F.sum("failures").over(Window.partitionBy())
    crosstab = log.groupBy(
        alert_reason(F.col("torque_nm"), F.col("tool_wear_min")).alias("alert_reason"),
        health_status(F.col("ml_failure_probability")).alias("status"),
    ).agg(
        F.count("*").alias("predictions"),
        F.count_if(is_labelled(label)).alias("labelled"),
        F.count_if(label == 1).alias("failures"),
    )
    return crosstab.withColumns(
        {
            "failure_rate": F.try_divide("failures", "labelled"),
            "share_of_failures": F.try_divide("failures", total_failures),
        }
    )


def node_traffic(readings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compare each node's share of cover on `readings` and in training to find stale branches."""
    tree_window = Window.partitionBy("tree_no")
    return node_counts(get_labelled_readings(readings), model).select(
        "tree_no",
        "node_no",
        "readings",
        "failures",
        "new_cover",
        F.try_divide(
            "new_cover", F.min_by("new_cover", "node_no").over(tree_window)
        ).alias("new_share"),
        (F.col("cover") / F.min_by("cover", "node_no").over(tree_window)).alias(
            "stored_share"
        ),
    )


def node_counts(labelled: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each model node with its `readings` and `failures` counts and class-weighted cover."""
    node_key = ["tree_no", "node_no"]
    nodes = model_to_df(labelled.sparkSession, model)
    path_node_no = F.explode(F.array_append(F.col("path.node_no"), F.col("node_no")))
    counts = (
        with_paths(nodes)
        .join(leaf_counts(labelled, model), node_key)
        .withColumn("node_no", path_node_no)
        .groupBy(*node_key)
        .agg(*[F.sum(name).alias(name) for name in ("readings", "failures")])
    )
    weight = F.col("readings") + (FAILURE_WEIGHT - 1) * F.col("failures")
    return (
        nodes.join(counts, node_key, "left").fillna(0).withColumn("new_cover", weight)
    )
