"""Jobs that train, evaluate and save classifiers."""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.draws import SEED
from spindlewatch.functions.numbers import PROBABILITY_PLACES, round_half_even
from spindlewatch.functions.rules import health_status
from spindlewatch.functions.times import MINUTE, day_start, seconds_between, utc_day
from spindlewatch.model.boosting import (
    BoostingSettings,
    train_classifier,
    train_classifiers,
)
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.cleaning import (
    all_not_null,
    drop_incomplete,
    is_labelled,
    missing_sensors,
    deduplicate_by_udi,
)
from spindlewatch.operators.explaining import explain
from spindlewatch.operators.features import (
    get_complete_readings,
    get_labelled_readings,
    get_labelled_rows,
    to_examples,
)
from spindlewatch.operators.metrics import class_scores, confusion_to_report
from spindlewatch.operators.ordered import min_agg, running
from spindlewatch.operators.sampling import TEST, stratified_split
from spindlewatch.operators.scoring import score
from spindlewatch.plans.evaluation import compute_binary_metrics
from spindlewatch.plans.log_writers import score_readings_to_log
from spindlewatch.plans.timelines import (
    MACHINE_KEY,
    READING_ORDER,
    filter_timeline_readings,
)
from spindlewatch.schemas import BIGINT, DOUBLE, LABEL, RAW_SENSORS, STRING, schema
from spindlewatch.session import materialize, short_lived_work, create_small_df
from spindlewatch.sources.exports import LINE_KEY, list_exports, read_readings
from spindlewatch.sources.models import (
    CURRENT,
    load_model,
    read_model_manifest,
    save_model,
    list_model_versions,
)
from spindlewatch.sources.readings import read_history

logger = logging.getLogger(__name__)

PRODUCT_GRADES = ("L", "M", "H")
EARLY_WARNING = "early_warning"
MISSING_TOLERANT = "with_missing_sensors"
TEST_DAYS = 7

FIT_SUMMARY_SCHEMA = schema(
    train_records=BIGINT,
    test_records=BIGINT,
    test_failures=BIGINT,
    roc_auc=DOUBLE,
    precision=DOUBLE,
    recall=DOUBLE,
)
_CONFUSION_SCHEMA = schema(tp=BIGINT, fp=BIGINT, fn=BIGINT, tn=BIGINT, roc_auc=DOUBLE)
_EMPTY_TEST_METRICS = dict(
    tp=0, fp=0, fn=0, tn=0, precision=0.0, recall=0.0, f1=0.0, roc_auc=None
)


@dataclass
class Fit:
    """A trained model and its test metrics. `model` is None if the training set was empty."""

    settings: BoostingSettings
    train_records: int = 0
    train_failures: int = 0
    test_records: int = 0
    test_failures: int = 0
    metrics: dict = field(default_factory=_EMPTY_TEST_METRICS.copy)
    model: TreeEnsemble | None = None

    def summary(self) -> dict:
        """Return the training and test set counts with the test metrics."""
        count_fields = (
            "train_records",
            "train_failures",
            "test_records",
            "test_failures",
        )
        return {name: getattr(self, name) for name in count_fields} | self.metrics

    def meaningful_summary(self) -> dict:
        """Return `summary`, with null metrics if the training or test set is missing a class."""
        has_both_classes = 0 < self.train_failures < self.train_records
        has_both_classes &= 0 < self.test_failures < self.test_records
        return self.summary() | (
            {} if has_both_classes else dict.fromkeys(self.metrics)
        )

    def save(self, spark: SparkSession, store_path: str, name: str) -> None:
        """Save the evaluated model without refitting, along with its settings and metrics."""
        if self.model is None:
            logger.warning("No examples to train model %r on, so none is saved", name)
            return
        metadata = {"settings": asdict(self.settings), "metrics": self.summary()}
        save_model(spark, self.model, store_path, name, metadata)


class Trial(NamedTuple):
    """A classifier's hyperparameters and the `part` values that select its training and test sets."""

    settings: BoostingSettings
    train_parts: Collection[int] = (0,)
    test_part: int = 1


def with_split_part(examples: DataFrame) -> DataFrame:
    """Add the `part` column that a default `Trial` expects: 0 for training and 1 for testing."""
    return examples.withColumn("part", (F.col("split") == TEST).cast("int"))


def fit_and_evaluate(examples: DataFrame, trials: Sequence[Trial]) -> list[Fit]:
    """Train and evaluate all trials on shared examples, without copying or persisting the data."""
    part_counts = (
        examples.groupBy("part")
        .agg(F.count("*"), F.count_if(F.col(LABEL) == 1))
        .collect()
    )
    records, failures = (
        Counter({row.part: row[i] for row in part_counts}) for i in (1, 2)
    )
    fits = []
    for trial_id, (settings, train_parts, test_part) in enumerate(trials):
        train_counts = [
            sum(counter[part] for part in train_parts)
            for counter in (records, failures)
        ]
        counts = *train_counts, records[test_part], failures[test_part]
        fits.append(Fit(settings, *counts))
        logger.info(
            "Fit %d trains on %d records (%d failures) and is tested on %d (%d)",
            trial_id,
            *counts,
        )

    models = train_classifiers(
        examples,
        {trial_id: trial.settings for trial_id, trial in enumerate(trials)},
        {trial_id: trial.train_parts for trial_id, trial in enumerate(trials)},
    )
    scored = []
    for trial_id, model in models.items():
        fits[trial_id].model = model
        test_set = examples.filter(F.col("part") == trials[trial_id].test_part)
        scored.append(
            score(test_set, model, follow_defaults=True).withColumn(
                "fit", F.lit(trial_id)
            )
        )
    if scored:
        for row in compute_binary_metrics(
            reduce(DataFrame.unionByName, scored), "fit"
        ).collect():
            fits[row.fit].metrics = {name: row[name] for name in _EMPTY_TEST_METRICS}
    return fits


@short_lived_work()
def train_and_evaluate(
    spark: SparkSession,
    exports_path: str,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
    model_name: str = CURRENT,
) -> DataFrame:
    """Train on 80% of the readings in CSV exports, evaluate on the rest, and save the model.

    Returns one row per label. The full report, with accuracy and averages, is logged.
    """
    if list_exports(spark, exports_path).isEmpty():
        raise FileNotFoundError(f"No sensor exports at {exports_path}")
    examples = to_examples(
        get_labelled_rows(read_readings(spark, exports_path)), *LINE_KEY
    )
    split = stratified_split(examples, LINE_KEY, seed=seed)
    [fit] = fit_and_evaluate(with_split_part(split), [Trial(settings)])
    confusion = create_small_df(spark, [fit.metrics], _CONFUSION_SCHEMA)
    fit.metrics["report"] = [
        row.asDict() for row in confusion_to_report(confusion).collect()
    ]
    for row in fit.metrics["report"]:
        logger.info("Hold-out %s", row)
    fit.save(spark, model_path, model_name)

    def build_label_row(label: int, train_count: int) -> DataFrame:
        scores = class_scores(label)
        return confusion.select(
            F.lit(label).alias(LABEL),
            (scores["support"] + train_count).alias("records"),
            F.lit(train_count).cast(BIGINT).alias("train_records"),
            *[
                scores[name].alias(name)
                for name in ("support", "precision", "recall", "f1")
            ],
            round_half_even(F.col("roc_auc"), PROBABILITY_PLACES).alias("roc_auc"),
        )

    negative_row = build_label_row(0, fit.train_records - fit.train_failures)
    return negative_row.unionByName(build_label_row(1, fit.train_failures))


def train_with_missing_sensors(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
    model_name: str = MISSING_TOLERANT,
) -> DataFrame:
    """Train on 80% of the labelled readings, complete or not, save the model and score them all.

    Missing values are not imputed: each split learns a default branch for them. Metrics on the
    20% hold-out set are logged and saved with the model.
    """
    readings = read_history(spark, readings_path).withColumnRenamed(
        "machine_failure", LABEL
    )
    labelled = deduplicate_by_udi(
        readings.filter(is_labelled(F.col(LABEL))), *RAW_SENSORS, LABEL
    )
    examples = to_examples(labelled, "udi", missing_sensors(labelled))
    split = stratified_split(examples, ["udi"], seed=seed)
    [fit] = fit_and_evaluate(with_split_part(split), [Trial(settings)])
    logger.info("Hold-out %s", fit.metrics)
    if fit.model:
        fit.save(spark, model_path, model_name)
        scored = score(
            split, load_model(spark, model_path, model_name), follow_defaults=True
        )
    elif fit.test_records:
        raise ValueError("There are no examples to train on")
    else:
        scored = split.withColumn("probability", F.lit(None).cast(DOUBLE))
    return scored.select("udi", LABEL, "missing_sensors", "split", "probability")


def train_score_explain(
    spark: SparkSession,
    exports_path: str,
    readings_path: str,
    model_path: str,
    log_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train from CSV exports, log fleet predictions and explain each machine's latest prediction.

    If a model already exists at `model_path`, it is reused and training is skipped.
    """
    readings = drop_incomplete(read_history(spark, readings_path))
    if not list_model_versions(spark, model_path):
        train_and_evaluate(spark, exports_path, model_path, settings)
    model = load_model(spark, model_path)
    roc_auc = read_model_manifest(spark, model_path).get("metrics", {}).get("roc_auc")
    score_readings_to_log(readings, model, log_path, round_torque=False)

    latest = (
        get_complete_readings(
            filter_timeline_readings(readings), *MACHINE_KEY, "event_ts"
        )
        .groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max(F.struct(*READING_ORDER, *RAW_SENSORS)).alias("latest"),
        )
        .select(*MACHINE_KEY, "readings", "latest.*")
    )
    return explain(score(latest, model), model).select(
        *MACHINE_KEY,
        "readings",
        "udi",
        "event_ts",
        "probability",
        health_status(F.col("probability")).alias("status"),
        F.lit(model.base_value).alias("base_value"),
        "attributions",
        F.lit(roc_auc).cast(DOUBLE).alias("roc_auc"),
    )


@short_lived_work()
def train_per_grade(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    grades: Sequence[str] = PRODUCT_GRADES,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save one classifier per product grade, named `type_<grade>`."""
    labelled = get_labelled_readings(read_history(spark, readings_path), "type")
    has_grade = F.coalesce(F.col("type").isin(list(grades)), F.lit(False))
    logger.info("%d readings belong to no grade", labelled.filter(~has_grade).count())
    grade_index = (F.array_position(F.lit(list(grades)), F.col("type")) - 1).cast("int")
    examples = to_examples(
        labelled.filter(has_grade), "udi", grade_index.alias("grade")
    )
    split = with_split_part(
        stratified_split(examples, ["udi"], by=["grade"], seed=seed)
    )
    trials = [
        Trial(settings, [2 * grade], 2 * grade + 1) for grade in range(len(grades))
    ]
    fits = fit_and_evaluate(
        split.withColumn("part", 2 * F.col("grade") + F.col("part")), trials
    )

    rows = []
    for grade, fit in zip(grades, fits):
        if fit.test_records:
            fit.save(spark, model_path, f"type_{grade}")
            rows.append({"type": grade, **fit.meaningful_summary()})
    return create_small_df(spark, rows, schema(schema(type=STRING), FIT_SUMMARY_SCHEMA))


def build_early_warning_examples(
    readings: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Label complete, healthy readings by whether a failure follows within the horizon."""
    is_healthy = (F.col("machine_failure") == 0) & all_not_null(RAW_SENSORS)
    eligible = filter_timeline_readings(readings).filter(
        is_healthy | (F.col("machine_failure") == 1)
    )
    # Failures sort first on timestamp ties, so only strictly later failures affect a label.
    with_next_failure = running(
        deduplicate_by_udi(
            eligible.withColumn("healthy", is_healthy),
            *MACHINE_KEY,
            "event_ts",
            "healthy",
            *RAW_SENSORS,
        ),
        MACHINE_KEY,
        ["event_ts", "healthy", "udi"],
        after={"next_failure": min_agg(F.when(~F.col("healthy"), F.col("event_ts")))},
    )
    seconds_to_failure = seconds_between(F.col("event_ts"), F.col("next_failure"))
    fails_soon = F.when(seconds_to_failure <= horizon_seconds, 1).otherwise(0)
    labelled = with_next_failure.filter("healthy").withColumn(LABEL, fails_soon)
    return to_examples(labelled, "udi", *MACHINE_KEY, "event_ts")


def train_early_warning(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    horizon_seconds: int = 30 * MINUTE,
    settings: BoostingSettings = BoostingSettings(
        failure_weight=1, min_child_curvature=10
    ),
) -> DataFrame:
    """Train and save a classifier for failures within the horizon, and score the latest week.

    Training data ends one horizon before the test week to prevent label leakage. Raises an
    error if there are examples but none precede that cutoff.
    """
    readings = read_history(spark, readings_path)
    last_day = (
        filter_timeline_readings(readings).agg(utc_day(F.max("event_ts"))).first()[0]
    )
    test_start = day_start(F.date_sub(F.lit(last_day).cast("date"), TEST_DAYS - 1))
    examples = materialize(build_early_warning_examples(readings, horizon_seconds))
    train_set = examples.filter(
        seconds_between(F.col("event_ts"), test_start) > horizon_seconds
    )
    test_set = examples.filter(F.col("event_ts") >= test_start)
    if examples.isEmpty():
        scored = test_set.withColumn("probability", F.lit(None).cast(DOUBLE))
    else:
        model = train_classifier(train_set, settings)
        metadata = {"settings": asdict(settings), "horizon_seconds": horizon_seconds}
        save_model(spark, model, model_path, EARLY_WARNING, metadata)
        scored = score(test_set, model)
    return scored.select(
        "udi", *MACHINE_KEY, F.col(LABEL).alias("fails_soon"), "probability"
    )
