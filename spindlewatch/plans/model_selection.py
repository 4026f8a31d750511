"""Jobs that train and compare classifiers. All fits in a job share their passes over the data."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.draws import SEED
from spindlewatch.functions.features import FAILURE_WEIGHT
from spindlewatch.functions.times import utc_week
from spindlewatch.model.boosting import BoostingSettings
from spindlewatch.operators.features import get_labelled_readings, to_examples
from spindlewatch.operators.sampling import assign_stratified_folds, stratified_split
from spindlewatch.plans.training import (
    FIT_SUMMARY_SCHEMA,
    Trial,
    fit_and_evaluate,
    with_split_part,
)
from spindlewatch.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, schema
from spindlewatch.session import materialize, short_lived_work, create_small_df
from spindlewatch.sources.readings import read_history

TUNED = "tuned"


@short_lived_work()
def cross_validate(
    spark: SparkSession,
    readings_path: str,
    folds: int = 3,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Run stratified k-fold cross-validation on the labelled readings."""
    examples_df = to_examples(
        get_labelled_readings(read_history(spark, readings_path)), "udi"
    )
    fold_ids = range(1, folds + 1)
    folds_df = assign_stratified_folds(
        examples_df, ["udi"], folds, seed
    ).withColumnRenamed("fold", "part")
    trials = [Trial(settings, set(fold_ids) - {fold}, fold) for fold in fold_ids]
    fits = fit_and_evaluate(materialize(folds_df.drop("udi")), trials)
    rows = [
        {"fold": fold, **fit.meaningful_summary()} for fold, fit in zip(fold_ids, fits)
    ]
    return create_small_df(spark, rows, schema(schema(fold=INT), FIT_SUMMARY_SCHEMA))


@short_lived_work()
def tune(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    depths: Sequence[int] = (3, 5),
    failure_weights: Sequence[int] = (1, FAILURE_WEIGHT),
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Grid search depth and failure weight on one validation set, and save the best model by F1.

    Ties are broken by lower depth, then lower weight.
    """
    param_grid = [
        replace(settings, max_depth=depth, failure_weight=weight)
        for depth, weight in product(sorted(depths), sorted(failure_weights))
    ]
    examples_df = to_examples(
        get_labelled_readings(read_history(spark, readings_path)), "udi"
    )
    split_df = stratified_split(examples_df, ["udi"], seed=seed)
    fits = fit_and_evaluate(
        with_split_part(split_df), [Trial(params) for params in param_grid]
    )
    best_fit = max(fits, key=lambda fit: fit.metrics["f1"])
    best_fit.save(spark, model_path, TUNED)

    rows = [
        {**vars(fit.settings), **fit.summary(), "is_best": fit is best_fit}
        for fit in fits
    ]
    param_schema = schema(max_depth=INT, failure_weight=INT)
    result_schema = schema(param_schema, FIT_SUMMARY_SCHEMA, f1=DOUBLE, is_best=BOOLEAN)
    return create_small_df(spark, rows, result_schema).withColumnsRenamed(
        {"test_records": "validation_records", "test_failures": "validation_failures"}
    )


@short_lived_work()
def backtest(
    spark: SparkSession,
    readings_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest weekly retraining: test each week with a model trained on all earlier readings."""
    readings_df = read_history(spark, readings_path).filter(F.isnotnull("event_ts"))
    readings_df = readings_df.withColumn("week", utc_week(F.col("event_ts")))
    examples_df = materialize(
        to_examples(get_labelled_readings(readings_df, "week"), "week")
    )
    weeks = sorted(row.week for row in examples_df.select("week").distinct().collect())
    fits = []
    if trials := [Trial(settings, range(week), week) for week in range(1, len(weeks))]:
        week_index = (F.array_position(F.lit(weeks), F.col("week")) - 1).cast(INT)
        fits = fit_and_evaluate(examples_df.withColumn("part", week_index), trials)

    rows = [
        {"week_start": week, **fit.meaningful_summary()}
        for week, fit in zip(weeks[1:], fits)
    ]
    results_df = create_small_df(
        spark, rows, schema(FIT_SUMMARY_SCHEMA, week_start=DATE, train_failures=BIGINT)
    )
    return results_df.select(
        "week_start", "train_records", "train_failures", *FIT_SUMMARY_SCHEMA.names[1:]
    )
