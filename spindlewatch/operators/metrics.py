"""Exact, unweighted binary classification metrics."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from spindlewatch.functions.numbers import ratio_or_zero
from spindlewatch.operators.ordered import running, total
from spindlewatch.schemas import DOUBLE, schema
from spindlewatch.session import materialize

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates, with 1 as the positive class."""
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    ]


def class_scores(label: int = 1) -> dict[str, Column]:
    """Compute one class's `precision`, `recall`, `f1` and `support` from `confusion_counts`."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }


def confusion_to_report(confusion_df: DataFrame) -> DataFrame:
    """Expand a `confusion_counts` row into five rows: both classes, accuracy and two averages."""
    per_class = confusion_df.select(
        *[
            F.struct(
                *[value.alias(n) for n, value in class_scores(label).items()]
            ).alias(name)
            for label, name in enumerate(("normal", "failure"))
        ],
        (F.col("tp") + F.col("tn")).alias("correct"),
    )
    normal = F.col("normal")
    failure = F.col("failure")
    support = normal["support"] + failure["support"]
    metrics = ("precision", "recall", "f1")

    def weighted_average(name: str) -> Column:
        weighted_sum = (
            normal[name] * normal["support"] + failure[name] * failure["support"]
        )
        return ratio_or_zero(weighted_sum, support)

    lines = {
        "0": [*(normal[name] for name in metrics), normal["support"]],
        "1": [*(failure[name] for name in metrics), failure["support"]],
        "accuracy": [
            F.lit(None),
            F.lit(None),
            ratio_or_zero(F.col("correct"), support),
            support,
        ],
        "macro avg": [
            *((normal[name] + failure[name]) / 2 for name in metrics),
            support,
        ],
        "weighted avg": [*map(weighted_average, metrics), support],
    }
    cells = [cell for line, values in lines.items() for cell in (F.lit(line), *values)]
    return per_class.select(
        F.stack(F.lit(len(lines)), *cells).alias("line", *metrics, "support")
    )


def classification_report(
    df: DataFrame, label: Column, prediction: Column
) -> DataFrame:
    """Report per-class and average precision, recall, F1 and support. Zero denominators give 0."""
    return confusion_to_report(df.agg(*confusion_counts(label, prediction)))


def binary_metrics(
    df: DataFrame, by: Sequence[str], label: Column, prediction: Column, score: Column
) -> DataFrame:
    """Compute confusion counts, class totals, `roc_auc` and failure-class metrics per group.

    ROC AUC is the fraction of failure-normal pairs in which the failure scores higher, with ties
    counting as half. It is null unless both classes are present. Pairs are never materialized:
    rows are counted per distinct score, adjacent scores are aggregated into ranges, and a running
    sum gives the number of normal rows below each range.
    """
    failures = F.col("tp") + F.col("fn")
    normals = F.col("fp") + F.col("tn")
    per_score = df.groupBy(*by, score.alias("score")).agg(
        *confusion_counts(label, prediction)
    )
    score_ranges = _aggregate_score_ranges(per_score, by)
    ranked = running(
        score_ranges, by, ["score"], before={"normals_below": total(normals)}
    )
    totals = ranked.groupBy(*by).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _CONFUSION_CELLS],
        F.sum(F.col("wins") + failures.cast(DOUBLE) * F.col("normals_below")).alias(
            "wins"
        ),
    )
    return totals.withColumns(
        {
            "failures": failures,
            "normals": normals,
            "roc_auc": F.try_divide("wins", failures.cast("double") * normals),
            **class_scores(),
        }
    ).drop("wins", "support")


def _aggregate_score_ranges(per_score: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each group's scores into contiguous ranges.

    Each range has its minimum `score`, confusion counts and within-range Mann-Whitney U (`wins`).
    """
    if not all(isinstance(per_score.schema[name].dataType, AtomicType) for name in by):
        # Arrow cannot group by nested types, so treat each score as its own range.
        return per_score.withColumn("wins", F.expr("(tp + fn) * ((fp + tn) / 2)"))
    sorted_df = (
        materialize(per_score)
        .repartitionByRange(*by, "score")
        .sortWithinPartitions("score")
    )
    return sorted_df.mapInArrow(
        partial(_summarize_score_batches, list(by)),
        schema(sorted_df.schema, wins=DOUBLE),
    )


def _summarize_score_batches(
    by: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one score range per group. Batches must be in ascending score order."""
    for batch in filter(len, batches):
        order, starts = np.arange(len(batch)), np.array([0])
        if by:
            indexed = pa.table(batch.select(by)).append_column("_row", pa.array(order))
            groups = indexed.group_by(by, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            order, starts = (
                row_indices.flatten().to_numpy(),
                row_indices.offsets.to_numpy()[:-1],
            )
        counts = {name: batch[name].to_numpy()[order] for name in _CONFUSION_CELLS}
        failures = counts["tp"] + counts["fn"]
        normals = counts["fp"] + counts["tn"]
        normals_below = normals.cumsum() - normals
        normals_below -= normals_below[starts].repeat(
            np.diff(starts, append=len(order))
        )
        sum_columns = {**counts, "wins": failures * (normals_below + normals / 2)}
        min_scores = batch.select([*by, "score"]).take(order[starts])
        sums = [np.add.reduceat(column, starts) for column in sum_columns.values()]
        yield pa.record_batch(
            [*min_scores.columns, *sums], [*by, "score", *sum_columns]
        )
