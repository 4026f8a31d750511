"""Model scoring for batch or streaming rows, in either Kelvin or Celsius.

Features are derived in Spark. Only tree traversal runs in Python, on Arrow batches: as nested
CASE expressions, 150 trees are too large for the JVM to compile well.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.numbers import PROBABILITY_PLACES, round_half_even, sigmoid
from spindlewatch.functions.rules import (
    WARNING_THRESHOLD,
    failure_flag,
    health_status,
    risk_label,
    risk_percent,
)
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.model.kernels import as_matrix, split_into_chunks
from spindlewatch.operators.cleaning import with_column_once
from spindlewatch.operators.features import feature_expressions, to_examples
from spindlewatch.schemas import DOUBLE

MAX_BROADCAST_BYTES = 512 * 2**20


def broadcast_lookup(spark: SparkSession, lookup: tuple) -> Callable[[], tuple]:
    """Broadcast a model lookup table and return a getter for tasks to call."""
    arrays = [
        a for field in lookup for a in (field if isinstance(field, list) else [field])
    ]
    if (size_bytes := sum(array.nbytes for array in arrays)) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"The model's lookup table takes {size_bytes} bytes; use fewer or lower trees"
        )
    lookup_type = type(lookup)
    broadcast_fields = spark.sparkContext.broadcast(tuple(lookup))
    return lambda: lookup_type(*broadcast_fields.value)


def build_margin_function(
    spark: SparkSession, model: TreeEnsemble, follow_defaults: bool = False
) -> Callable[..., Column]:
    """Build an Arrow UDF that computes the log-odds from the eight feature columns.

    With `follow_defaults`, null features take each split's default branch; otherwise they yield null.
    """
    if follow_defaults and model.default_left is None:
        raise ValueError(
            "This model has no default branches, so it scores complete rows only"
        )
    get_router = broadcast_lookup(spark, model.router)

    @F.arrow_udf(DOUBLE)
    def margin(*columns: pa.Array) -> pa.Array:
        features = as_matrix(columns)
        margins = get_router().margins(features)
        return pa.array(
            margins, mask=None if follow_defaults else np.isnan(features).any(axis=0)
        )

    return margin


def score(
    df: DataFrame, model: TreeEnsemble, follow_defaults: bool = False
) -> DataFrame:
    """Add the unrounded `margin` and failure `probability`.

    Both are null for incomplete rows unless `follow_defaults` is set. Downstream filters on other
    columns are still pushed down to the scan, and filtering on the score does not rerun the UDF.
    """
    margin_udf = build_margin_function(df.sparkSession, model, follow_defaults)
    scored = with_column_once(
        df, "margin", margin_udf(*feature_expressions(df).values())
    )
    return scored.withColumn("probability", sigmoid(F.col("margin")))


def score_with_models(df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Score like `score`, returning one row per input row and `model_name` in a single scan."""
    features = feature_expressions(df).values()
    margins = [
        build_margin_function(df.sparkSession, model)(*features)
        for model in models.values()
    ]
    with_margins = df.withColumn(
        "margins", F.map_from_arrays(F.lit(list(models)), F.array(*margins))
    )
    exploded = with_margins.select(
        *df.columns, F.explode("margins").alias("model_name", "margin")
    )
    return exploded.withColumn("probability", sigmoid(F.col("margin")))


def predict(
    records: DataFrame, model: TreeEnsemble, threshold: float = WARNING_THRESHOLD
) -> DataFrame:
    """Score records and set the log's two prediction columns, thresholding before rounding."""
    return with_prediction(score(records, model), threshold).drop(
        "margin", "probability"
    )


def with_prediction(
    scored: DataFrame, threshold: float = WARNING_THRESHOLD
) -> DataFrame:
    """Set the log's two prediction columns from an unrounded `probability`."""
    probability = F.col("probability")
    return scored.withColumns(
        {
            "ml_failure_probability": round_half_even(probability, PROBABILITY_PLACES),
            "ml_prediction_lead": failure_flag(probability, threshold),
        }
    )


def rounded_health_status(probability: Column) -> Column:
    """Return the health status after rounding `probability` to the log's precision."""
    return health_status(round_half_even(probability, PROBABILITY_PLACES))


def with_risk_labels(log: DataFrame) -> DataFrame:
    """Add the operator-facing display columns `risk_percent` and `risk_label`."""
    return log.withColumns(
        {
            "risk_percent": risk_percent(F.col("ml_failure_probability")),
            "risk_label": risk_label(F.col("ml_prediction_lead")),
        }
    )


def leaf_counts(labelled: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Count the `readings` and `failures` that reach each leaf. Each task emits one row per leaf."""
    get_router = broadcast_lookup(labelled.sparkSession, model.router)
    leaf_ids = {
        name: getattr(model.leaves, name).astype(np.int32)
        for name in ("tree_no", "node_no")
    }

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(leaf_ids["node_no"])), dtype=np.int64)
        for label, chunk in _iter_chunks_by_label(batches):
            counts[label] += get_router().leaf_counts(chunk)
        yield pa.RecordBatch.from_pydict(
            {**leaf_ids, "readings": counts.sum(0), "failures": counts[1]}
        )

    output_schema = "tree_no int, node_no int, readings bigint, failures bigint"
    return _sum_by(
        to_examples(labelled).mapInArrow(count_partition, output_schema),
        "tree_no",
        "node_no",
    )


def compute_staged_errors(
    labelled: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Sum `readings`, `loss` and `mistakes` per model, label and number of `trees` used."""
    spark = labelled.sparkSession
    router_getters = {
        name: broadcast_lookup(spark, model.router) for name, model in models.items()
    }

    def sum_partition_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for label, chunk in _iter_chunks_by_label(batches):
            for name, get_router in router_getters.items():
                margins = get_router().staged_margins(chunk)
                wrong_class_margins = -margins if label else margins
                losses = np.maximum(wrong_class_margins, 0) + np.log1p(
                    np.exp(-np.abs(margins))
                )
                misclassified = (margins > 0) != label
                chunk_sums = [
                    np.full(margins.shape[1], len(margins)),
                    losses.sum(0),
                    misclassified.sum(0),
                ]
                sums[name, label] = sums.get((name, label), 0) + np.array(chunk_sums)
        for (name, label), (reading_counts, loss, error_counts) in sums.items():
            yield pa.RecordBatch.from_pydict(
                {
                    "model_name": [name] * len(loss),
                    "has_failed": np.full(len(loss), label, dtype=np.int32),
                    "trees": np.arange(1, len(loss) + 1, dtype=np.int32),
                    "readings": reading_counts.astype(np.int64),
                    "loss": loss,
                    "mistakes": error_counts.astype(np.int64),
                }
            )

    output_schema = (
        "model_name string, has_failed int, trees int, "
        "readings bigint, loss double, mistakes bigint"
    )
    partial_sums = to_examples(labelled).mapInArrow(sum_partition_errors, output_schema)
    return _sum_by(partial_sums, "model_name", "has_failed", "trees")


def _iter_chunks_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        matrix = as_matrix(batch.columns)
        for label in (0, 1):
            for chunk in split_into_chunks(matrix[:-1, matrix[-1] == label]):
                yield label, chunk


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in df.columns if c not in keys]
    )
