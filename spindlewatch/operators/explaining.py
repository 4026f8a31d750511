"""Explain predictions with exact per-feature SHAP attributions in log-odds."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.features import feature_display_name
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.model.kernels import AttributionTable, as_matrix, split_into_chunks
from spindlewatch.operators.cleaning import with_column_once
from spindlewatch.operators.features import feature_expressions
from spindlewatch.operators.scoring import broadcast_lookup


def attribution_function(
    spark: SparkSession, lookup: AttributionTable
) -> Callable[..., Column]:
    """Build a UDF mapping the eight feature columns to attributions, or null if any is null."""
    get_table = broadcast_lookup(spark, lookup)

    @F.arrow_udf("array<double>")
    def attributions(*columns: pa.Array) -> pa.Array:
        features = as_matrix(columns)
        is_complete = ~np.isnan(features).any(axis=0)
        values = np.vstack(
            [
                get_table().attributions(chunk)
                for chunk in split_into_chunks(features[:, is_complete])
            ]
        )
        offsets = np.append(0, is_complete.cumsum() * values.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~is_complete)
        )

    return attributions


def explain(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `attributions` in feature order. Their sum plus the model's base value is the margin."""
    shap_udf = attribution_function(df.sparkSession, model.attribution_table)
    return with_column_once(
        df, "attributions", shap_udf(*feature_expressions(df).values())
    )


def explain_pairs(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `interactions` for all feature pairs, in `itertools.combinations` order."""
    interaction_udf = attribution_function(df.sparkSession, model.interaction_table)
    return with_column_once(
        df, "interactions", interaction_udf(*feature_expressions(df).values())
    )


def feature_impact(df: DataFrame) -> DataFrame:
    """Explode `attributions` into `feature_index`, `feature`, `attribution` and `direction`."""
    exploded = df.select(
        "*", F.posexplode("attributions").alias("feature_index", "attribution")
    )
    return exploded.drop("attributions").withColumns(
        {
            "feature": feature_display_name(F.col("feature_index")),
            "direction": F.when(F.col("attribution") > 0, "Risk").otherwise("Stable"),
        }
    )


def top_feature_name(attributions: Column) -> Column:
    """Return the display name of the feature with the largest value, taking the first on ties."""
    return feature_display_name(
        (F.array_position(attributions, F.array_max(attributions)) - 1).cast("int")
    )
