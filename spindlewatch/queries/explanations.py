"""Explainability and inspection queries for the saved models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import explaining, trees
from spindlewatch.operators.features import get_complete_readings
from spindlewatch.plans import evaluation, explanations, model_updates, what_if
from spindlewatch.queries.fleet import Fleet
from spindlewatch.sources.models import load_models, read_model_nodes


def explain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's score with its exact feature attributions."""
    fleet = Fleet(spark, data_dir)
    return explanations.explain_readings(fleet.readings(), fleet.model())


def feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data (feature, attribution and direction) for each complete reading."""
    fleet = Fleet(spark, data_dir)
    explained = explaining.explain(
        get_complete_readings(fleet.readings()), fleet.model()
    )
    return explaining.feature_impact(explained).select(
        "udi", "feature", "attribution", "direction"
    )


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean attribution, over all readings and over failures."""
    fleet = Fleet(spark, data_dir)
    return explanations.feature_importance(fleet.readings(), fleet.model())


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feature pairs by their mean absolute interaction effect on predicted risk."""
    fleet = Fleet(spark, data_dir)
    return explanations.feature_interactions(fleet.readings(), fleet.model())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in ROC AUC when each sensor's values are permuted across readings."""
    fleet = Fleet(spark, data_dir)
    return what_if.permutation_importance(fleet.readings(), fleet.model())


def alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the features driving each machine's alerts, to guide maintenance inspections."""
    fleet = Fleet(spark, data_dir)
    return explanations.alert_causes(fleet.readings(), fleet.model())


def explain_alert_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert onset, find the feature whose attribution rose most since the previous reading."""
    fleet = Fleet(spark, data_dir)
    return explanations.alert_onsets(fleet.readings(), fleet.model())


def approx_daily_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily feature attributions on production data."""
    fleet = Fleet(spark, data_dir)
    return explanations.daily_attribution(fleet.log(), fleet.model())


def wear_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the fleet's predicted risk on tool wear."""
    fleet = Fleet(spark, data_dir)
    return what_if.wear_dependence(fleet.readings(), fleet.model())


def node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraction of readings reaching each tree node with the fraction in training."""
    fleet = Fleet(spark, data_dir)
    return evaluation.node_traffic(fleet.readings(), fleet.model())


def tree_leaf_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readable leaf rules from each model, with the cover fractions used for attributions."""
    return trees.extract_leaf_rules(Fleet(spark, data_dir).nodes())


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model to a model store, load and validate it, and describe its trees."""
    fleet = Fleet(spark, data_dir)
    store_path = fleet.output("models")
    model_updates.import_models(spark, fleet.nodes_path, store_path)
    node_dfs = [
        read_model_nodes(spark, store_path, name)
        for name in load_models(spark, store_path)
    ]
    return trees.describe_trees(reduce(DataFrame.unionByName, node_dfs))
