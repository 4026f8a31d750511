"""Convert a Spark MLlib classifier to the node-table format.

MLlib uses first-order gradient steps, so its probabilities differ from those of `boosting`. Once
converted, its models can be stored, scored and explained like any other.
"""

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spindlewatch.model.ensemble import MAX_NODES, InvalidModelError, Node, TreeEnsemble
from spindlewatch.schemas import FEATURES


def from_mllib(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load a saved GBT classifier that was trained on the eight features in model order."""
    model = GBTClassificationModel.load(path)
    if model.numFeatures != len(FEATURES) or model.totalNumNodes > MAX_NODES:
        raise InvalidModelError(
            f"Expected {len(FEATURES)} features and at most {MAX_NODES} nodes"
        )
    is_leaf = F.col("leftChild") < 0
    # MLlib's margins are half the log-odds.
    log_odds = 2 * F.lit(model.treeWeights)[F.col("treeID")] * F.col("prediction")
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    converted = nodes.select(
        "treeID",
        "id",
        "split.featureIndex",
        F.when(is_leaf, 0.0).otherwise(F.get("split.leftCategoriesOrThreshold", 0)),
        "leftChild",
        "rightChild",
        F.when(is_leaf, log_odds).otherwise(0.0),
        F.get("impurityStats", 0),
    )
    return TreeEnsemble(Node(*row) for row in converted.collect())
