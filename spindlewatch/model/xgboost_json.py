"""Import an XGBoost classifier from JSON so that its existing alert thresholds remain valid."""

import json
import math
from collections.abc import Iterator

import numpy as np

from spindlewatch.model.ensemble import InvalidModelError, Node, TreeEnsemble
from spindlewatch.schemas import FEATURES


def from_xgboost_json(model_json: str) -> TreeEnsemble:
    """Convert the `save_model("name.json")` output of a binary classifier on the eight features.

    All rows reach the same leaves as in XGBoost. The base score is added to the first tree's
    leaves as log-odds, and a node's cover is its Hessian sum, as XGBoost defines it.
    """
    learner = json.loads(model_json)["learner"]
    booster = learner["gradient_booster"]
    parameters = learner["learner_model_param"]
    if (booster["name"], learner["objective"]["name"]) != ("gbtree", "binary:logistic"):
        raise InvalidModelError(
            "Expected boosted trees with the objective binary:logistic"
        )
    feature_names = tuple(learner.get("feature_names") or FEATURES)
    if feature_names != FEATURES or int(parameters["num_feature"]) != len(FEATURES):
        raise InvalidModelError(f"Expected the features {FEATURES}")

    base_score = float(parameters["base_score"].strip("[]"))
    base_margin = math.log(base_score / (1 - base_score))
    trees = booster["model"]["trees"]
    nodes = [
        node
        for tree_no, tree in enumerate(trees)
        for node in _convert_nodes(
            tree, tree_no, offset=0.0 if tree_no else base_margin
        )
    ]
    splits = (node[:2] for node in nodes if not node.is_leaf)
    return TreeEnsemble(
        nodes, {(t, n): bool(trees[t]["default_left"][n]) for t, n in splits}
    )


def _convert_nodes(
    tree: dict, tree_no: int, offset: float, node_no: int = 0
) -> Iterator[Node]:
    left = tree["left_children"][node_no]
    right = tree["right_children"][node_no]
    value = np.float32(tree["split_conditions"][node_no])
    cover = tree["sum_hessian"][node_no]
    if left < 0:
        yield Node(tree_no, node_no, -1, 0.0, -1, -1, float(value) + offset, cover)
        return
    feature = tree["split_indices"][node_no]
    yield Node(
        tree_no, node_no, feature, _largest_below(value), left, right, 0.0, cover
    )
    for child in (left, right):
        yield from _convert_nodes(tree, tree_no, offset, child)


def _largest_below(threshold: np.float32) -> float:
    """Return the largest double that is still below `threshold` after rounding to float32."""
    midpoint = (
        float(threshold) + float(np.nextafter(threshold, np.float32(-np.inf)))
    ) / 2
    return (
        midpoint
        if np.float32(midpoint) < threshold
        else math.nextafter(midpoint, -math.inf)
    )
