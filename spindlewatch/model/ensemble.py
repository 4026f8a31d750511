"""A boosted-tree classifier represented as a validated set of nodes."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from spindlewatch.model.kernels import (
    AttributionTable,
    LeafBoxes,
    LeafRouter,
    interaction_values,
    shapley_values,
)
from spindlewatch.schemas import FEATURES

# Model size is bounded by the settings, not the data volume: 150 trees of depth 5 have at most
# 9,450 nodes. This limit makes it safe to collect a model and to send it to every task.
MAX_NODES = 200_000


class InvalidModelError(ValueError):
    """Raised when the nodes do not form valid binary trees over the known features."""


class Node(NamedTuple):
    """A split that sends rows with `feature <= threshold` left, or a leaf with a log-odds value."""

    tree_no: int
    node_no: int
    feature_index: int
    threshold: float
    left_no: int
    right_no: int
    leaf_value: float
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.feature_index == -1


class TreeEnsemble:
    """Trees whose leaf values sum to the log-odds of a failure. Node 0 is the root of each tree.

    `default_left` maps each split's (tree_no, node_no) to whether missing values go left.
    Without it, the model can only score rows with no missing features.
    """

    def __init__(
        self,
        nodes: Iterable[Node],
        default_left: Mapping[tuple[int, int], bool] | None = None,
    ):
        self.nodes = list(nodes)
        self.default_left = default_left
        if not 0 < len(self.nodes) <= MAX_NODES:
            raise InvalidModelError(f"A model needs between 1 and {MAX_NODES} nodes")
        if not np.isfinite(np.array(self.nodes, dtype=float)).all():
            raise InvalidModelError("A node has a missing value")
        self.nodes.sort()
        self.trees: dict[int, dict[int, Node]] = {}
        for node in self.nodes:
            self.trees.setdefault(node.tree_no, {})[node.node_no] = node
        self._paths = [
            path for tree in self.trees.values() for path in _paths_to_leaves(tree)
        ]
        if 2 * len(self._paths) - len(self.trees) != len(self.nodes):
            raise InvalidModelError(
                "Some nodes are repeated or cannot be reached from a root"
            )
        if default_left is not None:
            with_default = {
                split for split, left in default_left.items() if left is not None
            }
            if with_default != {node[:2] for node in self.nodes if not node.is_leaf}:
                raise InvalidModelError(
                    "Every split, and no other node, needs a default branch"
                )

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return max(map(len, self._paths)) - 1

    @cached_property
    def leaves(self) -> LeafBoxes:
        shape = (len(self._paths), len(FEATURES))
        lower = np.full(shape, -np.inf)
        upper = np.full(shape, np.inf)
        fraction = np.ones(shape)
        accepts_missing = np.ones(shape, bool)
        defaults = self.default_left or {}
        for leaf, path in enumerate(self._paths):
            for parent, child in zip(path, path[1:]):
                index = leaf, parent.feature_index
                fraction[index] *= child.cover / parent.cover
                goes_left = child.node_no == parent.left_no
                if goes_left != defaults.get(parent[:2], False):
                    accepts_missing[index] = False
                if goes_left:
                    upper[index] = min(upper[index], parent.threshold)
                else:
                    lower[index] = max(lower[index], parent.threshold)
        leaf_nodes = Node(*map(np.array, zip(*(path[-1] for path in self._paths))))
        conditions = lower, upper, accepts_missing, fraction
        return LeafBoxes(
            leaf_nodes.tree_no, leaf_nodes.node_no, leaf_nodes.leaf_value, *conditions
        )

    @cached_property
    def base_value(self) -> float:
        """The expected margin when no feature is known (the SHAP base value)."""
        return float(self.leaves.value @ self.leaves.fraction.prod(axis=1))

    @cached_property
    def router(self) -> LeafRouter:
        return LeafRouter.of(self.leaves)

    @cached_property
    def attribution_table(self) -> AttributionTable:
        return AttributionTable.of(self.leaves, shapley_values)

    @cached_property
    def interaction_table(self) -> AttributionTable:
        """Like `attribution_table`, but for all feature pairs, in `combinations` order."""
        return AttributionTable.of(self.leaves, interaction_values)

    @cached_property
    def tested_pairs(self) -> set[tuple[int, int]]:
        """The feature pairs that co-occur on a root-to-leaf path, lower index first."""
        feature_sets = {
            frozenset(node.feature_index for node in path[:-1]) for path in self._paths
        }
        return {
            pair
            for features in feature_sets
            for pair in combinations(sorted(features), 2)
        }


def _paths_to_leaves(tree: dict[int, Node]) -> Iterator[tuple[Node, ...]]:
    """Yield each root-to-leaf path from left to right, validating the tree during traversal."""
    tree_no = next(iter(tree.values())).tree_no
    unvisited = dict(tree)

    def visit(node_no: int) -> Node:
        if node_no not in unvisited:
            raise InvalidModelError(
                f"Tree {tree_no} lacks node {node_no} or reaches it twice"
            )
        return unvisited.pop(node_no)

    stack = [(visit(0),)]
    while stack:
        path = stack.pop()
        node = path[-1]
        if node.is_leaf:
            yield path
            continue
        if not 0 <= node.feature_index < len(FEATURES):
            raise InvalidModelError(
                f"Tree {tree_no} tests unknown feature {node.feature_index}"
            )
        left = visit(node.left_no)
        right = visit(node.right_no)
        covers_match = math.isclose(left.cover + right.cover, node.cover, rel_tol=1e-4)
        if min(left.cover, right.cover) <= 0 or not covers_match:
            raise InvalidModelError(
                f"Tree {tree_no} has wrong covers below node {node.node_no}"
            )
        stack += [(*path, right), (*path, left)]
