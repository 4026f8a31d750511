"""Distributed training of class-weighted, gradient-boosted trees.

Trees take regularised Newton steps on the log loss (Chen and Guestrin, 2016). In each pass the
executors aggregate gradients and Hessians into histograms, whose size depends only on the
settings, and splits are chosen from the merged histograms. Examples never leave the executors.

Trees are grown sequentially, one level per pass. Multiple fits, such as cross-validation folds,
share each pass. Missing values are not imputed: each split learns a default direction for them.

Below the root, histograms are built only for the smaller child of each split. The sibling's
histograms are derived by subtracting these from the parent's.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.features import FAILURE_WEIGHT
from spindlewatch.model.blocks import BinnedTree, Block, ExampleBlocks, Aggregation
from spindlewatch.model.ensemble import MAX_NODES, Node, TreeEnsemble
from spindlewatch.operators.features import unpivot_features
from spindlewatch.operators.ordered import cumulative_counts, count_quantiles_up_to
from spindlewatch.schemas import FEATURES
from spindlewatch.session import short_lived_work, create_small_df

_MIN_GAIN = 1e-6
# Derivatives are rounded to multiples of 2^-24. Their sums are then exact up to half a billion,
# so ties between splits are broken by feature order and do not depend on row order.
_QUANTIZATION_SCALE = 2.0**24
_PART_USAGE_SCHEMA = "part int, fit int, bins int"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training a classifier."""

    trees: int = 150
    max_depth: int = 5
    learning_rate: float = 0.05
    failure_weight: float = FAILURE_WEIGHT
    l2_penalty: float = 1.0
    min_child_curvature: float = 1.0
    max_bins: int = 256

    def __post_init__(self):
        if min(vars(self).values()) <= 0:
            raise ValueError(f"All settings must be positive: {self}")
        if self.trees * (2 ** (self.max_depth + 1) - 1) > MAX_NODES:
            raise ValueError(
                f"These settings could give more than {MAX_NODES} nodes: {self}"
            )

    def newton_step(self, neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return self.learning_rate * neg_gradient / (hessian + self.l2_penalty)


def train_classifier(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> TreeEnsemble:
    """Train a classifier on a DataFrame with the feature and label columns."""
    models = train_classifiers(
        examples.withColumn("part", F.lit(0)), {0: settings}, {0: [0]}
    )
    if not models:
        raise ValueError("There are no examples to train on")
    return models[0]


@short_lived_work()
def train_classifiers(
    examples: DataFrame,
    settings: Mapping[int, BoostingSettings],
    parts: Mapping[int, Collection[int]],
) -> dict[int, TreeEnsemble]:
    """Train multiple classifiers in shared passes, each on the examples with its `part` values.

    Each example is stored once, even if multiple fits use it. Fits are independent, including their
    bin edges. Fits with no examples are omitted from the result. The selected parts are read twice.
    """
    used_parts = sorted({part for fit in settings for part in parts[fit]})
    examples = examples.where(F.col("part").isin(used_parts))
    forests = _init_forests(examples, settings, parts)
    if not forests:
        return {}
    cuts = {fit: forest.cuts for fit, forest in forests.items()}
    sizes = {fit: forest.examples for fit, forest in forests.items()}
    covers = {}
    with ExampleBlocks(examples, cuts, parts, sizes) as blocks:
        # Single-block fits need no histogram merging, so one task can grow all of their trees.
        if single_block_aggs := {
            fit: Aggregation(forests[fit].grow_on) for fit in blocks.lone_fits
        }:
            for fit, trees in blocks.total(single_block_aggs).items():
                forests[fit].take_over(trees)
        while active := {
            fit: forest for fit, forest in forests.items() if fit not in covers
        }:
            totals = blocks.total(
                {
                    fit: forest.histograms() if forest.growing else forest.leaf_covers()
                    for fit, forest in active.items()
                }
            )
            for fit, forest in active.items():
                if not forest.growing:
                    covers[fit] = totals[fit]
                    blocks.release(fit)
                elif tree := forest.grow(totals[fit]):
                    blocks.add_tree(fit, tree)
    return {fit: forest.to_model(covers[fit]) for fit, forest in forests.items()}


@short_lived_work()
def refit_leaves(
    examples: DataFrame,
    model: TreeEnsemble,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Refit the model's leaf values in one pass per tree, preserving its splits and covers."""
    if not (size := examples.count()):
        return TreeEnsemble(
            (n._replace(leaf_value=0.0) for n in model.nodes), model.default_left
        )
    cuts = [
        np.unique(
            [node.threshold for node in model.nodes if node.feature_index == index]
        )
        for index in range(len(FEATURES))
    ]
    refitted = []
    examples = examples.withColumn("part", F.lit(0))
    with ExampleBlocks(examples, {0: cuts}, {0: [0]}, {0: size}) as blocks:
        for nodes in model.trees.values():
            tree = _to_binned_tree(nodes, cuts)
            sum_by_node = partial(_derivative_sums, tree, settings.failure_weight)
            sums = blocks.total({0: Aggregation(sum_by_node, 2 * len(nodes))})
            values = settings.newton_step(*sums[0].reshape(2, -1))
            blocks.add_tree(0, tree._replace(value=values))
            refitted += [
                n._replace(leaf_value=v)
                for n, v in zip(nodes.values(), values.tolist())
            ]
    return TreeEnsemble(refitted, model.default_left)


def _init_forests(
    examples: DataFrame,
    settings: Mapping[int, BoostingSettings],
    parts: Mapping[int, Collection[int]],
) -> dict[int, "_Forest"]:
    """Create a forest per fit, binning by exact quantiles, or by value if cardinality is low."""
    part_usage = [
        {"part": part, "fit": fit, "bins": fit_settings.max_bins}
        for fit, fit_settings in settings.items()
        for part in parts[fit]
    ]
    per_part = (
        unpivot_features(examples, ["part"])
        .groupBy("part", "feature_index", "value")
        .count()
    )
    per_fit = per_part.withColumns(
        {"missing": F.isnull("value"), "value": F.zeroifnull("value")}
    )
    per_fit = per_fit.join(
        create_small_df(examples.sparkSession, part_usage, _PART_USAGE_SCHEMA), "part"
    )
    group_cols = ["fit", "bins", "feature_index", "missing"]
    counts = cumulative_counts(per_fit, group_cols, "value", F.col("count"))
    bins = F.col("bins")
    is_cut = (F.col("distinct_values") <= bins) | (
        count_quantiles_up_to(F.col("rows_up_to"), bins)
        > count_quantiles_up_to(F.col("rows_below"), bins)
    )
    forests = {}
    edges = counts.where(is_cut).select(*group_cols, "value", "all_rows").toPandas()
    for fit, fit_edges in edges.groupby("fit"):
        cuts, missing_bins = [], []
        for _, rows in fit_edges.groupby("feature_index"):
            # The maximum is always an edge, but is only needed as a cut to separate missing values.
            upper_bounds = np.sort(rows["value"][~rows["missing"]])
            has_missing = rows["missing"].any()
            cuts.append(upper_bounds if has_missing else upper_bounds[:-1])
            missing_bins.append(len(upper_bounds) if has_missing else 0)
        size = (
            fit_edges[fit_edges["feature_index"] == 0]
            .drop_duplicates("missing")["all_rows"]
            .sum()
        )
        forests[int(fit)] = _Forest(
            settings[fit], int(size), cuts, np.array(missing_bins)
        )
    return forests


class _Forest:
    """Training state for one fit. `missing_bins` is 0 for features with no missing values."""

    def __init__(
        self,
        settings: BoostingSettings,
        examples: int,
        cuts: Sequence[np.ndarray],
        missing_bins: np.ndarray,
    ):
        self.settings = settings
        self.examples = examples
        self.cuts = cuts
        self.missing_bins = missing_bins
        self.bin_count = max(map(len, cuts)) + 1
        self.finished: list[BinnedTree] = []
        self.growing: BinnedTree | None = _single_leaf_tree()
        # Histograms of the latest splits, and the child of each to aggregate in the next pass.
        self._parents = np.empty(0)
        self._summed = [0]

    def histograms(self) -> Aggregation:
        """Return the aggregation that computes histograms for `grow`."""
        tree, leaves = self.growing, self._summed
        return Aggregation(
            partial(
                _histograms, tree, leaves, self.settings.failure_weight, self.bin_count
            ),
            size=3 * len(leaves) * len(FEATURES) * self.bin_count,
            wanted=partial(tree.reaches, leaves) if tree.depth else None,
        )

    def leaf_covers(self) -> Aggregation:
        """Return the aggregation that computes leaf covers for `to_model`."""
        compute_covers = partial(
            _leaf_covers, self.finished, self.settings.failure_weight
        )
        return Aggregation(
            compute_covers, sum(len(tree.value) for tree in self.finished)
        )

    def grow(self, histograms: np.ndarray) -> BinnedTree | None:
        """Add a level to the current tree. Return the tree if it is complete, otherwise None."""
        leaves = np.array(self._summed)
        by_leaf = histograms.reshape(3, len(leaves), len(FEATURES), self.bin_count)
        if self.growing.depth:
            # Siblings have consecutive indices, and the left child's index is odd.
            leaves = np.append(leaves, np.where(leaves % 2, leaves + 1, leaves - 1))
            by_leaf = np.concatenate([by_leaf, self._parents - by_leaf], axis=1)
        order = leaves.argsort()
        tree = self.growing = self._split_leaves(
            self.growing, leaves[order], by_leaf[:, order]
        )
        if self._summed and tree.depth < self.settings.max_depth:
            return None
        self.finished.append(tree)
        self.growing = (
            _single_leaf_tree() if len(self.finished) < self.settings.trees else None
        )
        self._summed = [0]
        return tree

    def grow_on(self, block: Block) -> np.ndarray:
        """Grow all trees on a block containing all of the fit's cells. Return one row per node."""
        while self.growing:
            aggregation = self.histograms()
            if tree := self.grow(aggregation.sums(aggregation.cells_of(block))):
                block = block.after([tree])
        node_rows = (
            np.column_stack([np.arange(len(t.value)), *t[:-1]]) for t in self.finished
        )
        return np.vstack(list(node_rows))

    def take_over(self, nodes: np.ndarray) -> None:
        """Load the trees returned by `grow_on` on an executor and mark training as complete."""
        nodes = nodes.reshape(-1, 8)
        for tree in np.split(nodes, np.flatnonzero(nodes[:, 0] == 0)[1:]):
            _, feature, cut, left, right, _, default_left, left_bin = tree.astype(
                np.intp
            ).T
            fields = (
                feature,
                cut,
                np.column_stack([left, right]),
                tree[:, 5],
                default_left,
                left_bin,
            )
            self.finished.append(BinnedTree(*fields, self.settings.max_depth))
        self.growing = None

    def _split_leaves(
        self, tree: BinnedTree, leaves: np.ndarray, sums: np.ndarray
    ) -> BinnedTree:
        """Apply the best valid split to each of `leaves` if its gain exceeds `_MIN_GAIN`."""
        histograms, counts = sums[:2], sums[2]
        # Missing values are in the last bin, so they go right. Also evaluate sending them left.
        nullable_features = np.flatnonzero(self.missing_bins)
        candidate_features = np.concatenate(
            [np.arange(len(FEATURES)), nullable_features]
        )
        missing = np.zeros(histograms.shape[:-1])
        missing[:, :, nullable_features] = histograms[
            :, :, nullable_features, self.missing_bins[nullable_features]
        ]
        left = histograms.cumsum(axis=-1)[:, :, candidate_features]
        total = left[..., -1:].copy()
        left[:, :, len(FEATURES) :] += missing[:, :, nullable_features, None]
        right = total - left
        is_valid = np.minimum(left[1], right[1]) >= self.settings.min_child_curvature
        scores = [
            g**2 / (np.abs(h) + self.settings.l2_penalty)
            for g, h in (left, right, total)
        ]
        gains = np.where(is_valid, scores[0] + scores[1] - scores[2], 0.0).reshape(
            len(is_valid), -1
        )
        to_split = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        best_candidates, cuts = np.divmod(
            gains[to_split].argmax(axis=1), self.bin_count
        )
        features = candidate_features[best_candidates]

        parents = leaves[to_split]
        new_nodes = len(tree.value) + np.arange(2 * len(to_split))
        child_sums = np.stack(
            [side[:, to_split, best_candidates, cuts] for side in (left, right)],
            axis=-1,
        )
        new_tree = BinnedTree(
            feature=np.append(tree.feature, np.zeros_like(new_nodes)),
            cut=np.append(tree.cut, np.zeros_like(new_nodes)),
            children=np.vstack(
                [tree.children, np.column_stack([new_nodes, new_nodes])]
            ),
            value=np.append(tree.value, self.settings.newton_step(*child_sums)),
            default_left=np.append(tree.default_left, np.zeros_like(new_nodes)),
            left_bin=np.append(tree.left_bin, np.zeros_like(new_nodes)),
            depth=tree.depth + 1,
        )
        new_tree.value[leaves] = self.settings.newton_step(*total[:, :, 0, 0])
        new_tree.feature[parents], new_tree.cut[parents] = features, cuts
        new_tree.children[parents] = new_nodes.reshape(-1, 2)
        # If a split saw no missing values, default to the child with the larger Hessian sum.
        learned_left = best_candidates >= len(FEATURES)
        left_is_heavier = child_sums[1, :, 0] >= child_sums[1, :, 1]
        new_tree.default_left[parents] = np.where(
            missing[1, to_split, features], learned_left, left_is_heavier
        )
        new_tree.left_bin[parents] = (
            new_tree.default_left[parents] * self.missing_bins[features]
        )

        bins = np.arange(self.bin_count)
        counts = counts[to_split, features]
        goes_left = (bins <= cuts[:, None]) | (bins == new_tree.left_bin[parents, None])
        right_is_smaller = 2 * counts.sum(axis=1, where=goes_left) > counts.sum(axis=1)
        self._parents, self._summed = (
            sums[:, to_split],
            (new_nodes[::2] + right_is_smaller).tolist(),
        )
        return new_tree

    def to_model(self, leaf_covers: np.ndarray) -> TreeEnsemble:
        ends = np.cumsum([len(tree.value) for tree in self.finished])
        nodes, default_left = [], {}
        for tree_no, (tree, covers) in enumerate(
            zip(self.finished, np.split(leaf_covers, ends))
        ):
            covers = covers.tolist()
            for node_no, (left, right) in reversed(
                list(enumerate(tree.children.tolist()))
            ):
                if left == node_no:
                    fields = -1, 0.0, -1, -1, float(tree.value[node_no])
                else:
                    covers[node_no] = covers[left] + covers[right]
                    feature = int(tree.feature[node_no])
                    fields = (
                        feature,
                        float(self.cuts[feature][tree.cut[node_no]]),
                        left,
                        right,
                        0.0,
                    )
                    default_left[tree_no, node_no] = bool(tree.default_left[node_no])
                nodes.append(Node(tree_no, node_no, *fields, covers[node_no]))
        return TreeEnsemble(nodes, default_left)


def _single_leaf_tree() -> BinnedTree:
    zero = np.array([0])
    return BinnedTree(zero, zero, np.array([[0, 0]]), np.zeros(1), zero, zero, depth=0)


def _to_binned_tree(
    nodes: Mapping[int, Node], cuts: Sequence[np.ndarray]
) -> BinnedTree:
    index_by_node = {node_no: index for index, node_no in enumerate(nodes)}
    feature, cut = np.zeros((2, len(nodes)), dtype=np.intp)
    children = np.column_stack([np.arange(len(nodes))] * 2)
    depth, level = 0, [nodes[0]]
    while splits := [node for node in level if not node.is_leaf]:
        for node in splits:
            node_index = index_by_node[node.node_no]
            feature[node_index] = node.feature_index
            cut[node_index] = cuts[node.feature_index].searchsorted(node.threshold)
            children[node_index] = (
                index_by_node[node.left_no],
                index_by_node[node.right_no],
            )
        level = [
            nodes[child] for node in splits for child in (node.left_no, node.right_no)
        ]
        depth += 1
    unused = np.zeros_like(cut)
    return BinnedTree(
        feature, cut, children, np.zeros(len(nodes)), unused, unused, depth
    )


def _histograms(
    tree: BinnedTree, leaves: Sequence[int], weight: float, bin_count: int, block: Block
) -> np.ndarray:
    gradient_pairs = np.column_stack(
        [
            np.rint(row * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            for row in block.derivatives(weight)
        ]
    )
    return block.histograms(tree, leaves, gradient_pairs, bin_count)


def _leaf_covers(
    trees: Sequence[BinnedTree], failure_weight: float, block: Block
) -> np.ndarray:
    weights = block.weights(failure_weight)
    return np.hstack([block.node_sums(tree, [weights]) for tree in trees])


def _derivative_sums(
    tree: BinnedTree, failure_weight: float, block: Block
) -> np.ndarray:
    return block.node_sums(tree, block.derivatives(failure_weight))
