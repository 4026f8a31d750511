"""A tree-structured conditional random field that labels nodes boilerplate (0) or content (1).

The unary log-potential of a node in state 1 is the sum of its feature weights. The pairwise
log-potential of a parent and child comes from a 2 x 2 table indexed by their states, with one table
per kind of child. Roots have a virtual parent that is always boilerplate. Sum-product inference is
exact on trees.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spindlewatch.llm.fitting import minimize, sigmoid

_CLAMP_LOG_POTENTIAL = 200.0


@dataclass(frozen=True)
class Potentials:
    """Per-feature `weights` and pairwise `tables` indexed by (kind, parent state, child state)."""

    weights: np.ndarray
    tables: np.ndarray


@dataclass
class Forest:
    """Trees stored as flat arrays. Node `holders[i]` has `features[i]`; roots have parent -1."""

    parents: np.ndarray
    kinds: np.ndarray
    holders: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, so message passing can be vectorized per level."""
        depths = np.append(np.ones_like(self.parents), 0)
        ancestors = np.append(self.parents, -1)
        while (ancestors >= 0).any():
            depths = depths + depths[ancestors]
            ancestors = ancestors[ancestors]
        order = np.argsort(depths[:-1], kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)


def sum_product(
    forest: Forest, potentials: Potentials, labels: np.ndarray | None = None
) -> tuple[float, np.ndarray]:
    """Return the log partition function and each node's joint distribution with its parent.

    A label of 0 or 1 clamps the node to that state, and -1 leaves it unobserved.
    """
    n = len(forest.parents)
    tables = potentials.tables[forest.kinds]
    # The last entry represents the roots' virtual parent.
    log_odds = np.bincount(
        forest.holders, potentials.weights[forest.features], n + 1
    ).astype(float)
    log_partition = 0.0
    if labels is not None:
        log_odds[:-1] += np.select(
            [labels == 1, labels == 0], [_CLAMP_LOG_POTENTIAL, -_CLAMP_LOG_POTENTIAL]
        )
        log_partition -= _CLAMP_LOG_POTENTIAL * np.count_nonzero(labels == 1)

    # Upward pass: add child messages to each node's log-odds, which then cover its whole subtree.
    for level in reversed(forest.levels):
        messages = np.logaddexp(
            tables[level, :, 0], tables[level, :, 1] + log_odds[level, None]
        )
        np.add.at(log_odds, forest.parents[level], messages[:, 1] - messages[:, 0])
        log_partition += messages[:, 0].sum()

    # Downward pass: conditioned on its parent's state, a node depends only on its own subtree.
    conditional = sigmoid(tables[:, :, 1] - tables[:, :, 0] + log_odds[:-1, None])
    p_content = np.zeros(n + 1)
    for level in forest.levels:
        p_parent = p_content[forest.parents[level]]
        p_content[level] = (1 - p_parent) * conditional[
            level, 0
        ] + p_parent * conditional[level, 1]
    p_parent = np.stack(
        [1 - p_content[forest.parents], p_content[forest.parents]], axis=1
    )
    return log_partition, np.stack(
        [p_parent * (1 - conditional), p_parent * conditional], axis=2
    )


def content_marginals(forest: Forest, potentials: Potentials) -> np.ndarray:
    """Return each node's marginal probability of being content."""
    return sum_product(forest, potentials)[1][:, :, 1].sum(axis=1)


def fit_potentials(
    forest: Forest, labels: np.ndarray, prior: Potentials, prior_strength: float
) -> Potentials:
    """Fit the potentials by MAP estimation, with a Gaussian prior centered on `prior`.

    Unlabelled nodes are marginalized out. The gradient is the difference between the expected
    feature counts of the free model and those with the labels clamped.
    """
    prior_mean = np.concatenate([prior.weights, prior.tables.ravel()])
    dim = len(prior.weights)
    table_indices = (4 * forest.kinds[:, None] + np.arange(4)).ravel()

    def to_potentials(params: np.ndarray) -> Potentials:
        return Potentials(params[:dim], params[dim:].reshape(prior.tables.shape))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        free_log_z, free_marginals = sum_product(forest, to_potentials(params))
        clamped_log_z, clamped_marginals = sum_product(
            forest, to_potentials(params), labels
        )
        diff = free_marginals - clamped_marginals
        deviation = params - prior_mean
        weight_grad = np.bincount(
            forest.features, diff[:, :, 1].sum(axis=1)[forest.holders], dim
        )
        table_grad = np.bincount(table_indices, diff.ravel(), prior.tables.size)
        loss = free_log_z - clamped_log_z + prior_strength * (deviation @ deviation) / 2
        return (
            loss,
            np.concatenate([weight_grad, table_grad]) + prior_strength * deviation,
        )

    return to_potentials(minimize(objective, prior_mean, steps=60))
