"""Lookup tables for scoring and explaining batches stored as (n_features, n_rows) matrices."""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from operator import iand
from typing import NamedTuple

import numpy as np

_WORD_BITS = 32
_CHUNK_ROWS = 1250
# Scoring uses about 20 bytes per row per word, so the chunk size shrinks as the model grows.
_CHUNK_WORDS = 60_000
_CELLS_PER_GRID = 256
# Four-point quadrature is exact for polynomials up to degree seven, which covers eight features.
_QUADRATURE = np.polynomial.legendre.leggauss(4)


def as_matrix(columns) -> np.ndarray:
    """Convert Arrow columns to a matrix of doubles, mapping null to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def split_into_chunks(
    matrix: np.ndarray, chunk_size: int = _CHUNK_ROWS
) -> list[np.ndarray]:
    """Split a batch into chunks whose intermediate arrays fit in the CPU cache."""
    return np.split(matrix, range(chunk_size, matrix.shape[1], chunk_size), axis=1)


class LeafBoxes(NamedTuple):
    """Feature bounds of all leaves in tree order. A row matches if `lower < features <= upper`.

    `if_missing` indicates whether a missing value satisfies the leaf's splits on a feature.
    `fraction` is the share of the training weight that satisfies the leaf's splits on a feature.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    value: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    if_missing: np.ndarray
    fraction: np.ndarray

    def edges(self) -> list[np.ndarray]:
        """Return the upper bin edges that these leaves define for each feature."""
        bounds = np.vstack(
            [self.lower, self.upper, np.full(self.lower.shape[1], np.inf)]
        )
        return [np.unique(column[column > -np.inf]) for column in bounds.T]

    def admits(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return whether each value is within each leaf's bounds for the feature."""
        values = values[:, None]
        return (self.lower[:, feature] < values) & (values <= self.upper[:, feature])


class LeafRouter(NamedTuple):
    """Finds a row's leaf in all trees at once, based on QuickScorer (Lucchese et al., 2015).

    Each leaf is assigned a bit, and each feature bin has a bitmask of its reachable leaves.
    ANDing a row's masks leaves one bit set per tree. A *slot* is a bit's position, with one
    zero-valued padding slot per word to handle the empty words of multi-word trees.
    """

    edges: list[np.ndarray]
    masks: list[np.ndarray]
    slot_values: np.ndarray
    leaf_slots: np.ndarray
    last_words: np.ndarray

    @classmethod
    def of(cls, leaves: LeafBoxes) -> "LeafRouter":
        _, starts, sizes = np.unique(
            leaves.tree_no, return_index=True, return_counts=True
        )
        words_per_tree = -(-sizes // _WORD_BITS)
        bit_offsets = (words_per_tree.cumsum() - words_per_tree) * _WORD_BITS
        leaf_bits = np.arange(sizes.sum()) + np.repeat(bit_offsets - starts, sizes)
        edges, masks = leaves.edges(), []
        for feature, values in enumerate(edges):
            # NaN sorts after every edge, so the mask for a missing value comes last.
            reachable = np.zeros(
                (len(values) + 1, words_per_tree.sum() * _WORD_BITS), dtype=bool
            )
            reachable[:-1, leaf_bits] = leaves.admits(feature, values)
            reachable[-1, leaf_bits] = leaves.if_missing[:, feature]
            masks.append(np.packbits(reachable, axis=1, bitorder="little").view("<u4"))
        leaf_slots = leaf_bits + leaf_bits // _WORD_BITS
        slot_values = np.zeros(words_per_tree.sum() * (_WORD_BITS + 1))
        slot_values[leaf_slots] = leaves.value
        return cls(edges, masks, slot_values, leaf_slots, words_per_tree.cumsum() - 1)

    def slots(self, features: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        feature_masks = (
            masks.take(edges.searchsorted(values), axis=0)
            for edges, masks, values in zip(self.edges, self.masks, features)
        )
        leaf_mask = reduce(iand, feature_masks)
        leaf_mask -= 1
        slot_offsets = np.arange(leaf_mask.shape[1]) * (_WORD_BITS + 1)
        return np.add(np.bitwise_count(leaf_mask), slot_offsets, out=out)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds, reusing two buffers across chunks to avoid allocations."""
        num_words = self.masks[0].shape[1]
        n_rows = max(1, _CHUNK_WORDS // num_words)
        slots = np.empty((n_rows, num_words), dtype=np.intp)
        values = np.empty((n_rows, num_words))
        margins = []
        for chunk in split_into_chunks(features, n_rows):
            chunk_slots = self.slots(chunk, slots[: chunk.shape[1]])
            margins.append(
                self._values(chunk_slots, values[: len(chunk_slots)]).sum(axis=1)
            )
        return np.concatenate(margins)

    def staged_margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's cumulative margin after each tree."""
        return self._values(self.slots(features)).cumsum(axis=1)[:, self.last_words]

    def leaf_counts(self, features: np.ndarray) -> np.ndarray:
        """Count the rows that reach each leaf."""
        counts = np.bincount(
            self.slots(features).ravel(), minlength=len(self.slot_values)
        )
        return counts[self.leaf_slots]

    def _values(self, slots: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        # Slots are always in range; mode="wrap" only skips NumPy's slow bounds check.
        return self.slot_values.take(slots, mode="wrap", out=out)


class AttributionTable(NamedTuple):
    """Lookup table of exact path-dependent TreeSHAP values (Lundberg et al., 2018).

    The thresholds of a few adjacent leaves partition the feature space into a small grid, and
    those leaves' contributions are constant within each cell. Every cell is precomputed, so
    explaining a row costs one lookup per grid.
    """

    edges: list[np.ndarray]
    cell_steps: list[np.ndarray]
    first_cells: np.ndarray
    cell_values: np.ndarray

    @classmethod
    def of(cls, leaves: LeafBoxes, attribution_fn: Callable) -> "AttributionTable":
        edges, steps, values = leaves.edges(), [], []
        for group in _group_adjacent_leaves(leaves):
            grid = group.edges()
            shape = [len(axis) for axis in grid]
            cells = np.indices(shape).reshape(len(shape), -1)
            passed = [group.admits(f, axis)[cells[f]] for f, axis in enumerate(grid)]
            values.append(attribution_fn(group, np.array(passed)))
            strides = [math.prod(shape[f + 1 :]) for f in range(len(shape))]
            steps.append(
                [a.searchsorted(e) * s for a, e, s in zip(grid, edges, strides)]
            )
        sizes = np.array([len(cells) for cells in values])
        cell_steps = [
            np.stack(columns, axis=1).astype(np.uint16) for columns in zip(*steps)
        ]
        return cls(
            edges, cell_steps, sizes.cumsum() - sizes, np.vstack(values).copy(order="C")
        )

    def attributions(self, features: np.ndarray) -> np.ndarray:
        cells = sum(
            steps.take(edges.searchsorted(values), axis=0)
            for edges, steps, values in zip(self.edges, self.cell_steps, features)
        )
        total = np.zeros((features.shape[1], self.cell_values.shape[1]))
        for grid_cells in np.add(cells.T, self.first_cells[:, None], order="C"):
            total += self.cell_values.take(grid_cells, axis=0)
        return total


def _group_adjacent_leaves(leaves: LeafBoxes) -> Iterator[LeafBoxes]:
    """Group consecutive leaves, starting a new group when the grid would exceed the cell limit."""
    start, group_edges = 0, [set() for _ in leaves.lower.T]
    for leaf, (lower, upper) in enumerate(
        zip(leaves.lower.tolist(), leaves.upper.tolist())
    ):
        leaf_edges = [
            {-math.inf, low, high, math.inf} for low, high in zip(lower, upper)
        ]
        group_edges = [existing | new for existing, new in zip(group_edges, leaf_edges)]
        if (
            leaf > start
            and math.prod(len(edges) - 1 for edges in group_edges) > _CELLS_PER_GRID
        ):
            yield LeafBoxes(*(column[start:leaf] for column in leaves))
            start, group_edges = leaf, leaf_edges
    yield LeafBoxes(*(column[start:] for column in leaves))


def shapley_values(leaves: LeafBoxes, passed: np.ndarray) -> np.ndarray:
    """Compute (cell, feature) attributions from (feature, cell, leaf) split outcomes.

    A leaf's expected value is a product with one factor per feature: the split outcome if the
    feature is in the coalition, else its cover fraction. The Shapley value of a product is an
    integral over the probability that each other feature is in the coalition (Owen, 1972). The
    integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    cover_fraction = leaves.fraction.T[:, None, :]
    delta = passed - cover_fraction
    integral = np.zeros(delta.shape)
    for point, weight in zip(*_QUADRATURE):
        factors = cover_fraction + delta * (point + 1) / 2
        integral += factors.prod(axis=0) * (weight / 2) / factors
    return ((delta * integral) @ leaves.value).T


def interaction_values(leaves: LeafBoxes, passed: np.ndarray) -> np.ndarray:
    """Compute Shapley interaction values per cell and feature pair.

    Uses the same integral as `shapley_values`, taken over the other six features.
    """
    cover_fraction = leaves.fraction.T[:, None, :]
    delta = passed - cover_fraction
    first, second = np.transpose(list(combinations(range(len(delta)), 2)))
    interactions = 0
    for point, weight in zip(*_QUADRATURE):
        factors = cover_fraction + delta * (point + 1) / 2
        ratios = (delta / factors).transpose(1, 0, 2)
        leaf_terms = factors.prod(axis=0) * leaves.value * (weight / 4)
        interactions = interactions + (ratios * leaf_terms[:, None]) @ ratios.transpose(
            0, 2, 1
        )
    return interactions[:, first, second]
