"""Find 64-bit fingerprints within a small Hamming distance by self-joining their binary trie.

Nodes at the same depth are traversed in pairs, tracking the Hamming distance between their
prefixes. A pair that exceeds the distance budget is pruned along with its descendants. Spark
traverses the upper levels with joins until both subtrees of a pair fit in one task, so skewed
branches are simply split further. The task then traverses the remaining levels.

For any two close fingerprints, one 32-bit half contains at most half of the differing bits. The
search therefore uses two tries, one with the halves swapped, and each allows only half the budget
on its first 32 levels. This misses no edges and reduces the candidates for a node at depth d from
about d^3 / 6 to d + 1.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.frames import materialize
from spindlewatch.session import create_small_df

_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int, task_size: int
) -> DataFrame:
    """Return edges (`high`, `low`) with the same connected components as all near-duplicate pairs.

    `df` holds distinct `fingerprint` values, each with an `id`. Each task reduces its pairs to a
    spanning forest, so the edge count for a dense cluster is proportional to its size.
    """
    swapped = F.shiftleft("fingerprint", 32).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 32)
    )
    leaves = df.select(
        "id", F.posexplode(F.array("fingerprint", swapped)).alias("trie", "key")
    )
    roots = [{"trie": trie, "a": 0, "b": 0, "errors": 0} for trie in (0, 1)]
    pairs = create_small_df(
        df.sparkSession, roots, "trie int, a long, b long, errors int"
    )
    fits_task = F.greatest("a_size", "b_size") <= task_size
    edge_dfs = []
    for depth in range(_LEVELS_PER_JOIN, 65, _LEVELS_PER_JOIN):
        leaves = leaves.withColumn("node", F.shiftrightunsigned("key", 64 - depth))
        pairs = materialize(
            _descend(pairs, leaves, _distance_budget(depth, max_distance))
        ).rows
        num_small, num_large = pairs.agg(
            F.count_if(fits_task), F.count_if(~fits_task)
        ).first()
        if num_small or not num_large:
            find_edges = partial(_link_subtrees, depth, max_distance)
            subtrees = _with_subtrees(pairs.filter(fits_task), leaves)
            edge_dfs.append(subtrees.mapInArrow(find_edges, "high long, low long"))
        if not num_large:
            break
        pairs = pairs.filter(~fits_task)
        if num_small:
            leaves = materialize(_filter_descendant_leaves(pairs, leaves)).rows
    return reduce(DataFrame.union, edge_dfs)


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


def _descend(pairs: DataFrame, leaves: DataFrame, budget: int) -> DataFrame:
    """Expand node pairs by `_LEVELS_PER_JOIN` levels, keeping those within the distance budget."""
    parent = F.shiftrightunsigned("node", _LEVELS_PER_JOIN)
    nodes = (
        leaves.groupBy("trie", "node").count().select("trie", parent, "node", "count")
    )
    diff_bits = (
        F.col("a").bitwiseXOR(F.col("b")).bitwiseAND((1 << _LEVELS_PER_JOIN) - 1)
    )
    return (
        pairs.select(
            "trie", F.col("a").alias("a_parent"), F.col("b").alias("b_parent"), "errors"
        )
        .join(nodes.toDF("trie", "a_parent", "a", "a_size"), ["trie", "a_parent"])
        .join(nodes.toDF("trie", "b_parent", "b", "b_size"), ["trie", "b_parent"])
        .withColumn("errors", F.col("errors") + F.bit_count(diff_bits))
        .filter((F.col("errors") <= budget) & F.expr("a_parent != b_parent OR a <= b"))
        .drop("a_parent", "b_parent")
    )


def _filter_descendant_leaves(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    nodes = pairs.select("trie", F.explode(F.array("a", "b")).alias("node")).distinct()
    return leaves.join(nodes, ["trie", "node"], "left_semi")


def _with_subtrees(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join each node pair with the leaves of both subtrees, which must fit in a task."""
    subtrees = (
        _filter_descendant_leaves(pairs, leaves)
        .groupBy("trie", "node")
        .agg(F.collect_list(F.struct("key", "id")))
    )
    return (
        pairs.join(subtrees.toDF("trie", "a", "a_leaves").hint("merge"), ["trie", "a"])
        .join(subtrees.toDF("trie", "b", "b_leaves").hint("merge"), ["trie", "b"])
        .select("errors", "a_leaves", "b_leaves")
    )


def _link_subtrees(
    depth: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prefix_distance, *subtrees in zip(*batch.columns):
            (a, a_ids), (b, b_ids) = map(_sort_leaves_by_key, subtrees)
            ids, inverse = np.unique(
                np.concatenate([a_ids, b_ids]), return_inverse=True
            )
            roots = np.arange(len(ids))
            for a_idx, b_idx in _find_close_pairs(
                a, b, depth, prefix_distance.as_py(), max_distance
            ):
                _union_sets(roots, inverse[a_idx], inverse[len(a) + b_idx])
            non_root = roots != np.arange(len(ids))
            yield pa.record_batch({"high": ids[non_root], "low": ids[roots[non_root]]})


def _sort_leaves_by_key(leaves: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    keys, ids = (field.to_numpy() for field in leaves.values.flatten())
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], ids[order]


def _find_close_pairs(
    a: np.ndarray, b: np.ndarray, depth: int, prefix_distance: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of key pairs within `max_distance` from two sorted subtrees.

    Each node is an index range, and a node pair is a column (a start, a end, b start, b end,
    distance). Batches of pairs are traversed depth-first to bound memory usage.
    """
    same_subtree = a[0] == b[0]
    stack = [
        (depth, np.array([[0], [len(a)], [0], [len(b)], [prefix_distance]], np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        # Two single-key nodes cannot branch further, so compute their full distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a_idx = pairs[0, is_leaf_pair]
        b_idx = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(a[a_idx] ^ b[b_idx]) <= max_distance
        yield a_idx[is_match], b_idx[is_match]
        if is_leaf_pair.all():
            continue
        pairs = pairs[:, ~is_leaf_pair]
        a_spans, b_spans = _child_ranges(a, *pairs[:2], depth), _child_ranges(
            b, *pairs[2:4], depth
        )
        children = np.hstack(
            [
                [*a_spans[i], *b_spans[j], pairs[4] + (i != j)]
                for i in (0, 1)
                for j in (0, 1)
            ]
        )
        is_candidate = (children[0] < children[1]) & (children[2] < children[3])
        is_candidate &= children[4] <= _distance_budget(depth + 1, max_distance)
        if same_subtree:
            is_candidate &= children[0] <= children[2]
        children = children[:, is_candidate]
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _child_ranges(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int):
    """Return the index ranges of each node's 0-child and 1-child."""
    shift = np.uint64(63 - depth)
    mids = np.searchsorted(
        keys, (keys[starts] >> shift | np.uint64(1)) << shift
    ).astype(np.int32)
    return (starts, mids), (mids, ends)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (a, b) pair in place, using a set's smallest member as its root."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
