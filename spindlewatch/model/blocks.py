"""Training examples cached on the executors as compact blocks for iterative jobs.

Examples with identical binned features are indistinguishable to a tree, so they are deduplicated
into one *cell* with label counts. The cost of a pass therefore grows sublinearly with the data.

Blocks are stored as an RDD of NumPy arrays. Tasks receive these as they were cached, whereas a
cached DataFrame would be converted to rows and then to Arrow on every pass.

Cells are sorted by bin, lowest-cardinality features first. This lets many splits route an entire
block to one child, and produces long runs of equal bins for those features.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.schemas import BIGINT, BINARY, DOUBLE, FEATURES, LABEL, schema
from spindlewatch.session import get_shared_dir

CELLS_PER_BLOCK = 50_000
# Each batch emits a packet per bucket, so small batches are coalesced first.
EXAMPLES_PER_BATCH = 100_000
# A task holds one bucket in memory while deduplicating cells, and later one block per fit.
CELLS_PER_BUCKET = 1_000_000
MAX_CELLS_PER_TASK = 10_000_000
MAX_PARTIAL_SUMS = 32
# Persisting the margins costs about as much as routing this many cells through one tree.
CELL_STEPS_PER_STORE = 20_000_000
# If an executor is lost, its blocks are recomputed from the last checkpoint.
STORES_PER_CHECKPOINT = 5
# Merging needs an extra stage, so partial sums up to this total size are collected directly.
MAX_UNMERGED_BYTES = 600_000
# Sampling stride for the cell counts used to estimate which side of a split is smaller.
_COUNT_STEP = 16
# Mean run length above which it is faster to pre-aggregate consecutive cells in the same bin.
_MIN_RUN_LENGTH = 6
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_PACKET_SCHEMA = schema(fit=BIGINT, bucket=BIGINT, cells=BINARY, counts=BINARY)

Batches = Iterable[pa.RecordBatch]
# (fit, block) pairs. Blocks are plain tuples so executors can unpickle them without this package.
FitBlocks = Iterable[tuple[int, tuple[np.ndarray, ...]]]
FitSums = Iterable[tuple[int, np.ndarray]]
Cuts = Mapping[int, Sequence[np.ndarray]]
Parts = Mapping[int, Collection[int]]


class BinnedTree(NamedTuple):
    """A decision tree over binned features. A leaf's child indices point to the leaf itself.

    Cells with a bin above `cut` go right, unless the bin is `left_bin`. `left_bin` is the
    missing-value bin for splits with `default_left`, and 0 otherwise.
    """

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    value: np.ndarray
    default_left: np.ndarray
    left_bin: np.ndarray
    depth: int

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each cell reaches."""
        return self.label(bins, range(len(self.value))).astype(np.intp)

    def reaches(self, leaves: Collection[int], bins: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the cells that reach one of `leaves`."""
        return (
            self.label(bins, [int(node in leaves) for node in range(len(self.value))])
            > 0
        )

    def label(self, bins: np.ndarray, labels: Sequence[int]) -> np.ndarray:
        """Return the label of the leaf node that each cell reaches.

        Each split is evaluated on all cells at once. Branchless byte operations are several times
        faster than traversing the tree per cell. A branch that no cell takes is skipped.
        """
        label_type = np.min_scalar_type(max(labels)).type
        columns = self.feature, self.cut, self.left_bin, self.children
        nodes = list(
            zip(*(column.tolist() for column in columns), map(label_type, labels))
        )
        return np.broadcast_to(_child_label(0, nodes, bins), bins.shape[1])


def _child_label(node: int, nodes: Sequence[tuple], bins: np.ndarray) -> np.ndarray:
    feature, cut, left_bin, children, label = nodes[node]
    if node in children:
        return label
    goes_right = bins[feature] > cut
    if left_bin:
        goes_right &= bins[feature] != left_bin
    if (right_count := np.count_nonzero(goes_right)) in (0, len(goes_right)):
        return _child_label(children[bool(right_count)], nodes, bins)
    left, right = [_child_label(child, nodes, bins) for child in children]
    if left.ndim == right.ndim == 0 and left == right:
        return left
    return left ^ goes_right.view(np.uint8) * (left ^ right)


class Block(NamedTuple):
    """A batch of cells with their bins (one row per feature), label counts and current margins."""

    bins: np.ndarray
    failures: np.ndarray
    normals: np.ndarray
    margins: np.ndarray

    def only(self, wanted: np.ndarray) -> "Block":
        indices = np.flatnonzero(wanted)
        # Indices are always in range; "wrap" is only used to skip NumPy's slow bounds check.
        return Block(*(field.take(indices, axis=-1, mode="wrap") for field in self))

    def after(self, trees: Sequence[BinnedTree]) -> "Block":
        updates = (
            tree.value.take(tree.route(self.bins), mode="wrap") for tree in trees
        )
        return self._replace(margins=sum(updates, self.margins))

    def weights(self, failure_weight: float) -> np.ndarray:
        return float(failure_weight) * self.failures + self.normals

    def derivatives(self, failure_weight: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative gradient and the Hessian of the weighted log loss for each cell."""
        probability = 1 / (1 + np.exp(-self.margins))
        weighted_failures = float(failure_weight) * self.failures
        expected = (weighted_failures + self.normals) * probability
        return weighted_failures - expected, expected * (1 - probability)

    def node_sums(self, tree: BinnedTree, values: Sequence[np.ndarray]) -> np.ndarray:
        """Sum each row of `values`, grouped by the leaf node that each cell reaches."""
        nodes = tree.route(self.bins)
        return np.array([np.bincount(nodes, row, len(tree.value)) for row in values])

    def histograms(
        self, tree: BinnedTree, leaves: Sequence[int], pairs: np.ndarray, bin_count: int
    ) -> np.ndarray:
        """Sum both columns of `pairs` and count cells, grouped by leaf, feature and bin.

        Every cell must reach one of `leaves`. The sums cover all cells; the counts are sampled.
        """
        positions = [
            leaves.index(node) if node in leaves else 0
            for node in range(len(tree.value))
        ]
        slots, size = self.bins, len(leaves) * bin_count
        if len(leaves) > 1:
            slots = (
                slots
                + tree.label(slots, positions).astype(np.min_scalar_type(size))
                * bin_count
            )
        # View each pair as a complex number to accumulate both values in one operation.
        terms = _scatter_add_terms(slots, pairs.view(complex).ravel())
        sums = np.zeros((len(slots), size), dtype=complex)
        for feature_sums, (indices, values) in zip(sums, terms):
            np.add.at(feature_sums, indices.astype(np.intp), values)
        sampled_counts = [
            np.bincount(row[::_COUNT_STEP], minlength=size) for row in slots
        ]
        by_feature = np.array([sums.real, sums.imag, sampled_counts])
        return by_feature.reshape(3, len(self.bins), -1, bin_count).swapaxes(1, 2)


def _scatter_add_terms(
    slots: np.ndarray, values: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (indices, values) for each row of `slots`, pre-aggregating rows with long runs."""
    changes = slots[:, 1:] != slots[:, :-1]
    has_long_runs = np.array(
        [np.count_nonzero(row) * _MIN_RUN_LENGTH < len(values) for row in changes]
    )
    if not has_long_runs.any():
        return [(row, values) for row in slots]
    starts = np.flatnonzero(np.append(True, changes[has_long_runs].any(axis=0)))
    run_sums = np.add.reduceat(values, starts)
    return [
        (row[starts], run_sums) if use_runs else (row, values)
        for row, use_runs in zip(slots, has_long_runs)
    ]


class Aggregation(NamedTuple):
    """An aggregation of cells into `size` sums. `wanted` optionally filters cells by their bins."""

    sums: Callable[[Block], np.ndarray]
    size: int = 0
    wanted: Callable[[np.ndarray], np.ndarray] | None = None

    def cells_of(self, block: Block) -> Block:
        return block.only(self.wanted(block.bins)) if self.wanted else block


class ExampleBlocks:
    """Cached cells for one or more fits, with margins from the trees added so far.

    `examples` has the features, the label and a `part` column. `parts` and `sizes` give each fit's
    part values and example count. A value's bin is the number of the feature's `cuts` below it;
    missing values go in the last bin. Blocks are checkpointed to the shared directory for fast
    recovery from executor loss. `lone_fits` lists the fits small enough for a single block.
    """

    def __init__(
        self, examples: DataFrame, cuts: Cuts, parts: Parts, sizes: Mapping[int, int]
    ):
        cores = examples.sparkSession.sparkContext.defaultParallelism
        self.lone_fits = [fit for fit, size in sizes.items() if size <= CELLS_PER_BLOCK]
        self._tasks = num_tasks = max(
            task_count(sum(sizes.values()), cores), len(self.lone_fits)
        )
        # Spread each larger fit evenly across all tasks so slower fits do not cause stragglers.
        buckets = {
            fit: (
                1
                if fit in self.lone_fits
                else num_tasks * math.ceil(size / num_tasks / CELLS_PER_BUCKET)
            )
            for fit, size in sizes.items()
        }
        # Use a single array column because Spark checks every Arrow column's size after each row.
        example = F.array(
            *[F.col(name).cast(DOUBLE) for name in ("part", LABEL, *FEATURES)]
        )
        packets = (
            examples.select(example.alias("example"))
            .mapInArrow(partial(_bin_batches, cuts, parts, buckets), _PACKET_SCHEMA)
            .repartitionById(
                num_tasks, F.pmod(F.col("fit") + F.col("bucket"), num_tasks).cast("int")
            )
            .sortWithinPartitions("bucket", "fit")
        )
        get_shared_dir(examples.sparkSession)
        self._stores = 0
        self._store(packets.rdd.mapPartitions(_build_initial_blocks))
        # Pending trees are reapplied on every pass until the updated margins are persisted.
        # Persisting copies all blocks, and pays off sooner with more cells per task.
        self._unstored: dict[int, list[BinnedTree]] = {fit: [] for fit in sizes}
        cells_per_task = max(sum(sizes.values()) / self._tasks, CELLS_PER_BLOCK)
        self._store_after = max(5, math.sqrt(2 * CELL_STEPS_PER_STORE / cells_per_task))

    def __enter__(self) -> "ExampleBlocks":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def add_tree(self, fit: int, tree: BinnedTree) -> None:
        """Add a tree's leaf values to the margins used in subsequent passes."""
        self._unstored[fit].append(tree)

    def release(self, fit: int) -> None:
        """Mark a fit as finished so its cells are dropped when the blocks are next persisted."""
        del self._unstored[fit]

    def total(self, measures: Mapping[int, Aggregation]) -> dict[int, np.ndarray]:
        """Run each fit's aggregation over its blocks in one pass and return the flattened sums.

        Partial sums are tree-reduced on the executors to at most `MAX_PARTIAL_SUMS` partitions,
        then further until they total at most `MAX_UNMERGED_BYTES` or only one remains per fit.
        """
        previous_blocks = self._blocks
        if max(map(len, self._unstored.values())) >= self._store_after:
            self._store(
                previous_blocks.mapPartitions(partial(_apply_trees, self._unstored))
            )
            self._unstored = {fit: [] for fit in self._unstored}
        sums = self._blocks.mapPartitions(
            partial(_aggregate_blocks, self._unstored, measures)
        )
        task_bytes = 8 * sum(aggregation.size for aggregation in measures.values())
        max_partitions = max(1, MAX_UNMERGED_BYTES // max(task_bytes, 1))
        num_partitions = self._tasks
        while num_partitions > min(MAX_PARTIAL_SUMS, max_partitions):
            num_partitions = math.ceil(num_partitions / MAX_PARTIAL_SUMS)
            shuffled = sums.mapPartitionsWithIndex(_key_partial_sums).partitionBy(
                num_partitions, int
            )
            sums = shuffled.values().mapPartitions(_sum_by_fit)
        collected = sums.mapValues(
            lambda fit_sums: zlib.compress(fit_sums, 1)
        ).collect()
        if previous_blocks is not self._blocks:
            previous_blocks.unpersist()
        return dict(
            _sum_by_fit(
                (fit, np.frombuffer(zlib.decompress(data))) for fit, data in collected
            )
        )

    def _store(self, blocks: RDD) -> None:
        # At other storage levels PySpark compresses the cache, forcing every pass to decompress it.
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._stores % STORES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        self._stores += 1


def task_count(cells: int, cores: int) -> int:
    """Return tasks per pass: a multiple of `cores` to avoid idle cores, capped at one per block."""
    waves = math.ceil(cells / (cores * MAX_CELLS_PER_TASK))
    return min(waves * cores, math.ceil(cells / CELLS_PER_BLOCK))


def _coalesce_batches(batches: Batches) -> Batches:
    """Coalesce batches to at least `EXAMPLES_PER_BATCH` rows. The last batch may be smaller."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= EXAMPLES_PER_BATCH:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _bin_batches(
    cuts: Cuts, parts: Parts, buckets: Mapping[int, int], batches: Batches
) -> Batches:
    """Bin and deduplicate each batch into one row of cells and counts per fit and hash bucket."""
    for batch in _coalesce_batches(batches):
        flat_values = batch["example"].flatten().to_numpy(zero_copy_only=False)
        part_ids, labels, *columns = flat_values.reshape(len(batch), -1).T.copy()
        one_hot_labels = np.column_stack([labels == 1, labels != 1])
        features = [pa.array(column).dictionary_encode() for column in columns]
        for fit, fit_cuts in cuts.items():
            if not len(rows := np.flatnonzero(np.isin(part_ids, list(parts[fit])))):
                continue
            bins = np.empty(
                (len(rows), len(features)), np.min_scalar_type(max(map(len, fit_cuts)))
            )
            for feature_bins, edges, feature in zip(bins.T, fit_cuts, features):
                # Look up the bin once per distinct value rather than once per example.
                bin_lookup = edges.searchsorted(feature.dictionary.to_numpy())
                feature_bins[:] = bin_lookup.take(feature.indices.to_numpy().take(rows))
            hashes, cells, counts = _count_distinct_cells(
                bins, one_hot_labels.take(rows, axis=0)
            )
            bucket_ids, starts = np.unique(
                (hashes >> 32) * buckets[fit] >> 32, return_index=True
            )
            packed = [
                _pack_rows(array, starts) for array in (cells, counts.astype(np.uint32))
            ]
            columns = [
                np.full(len(bucket_ids), fit),
                bucket_ids.astype(np.int64),
                *packed,
            ]
            yield pa.record_batch(columns, _PACKET_SCHEMA.names)


def _count_distinct_cells(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate `cells` and return the hashes, rows and summed `counts`, sorted by hash."""
    words = cells.view(np.uint64)
    hashes = np.zeros(len(cells), dtype=np.uint64)
    for word in words.T:
        hashes = (hashes ^ word) * _HASH_FACTOR
    order = hashes.argsort()
    words = words.take(order, axis=0)
    starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
    sums = np.add.reduceat(counts.take(order, axis=0), starts, dtype=np.int64)
    return hashes[order[starts]], cells.take(order[starts], axis=0), sums


def _pack_rows(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `rows` at `starts` and serialize each slice as one Arrow binary value."""
    offsets = (np.append(starts, len(rows)) * rows[0].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _build_initial_blocks(packets: Iterable[tuple]) -> FitBlocks:
    for (fit, _), bucket in groupby(packets, itemgetter(0, 1)):
        cells, counts = map(b"".join, zip(*(packet[2:] for packet in bucket)))
        counts = np.frombuffer(counts, np.uint32).reshape(-1, 2)
        cells = np.frombuffer(cells, f"u{len(cells) // (len(FEATURES) * len(counts))}")
        _, cells, counts = _count_distinct_cells(cells.reshape(len(counts), -1), counts)
        bins = cells.T.copy()
        order = np.lexsort(bins[bins.max(axis=1).argsort()[::-1]])
        for indices in np.array_split(order, max(1, len(cells) // CELLS_PER_BLOCK)):
            failures, normals = (
                row.astype(np.min_scalar_type(row.max())) for row in counts[indices].T
            )
            yield fit, tuple(
                Block(
                    bins.take(indices, axis=1),
                    failures,
                    normals,
                    np.zeros(len(indices)),
                )
            )


def _coalesce_blocks(
    blocks: Iterable[tuple[int, Block]],
) -> Iterator[tuple[int, Block]]:
    """Coalesce each fit's blocks to at least `CELLS_PER_BLOCK` cells. The last may be smaller."""

    def concat_blocks(chunks: list[Block]) -> Block:
        return chunks[0] if len(chunks) == 1 else Block(*map(np.hstack, zip(*chunks)))

    buffered = defaultdict(list)
    sizes = defaultdict(int)
    for fit, block in blocks:
        buffered[fit].append(block)
        sizes[fit] += len(block.margins)
        if sizes[fit] >= CELLS_PER_BLOCK:
            sizes[fit] = 0
            yield fit, concat_blocks(buffered.pop(fit))
    yield from ((fit, concat_blocks(chunks)) for fit, chunks in buffered.items())


def _apply_trees(
    trees: Mapping[int, Sequence[BinnedTree]], blocks: FitBlocks
) -> FitBlocks:
    return (
        (fit, tuple(Block(*arrays).after(trees[fit])))
        for fit, arrays in blocks
        if fit in trees
    )


def _aggregate_blocks(
    trees: Mapping[int, Sequence[BinnedTree]],
    measures: Mapping[int, Aggregation],
    blocks: FitBlocks,
) -> FitSums:
    filtered = (
        (fit, measures[fit].cells_of(Block(*arrays)))
        for fit, arrays in blocks
        if fit in measures
    )
    return _sum_by_fit(
        (fit, measures[fit].sums(block.after(trees[fit])).ravel())
        for fit, block in _coalesce_blocks(filtered)
    )


def _key_partial_sums(task: int, sums: FitSums) -> Iterator[tuple]:
    # The shuffle key depends only on the partition index, so it is stable across task retries.
    return ((task // MAX_PARTIAL_SUMS, fit_sums) for fit_sums in sums)


def _sum_by_fit(parts: FitSums) -> FitSums:
    totals = defaultdict(float)
    for fit, partial_sum in parts:
        totals[fit] += partial_sum
    return list(totals.items())
