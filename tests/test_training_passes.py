"""Tests for the data that distributed training passes cache, aggregate and return."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindlewatch.model import blocks
from spindlewatch.model.boosting import (
    BoostingSettings,
    train_classifier,
    train_classifiers,
)
from spindlewatch.schemas import FEATURES, LABEL

SETTINGS = BoostingSettings(trees=2, max_depth=3, learning_rate=0.3)
NUM_EXAMPLES = 6000


@pytest.fixture
def examples(spark):
    """Synthetic examples labelled as failures when either of two features is high, plus noise."""
    features = [
        F.pmod(F.xxhash64("id", F.lit(name)), 1000).cast("double") for name in FEATURES
    ]
    is_failure = (features[0] > 900) | (features[4] > 950) | (F.col("id") % 50 == 0)
    return spark.range(NUM_EXAMPLES).select(
        *[feature.alias(name) for name, feature in zip(FEATURES, features)],
        is_failure.cast("int").alias(LABEL),
        (F.col("id") % 3).cast("int").alias("part"),
    )


@pytest.fixture
def passes(monkeypatch):
    """Force small blocks and record each pass's measures and (fit ID, block) pairs per task."""
    original_total = blocks.ExampleBlocks.total
    recorded_passes = []

    def spy_total(self, measures):
        sums = original_total(self, measures)
        tasks = self._blocks.glom().collect()
        recorded_passes.append(
            (
                measures,
                [
                    [(fit_id, blocks.Block(*fields)) for fit_id, fields in task]
                    for task in tasks
                ],
            )
        )
        return sums

    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 500)
    monkeypatch.setattr(blocks.ExampleBlocks, "total", spy_total)
    return recorded_passes


def test_only_smaller_children_are_aggregated_below_root(examples, passes):
    train_classifier(examples, SETTINGS)
    cells_per_pass = [
        sum(
            len(measures[fit_id].cells_of(block).margins)
            for task in tasks
            for fit_id, block in task
        )
        for measures, tasks in passes[:3]
    ]
    assert cells_per_pass[0] == NUM_EXAMPLES
    assert 0 < min(cells_per_pass[1:]) and max(cells_per_pass[1:]) < NUM_EXAMPLES / 4
    cached_bytes = [
        field.nbytes for task in passes[0][1] for _, block in task for field in block
    ]
    assert sum(cached_bytes) == 18 * NUM_EXAMPLES


def test_blocks_evicted_between_checkpoints_are_recomputed(
    spark, examples, monkeypatch
):
    settings = replace(SETTINGS, trees=12, max_depth=1)
    expected = train_classifier(examples, settings)
    original_add_tree = blocks.ExampleBlocks.add_tree

    def unpersist_and_add_tree(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        original_add_tree(*args)

    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 3000)
    monkeypatch.setattr(blocks, "CELL_STEPS_PER_STORE", 1)
    monkeypatch.setattr(blocks, "STORES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(blocks.ExampleBlocks, "add_tree", unpersist_and_add_tree)
    assert train_classifier(examples, settings).nodes == expected.nodes


def test_blocks_of_finished_fit_are_released(examples, passes, monkeypatch):
    monkeypatch.setattr(blocks, "CELL_STEPS_PER_STORE", 1)
    settings = {
        fit_id: replace(SETTINGS, trees=n, max_depth=1)
        for fit_id, n in enumerate([1, 6])
    }
    models = train_classifiers(examples, settings, {0: [0, 1], 1: [0, 1]})
    assert [len(model.trees) for model in models.values()] == [1, 6]
    assert models[0].trees[0] == models[1].trees[0]
    assert {fit_id for task in passes[-1][1] for fit_id, _ in task} == {1}


def test_fits_of_unequal_size_are_balanced_across_one_task_wave(
    spark, examples, passes
):
    weeks = {week: range(week + 1) for week in range(3)}
    train_classifiers(examples, dict.fromkeys(weeks, replace(SETTINGS, trees=1)), weeks)
    tasks = passes[0][1]
    assert len(tasks) <= spark.sparkContext.defaultParallelism
    for task in tasks:
        cells_per_fit = sum(
            (Counter({fit_id: len(block.margins)}) for fit_id, block in task), Counter()
        )
        expected = np.array([1, 2, 3]) * NUM_EXAMPLES / 3 / len(tasks)
        assert [cells_per_fit[week] for week in weeks] == pytest.approx(
            expected, rel=0.4
        )


def test_missing_values_count_toward_default_child(examples, passes, monkeypatch):
    first_feature = F.col(FEATURES[0])
    incomplete_df = examples.withColumn(
        FEATURES[0], F.when(first_feature > 850, first_feature)
    )
    model = train_classifier(incomplete_df, SETTINGS)
    measures, tasks = passes[1]
    num_aggregated = sum(
        len(measures[0].cells_of(block).margins) for task in tasks for _, block in task
    )
    assert model.default_left[0, 0]
    assert (
        num_aggregated
        == examples.filter(first_feature > model.trees[0][0].threshold).count()
        < NUM_EXAMPLES / 8
    )
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", NUM_EXAMPLES)
    assert train_classifier(incomplete_df, SETTINGS).nodes == model.nodes


def test_blocks_are_cached_deserialized_with_disk_spill(examples, monkeypatch):
    original_total = blocks.ExampleBlocks.total
    storage_levels = []

    def spy_total(self, measures):
        storage_levels.append(self._blocks.getStorageLevel())
        return original_total(self, measures)

    monkeypatch.setattr(blocks.ExampleBlocks, "total", spy_total)
    train_classifier(examples, SETTINGS)
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_low_cardinality_features_use_run_length_aggregation(examples, passes):
    binary_features = {name: F.col(name) % 2 for name in (FEATURES[2], FEATURES[7])}
    train_classifier(
        examples.withColumns(binary_features), replace(SETTINGS, trees=1, max_depth=1)
    )
    for task in passes[0][1]:
        for _, block in task:
            term_counts = [
                len(values)
                for _, values in blocks._scatter_add_terms(block.bins, block.weights(1))
            ]
            assert term_counts[2] == term_counts[7] <= 4


@pytest.mark.parametrize("bin_count", [100, 256, 1000])
@pytest.mark.parametrize("leaves", [[1], [2], [2, 1]])
@pytest.mark.parametrize("cells", [0, 1, 3000])
def test_run_length_histograms_match_per_cell_histograms(bin_count, leaves, cells):
    rng = np.random.default_rng(0)
    bins = rng.integers([[2], [1], [3], [5], *[[bin_count]] * 4], size=(8, cells))
    bins = bins[:, np.lexsort(bins[::-1])].astype(np.min_scalar_type(bin_count - 1))
    zeros = np.zeros(3, dtype=int)
    children = np.array([[1, 2], [1, 1], [2, 2]])
    tree = blocks.BinnedTree(zeros + 2, zeros, children, zeros, zeros, zeros, depth=1)
    block = blocks.Block(bins, *np.ones((3, cells))).only(tree.reaches(leaves, bins))
    assert len(block.margins) == np.isin(1 + (bins[2] > 0), leaves).sum()
    gradient_pairs = rng.integers(-9, 9, (len(block.margins), 2)).astype(float)
    expected = np.zeros((2, len(leaves), 8, bin_count))
    for cell, pair in zip(block.bins.T, gradient_pairs):
        expected[:, leaves.index(1 + (cell[2] > 0)), range(8), cell] += pair[:, None]
    assert np.array_equal(
        block.histograms(tree, leaves, gradient_pairs, bin_count)[:2], expected
    )


def test_small_batches_are_coalesced_during_binning():
    values = [0.0, -0.0, 1.0, 1.5, None, np.nan]
    rows = [
        [0.0, label, *[value] * 8] for label, value in zip([0, 1, 0, 0, 1, 1], values)
    ]
    bin_edges = {0: [np.arange(3.0)] * 8}
    batches = [pa.record_batch({"example": rows})] * 20
    [binned_batch] = blocks._bin_batches(bin_edges, {0: [0]}, {0: 1}, batches)
    [(_, block)] = blocks._build_initial_blocks(zip(*binned_batch.to_pydict().values()))
    bins, failure_counts, normal_counts, _ = (field.tolist() for field in block)
    assert (bins, failure_counts, normal_counts) == (
        [[0, 1, 2, 3]] * 8,
        [20, 0, 0, 40],
        [20, 20, 20, 0],
    )


def test_holdout_examples_are_neither_counted_nor_binned(examples):
    guarded_feature = F.when(F.col("part") == 2, F.raise_error("held out")).otherwise(
        F.col(FEATURES[0])
    )
    models = train_classifiers(
        examples.withColumn(FEATURES[0], guarded_feature), {0: SETTINGS}, {0: [0, 1]}
    )
    assert (
        models[0].nodes == train_classifier(examples.filter("part < 2"), SETTINGS).nodes
    )
