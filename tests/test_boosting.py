"""Tests for distributed gradient boosting against a single-process reference implementation."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from spindlewatch.model import blocks
from spindlewatch.model.boosting import (
    BoostingSettings,
    refit_leaves,
    train_classifier,
    train_classifiers,
)
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.features import (
    add_class_weights,
    get_labelled_readings,
    to_examples,
)
from spindlewatch.operators.scoring import score
from spindlewatch.plans.model_updates import import_mllib_model
from spindlewatch.schemas import FEATURES, LABEL
from spindlewatch.session import materialize
from spindlewatch.sources.models import load_model
from spindlewatch.sources.readings import read_history

FEW_TREES = BoostingSettings(trees=7, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def examples(spark, small_data):
    readings = read_history(spark, f"{small_data}/sensor_readings.parquet")
    return materialize(to_examples(get_labelled_readings(readings), "udi"))


@pytest.fixture(scope="module")
def arrays(examples):
    pdf = examples.toArrow().to_pandas()
    labels = pdf[LABEL].to_numpy()
    return pdf[list(FEATURES)].to_numpy(float), labels, 1.0 + 14 * labels


def _compute_gradients_and_hessians(margins, labels, weights):
    probabilities = 1 / (1 + np.exp(-margins))
    return weights * (labels - probabilities), weights * probabilities * (
        1 - probabilities
    )


def _exact_greedy_newton_steps(features, gradients, hessians, depth):
    """Return each row's Newton step from a tree grown by exhaustive greedy split search."""

    def structure_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    best_gain, best_left = 1e-6, None
    for column in features.T if depth else ():
        for threshold, default_left in product(np.unique(column), (False, True)):
            left = np.where(np.isnan(column), default_left, column <= threshold)
            if min(hessians[left].sum(), hessians[~left].sum()) >= 1:
                gain = (
                    structure_score(left)
                    + structure_score(~left)
                    - structure_score(...)
                )
                if gain > best_gain + 1e-9:
                    best_gain, best_left = gain, left
    steps = np.full(len(gradients), gradients.sum() / (hessians.sum() + 1))
    for child in () if best_left is None else (best_left, ~best_left):
        steps[child] = _exact_greedy_newton_steps(
            features[child], gradients[child], hessians[child], depth - 1
        )
    return steps


def _find_leaf(tree, row):
    node = tree[0]
    while not node.is_leaf:
        node = tree[
            node.left_no if row[node.feature_index] <= node.threshold else node.right_no
        ]
    return node.node_no


def _assert_leaves_take_newton_steps(model, arrays, learning_rate, tolerance):
    features, labels, weights = arrays
    margins = np.zeros(len(labels))
    for tree in model.trees.values():
        gradients, hessians = _compute_gradients_and_hessians(margins, labels, weights)
        leaf_ids = np.array([_find_leaf(tree, row) for row in features])
        for node in tree.values():
            in_leaf = leaf_ids == node.node_no
            step = (
                learning_rate * gradients[in_leaf].sum() / (hessians[in_leaf].sum() + 1)
            )
            assert node.leaf_value == pytest.approx(step, abs=tolerance)
            margins[in_leaf] += step


def test_trees_match_exact_greedy_reference(examples, arrays):
    features, labels, weights = arrays
    margins = np.zeros(len(labels))
    for _ in range(FEW_TREES.trees):
        margins += 0.3 * _exact_greedy_newton_steps(
            features,
            *_compute_gradients_and_hessians(margins, labels, weights),
            depth=3,
        )
    model = train_classifier(examples, replace(FEW_TREES, max_bins=len(labels)))
    assert model.router.margins(features.T) == pytest.approx(margins, abs=1e-6)


@pytest.mark.parametrize("cells_per_block", [1000, 10**6])
def test_splits_learn_default_direction_for_missing_values(
    examples, monkeypatch, cells_per_block
):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", cells_per_block)
    columns_with_nulls = {
        "torque_nm": F.expr("IF(udi % 3 = 0 AND has_failed = 1, NULL, torque_nm)"),
        "tool_wear_min": F.expr(
            "IF(udi % 2 = 0 AND tool_wear_min < 150, NULL, tool_wear_min)"
        ),
        "air_temperature_c": F.lit(None).cast("double"),
    }
    pdf = examples.withColumns(columns_with_nulls).toArrow().to_pandas()
    features = pdf[list(FEATURES)].to_numpy(float)
    labels = pdf[LABEL].to_numpy()
    margins = np.zeros(len(labels))
    for _ in range(3):
        margins += 0.3 * _exact_greedy_newton_steps(
            features,
            *_compute_gradients_and_hessians(margins, labels, 1 + 14 * labels),
            3,
        )
    settings = replace(FEW_TREES, trees=3, max_bins=len(labels))
    model = train_classifier(examples.withColumns(columns_with_nulls), settings)
    assert model.router.margins(features.T) == pytest.approx(margins, abs=1e-6)


def test_leaf_values_and_covers_are_exact(examples, arrays):
    model = train_classifier(examples, FEW_TREES)
    assert (len(model.trees), model.depth) == (7, 3)
    _assert_leaves_take_newton_steps(model, arrays, 0.3, tolerance=1e-6)
    features, _, weights = arrays
    for tree in model.trees.values():
        covers = np.bincount([_find_leaf(tree, row) for row in features], weights)
        assert all(
            node.cover == covers[node.node_no] for node in tree.values() if node.is_leaf
        )


def test_model_is_independent_of_partitioning(examples, thin_slices, monkeypatch):
    expected = train_classifier(examples, FEW_TREES)
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 200)
    monkeypatch.setattr(blocks, "MAX_CELLS_PER_TASK", 200)
    monkeypatch.setattr(blocks, "MAX_PARTIAL_SUMS", 3)
    monkeypatch.setattr(blocks, "CELL_STEPS_PER_STORE", 1)
    assert train_classifier(examples.repartition(5), FEW_TREES).nodes == expected.nodes


def test_duplicate_examples_are_all_counted(examples, arrays):
    duplicated_df = examples.withColumn("copy", F.explode(F.lit([1, 2, 3])))
    model = train_classifier(duplicated_df, replace(FEW_TREES, max_bins=4))
    features, labels, weights = arrays
    _assert_leaves_take_newton_steps(
        model, (features, labels, 3 * weights), 0.3, tolerance=1e-6
    )


def test_training_recovers_from_cache_eviction(spark, examples, monkeypatch):
    expected = train_classifier(examples, FEW_TREES)
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 1000)
    original_add_tree = blocks.ExampleBlocks.add_tree

    def clear_cache_and_add_tree(*args):
        spark.catalog.clearCache()
        original_add_tree(*args)

    monkeypatch.setattr(blocks.ExampleBlocks, "add_tree", clear_cache_and_add_tree)
    assert train_classifier(examples, FEW_TREES).nodes == expected.nodes


def test_jointly_trained_models_match_standalone_models(examples):
    settings = {
        0: FEW_TREES,
        1: replace(FEW_TREES, max_depth=2, failure_weight=1),
        5: FEW_TREES,
    }
    folds_df = examples.withColumn("part", (F.col("udi") % 3).cast("int"))
    folds_by_fit = {0: [0, 1], 1: [1, 2], 5: [7]}
    joint_models = train_classifiers(folds_df, settings, folds_by_fit)
    assert list(joint_models) == [0, 1]
    for fit_id, model in joint_models.items():
        standalone_model = train_classifier(
            folds_df.where(F.col("part").isin(folds_by_fit[fit_id])), settings[fit_id]
        )
        assert model.nodes == standalone_model.nodes


def test_refit_preserves_splits_and_takes_exact_newton_steps(
    examples, arrays, stored_model
):
    model = TreeEnsemble(node for node in stored_model.nodes if node.tree_no < 40)
    refitted = refit_leaves(examples, model)
    assert [node[:6] for node in refitted.nodes] == [node[:6] for node in model.nodes]
    _assert_leaves_take_newton_steps(refitted, arrays, 0.05, tolerance=1e-12)


def test_imported_mllib_model_matches_original_scores(spark, examples, tmp_path):
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    classifier = GBTClassifier(
        labelCol=LABEL, weightCol="class_weight", maxIter=7, maxDepth=3
    )
    mllib_model = classifier.fit(add_class_weights(assembled_df))
    mllib_model.save(f"{tmp_path}/mllib")
    import_mllib_model(spark, f"{tmp_path}/mllib", f"{tmp_path}/store")
    mllib_scored_df = mllib_model.transform(assembled_df).withColumn(
        "theirs", vector_to_array("probability")[1]
    )
    scored_df = score(mllib_scored_df, load_model(spark, f"{tmp_path}/store"))
    assert (
        scored_df.agg(F.max(F.abs(F.col("probability") - F.col("theirs")))).first()[0]
        < 1e-12
    )


def test_single_example_produces_single_leaf_trees(examples):
    assert train_classifier(examples.limit(1), FEW_TREES).depth == 0


def test_rejects_empty_input_and_invalid_settings(examples):
    with pytest.raises(ValueError, match="no examples"):
        train_classifier(examples.limit(0), FEW_TREES)
    for overrides in ({"trees": 0}, {"learning_rate": -1}, {"max_depth": 30}):
        with pytest.raises(ValueError):
            BoostingSettings(**overrides)
