"""Tests for the model store, and for scores and attributions against manual and brute-force results."""

import json
import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from spindlewatch.model.ensemble import InvalidModelError, Node, TreeEnsemble
from spindlewatch.model.xgboost_json import from_xgboost_json
from spindlewatch.operators import scoring
from spindlewatch.operators.explaining import explain
from spindlewatch.operators.trees import describe_trees, extract_leaf_rules
from spindlewatch.plans.model_updates import import_xgboost_model
from spindlewatch.queries import evaluation, explanations
from spindlewatch.schemas import DISPLAY_NAMES, LOG_SCHEMA, READING_SCHEMA
from spindlewatch.session import create_small_df
from spindlewatch.sources import models
from tests.support import (
    SimulatedCrash,
    make_log_row,
    make_reading,
    records,
    stopped_at_move,
    values,
    write_fleet_tables,
)

SINGLE_LEAF = Node(0, 0, -1, 0.0, -1, -1, 0.25, 5.0)


def _expected_margin(model, features, coalition):
    def expected_value(tree, node):
        if node.is_leaf:
            return node.leaf_value
        left = tree[node.left_no]
        right = tree[node.right_no]
        if node.feature_index in coalition:
            return expected_value(
                tree, left if features[node.feature_index] <= node.threshold else right
            )
        return (
            expected_value(tree, left) * left.cover
            + expected_value(tree, right) * right.cover
        ) / node.cover

    return sum(expected_value(tree, tree[0]) for tree in model.trees.values())


def _shapley_values(model, features):
    subsets = [frozenset(s) for size in range(9) for s in combinations(range(8), size)]
    margins = {
        coalition: _expected_margin(model, features, coalition) for coalition in subsets
    }
    return [
        sum(
            (margins[s | {f}] - margins[s]) / (8 * math.comb(7, len(s)))
            for s in subsets
            if f not in s
        )
        for f in range(8)
    ]


def _shapley_interaction(model, features, a, b):
    def margin(*coalition):
        return _expected_margin(model, features, coalition)

    other_features = set(range(8)) - {a, b}
    return sum(
        (margin(*s, a, b) - margin(*s, a) - margin(*s, b) + margin(*s))
        / (14 * math.comb(6, size))
        for size in range(7)
        for s in combinations(other_features, size)
    )


def _random_model(rng, num_trees, depth):
    def build_subtree(tree_no, node_no, cover, remaining_depth):
        if not remaining_depth or rng.random() < 0.1:
            return [Node(tree_no, node_no, -1, 0.0, -1, -1, rng.uniform(-1, 1), cover)]
        left = 2 * node_no + 2
        right = 2 * node_no + 1
        left_fraction = rng.uniform(0.05, 0.95)
        feature = rng.randrange(8)
        threshold = rng.randrange(5)
        split = Node(tree_no, node_no, feature, threshold, left, right, 0.0, cover)
        left_nodes = build_subtree(
            tree_no, left, cover * left_fraction, remaining_depth - 1
        )
        return [
            split,
            *left_nodes,
            *build_subtree(
                tree_no, right, cover * (1 - left_fraction), remaining_depth - 1
            ),
        ]

    return TreeEnsemble(
        node
        for tree in range(num_trees)
        for node in build_subtree(3 * tree, 0, 100.0, depth)
    )


@pytest.mark.parametrize("trees, depth", [(2, 0), (20, 1), (10, 5), (3, 9)])
def test_lookup_tables_match_brute_force(trees, depth):
    rng = random.Random(depth)
    model = _random_model(rng, trees, depth)
    feature_values = [0, 1, 2, 2.5, 4, -math.inf, math.inf]
    rows = [[rng.choice(feature_values) for _ in range(8)] for _ in range(6)]
    margins = [_expected_margin(model, row, range(8)) for row in rows]
    matrix = np.array(rows).T
    assert model.base_value == pytest.approx(
        _expected_margin(model, None, ()), abs=1e-12
    )
    assert model.router.margins(matrix) == pytest.approx(margins, abs=1e-12)
    assert model.router.staged_margins(matrix)[:, trees - 1] == pytest.approx(
        margins, abs=1e-12
    )
    assert model.router.leaf_counts(matrix).sum() == trees * len(rows)
    for actual, row in zip(model.attribution_table.attributions(matrix), rows):
        assert actual == pytest.approx(_shapley_values(model, row), abs=1e-12)


def test_interactions_match_brute_force():
    rng = random.Random(1)
    model = _random_model(rng, 3, 7)
    row = [rng.randrange(5) for _ in range(8)]
    expected = [
        _shapley_interaction(model, row, *pair) for pair in combinations(range(8), 2)
    ]
    [actual] = model.interaction_table.attributions(np.array([row]).T)
    assert actual == pytest.approx(expected, abs=1e-12)


def test_only_feature_pairs_sharing_a_tree_path_are_ranked(
    spark, small_model, empty_data, tmp_path
):
    failure_row = make_reading(2, torque_nm=58.0, tool_wear_min=230, machine_failure=1)
    rows = [make_reading(1), failure_row, failure_row, make_reading(3, torque_nm=None)]
    actual_df = explanations.feature_interactions(
        spark, write_fleet_tables(tmp_path, sensor_readings=rows)
    )
    feature_rows = [
        [24.95, 35.45, 10.5, 1500, *load] for load in ([40, 0, 0, 0], [58, 230, 0, 1])
    ]
    names, expected = list(DISPLAY_NAMES.values()), []
    for a, b in [(2, 3), (3, 6), (4, 5)]:
        normal, failed = (
            _shapley_interaction(small_model, row, a, b) for row in feature_rows
        )
        expected.append(
            (names[a], names[b], 2, (abs(normal) + abs(failed)) / 2, failed)
        )
    expected.sort(key=lambda row: -row[3])
    for rank, (row, expected_row) in enumerate(
        zip(actual_df.collect(), expected, strict=True), 1
    ):
        assert tuple(row) == pytest.approx((*expected_row, rank))
    assert explanations.feature_interactions(spark, empty_data).isEmpty()


def test_missing_sensor_values_follow_default_branches(spark, small_model, tmp_path):
    rows = [
        make_reading(1),
        make_reading(2, tool_wear_min=None),
        make_reading(3, air_temperature_k=math.nan),
    ]
    data_dir = write_fleet_tables(tmp_path, sensor_readings=[*rows, {"udi": 4}])
    actual = values(
        evaluation.score_incomplete_readings(spark, data_dir),
        "missing_sensors",
        "margin",
    )
    # In this dataset's model, missing values go right at root nodes and left at all other splits.
    assert actual == [(0, -2.625), (1, -2.625), (1, -1.625), (5, -1.625)]
    with pytest.raises(ValueError, match="no default branches"):
        scoring.build_margin_function(spark, small_model, follow_defaults=True)
    with pytest.raises(InvalidModelError, match="default branch"):
        TreeEnsemble(small_model.nodes, {(0, 0): True})


def test_risk_percent_has_two_decimal_places(spark):
    df = create_small_df(spark, [make_log_row(0, 0.0523)], LOG_SCHEMA)
    assert values(scoring.with_risk_labels(df), "risk_percent") == [5.23]


def test_stored_model_attributions_match_exact_shapley_values(stored_model):
    row = [29.35, 37.15, 7.8, 1350, 58.0, 230, 0, 1]
    actual = stored_model.attribution_table.attributions(np.array([row]).T)[0]
    assert actual == pytest.approx(_shapley_values(stored_model, row), abs=1e-12)


def test_scores_and_attributions_match_hand_computed_values(spark, small_model):
    high_risk_values = dict(
        air_temperature_k=302.5, process_temperature_k=310.3, rotational_speed_rpm=1650
    )
    rows = [
        make_reading(1),
        make_reading(2, torque_nm=58.0, tool_wear_min=230, **high_risk_values),
        make_reading(3, tool_wear_min=None),
    ]
    scored_df = explain(
        scoring.score(create_small_df(spark, rows, READING_SCHEMA), small_model),
        small_model,
    )
    normal, critical, incomplete = records(scored_df.orderBy("udi"))
    assert small_model.base_value == pytest.approx(-2.089375)
    assert (normal["margin"], critical["margin"]) == (-2.625, 5.75)
    assert normal["attributions"] == pytest.approx(
        [0, 0, -0.185, 0.121875, -0.055, -0.295, -0.1225, 0]
    )
    assert critical["attributions"] == pytest.approx(
        [0, 0, 1.9914706, 1.8204044, 1.7333333, 2.4166667, -0.1225, 0]
    )
    assert critical["attributions"][0] == 0.0
    assert (incomplete["probability"], incomplete["attributions"]) == (None, None)


def test_prediction_flag_uses_unrounded_probability(spark):
    borderline_model = TreeEnsemble([SINGLE_LEAF._replace(leaf_value=0.00016)])
    predictions_df = scoring.predict(
        create_small_df(spark, [make_reading(1)], READING_SCHEMA), borderline_model
    )
    assert values(predictions_df, "ml_failure_probability", "ml_prediction_lead") == [
        (0.5, 1)
    ]


def test_rejects_lookup_table_over_broadcast_limit(spark, small_model, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_BYTES", 100)
    with pytest.raises(ValueError, match="lookup table"):
        scoring.build_margin_function(spark, small_model)


def test_single_leaf_tree_has_no_rule_but_contributes_to_base_value(spark, small_model):
    extended_model = TreeEnsemble([*small_model.nodes, SINGLE_LEAF._replace(tree_no=3)])
    nodes_df = models.model_to_df(spark, extended_model)
    rules_df = extract_leaf_rules(nodes_df)
    assert set(values(rules_df, "tree_no")) == {0, 1, 2}
    assert rules_df.first().base_value == pytest.approx(-2.089375 + 0.25)
    assert values(describe_trees(nodes_df), "tree_no", "depth", "features_used")[3] == (
        3,
        0,
        0,
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda nodes: [],
        lambda nodes: nodes[1:],
        lambda nodes: nodes[:-1],
        lambda nodes: [*nodes, nodes[1]],
        lambda nodes: [*nodes, nodes[1]._replace(node_no=99)],
        lambda nodes: [nodes[0]._replace(left_no=0), *nodes[1:]],
        lambda nodes: [nodes[0]._replace(feature_index=8), *nodes[1:]],
        lambda nodes: [nodes[0]._replace(threshold=math.nan), *nodes[1:]],
        lambda nodes: [nodes[0]._replace(cover=None), *nodes[1:]],
        lambda nodes: [nodes[0]._replace(cover=900.0), *nodes[1:]],
    ],
)
def test_rejects_invalid_trees(small_model, damage):
    with pytest.raises(InvalidModelError):
        TreeEnsemble(damage(small_model.nodes))


def test_save_model_creates_new_version_and_retains_previous(
    spark, stored_model, small_model, tmp_path
):
    store_path = str(tmp_path / "new" / "store")
    name = "../grade L"
    models.save_model(spark, stored_model, store_path, name)
    models.save_model(spark, small_model, store_path, name, {"note": "second"})
    assert models.load_model(spark, store_path, name).nodes == small_model.nodes
    assert (
        models.load_model(spark, store_path, name, version=1).nodes
        == stored_model.nodes
    )
    assert models.read_model_manifest(spark, store_path, name)["note"] == "second"
    assert list(models.load_models(spark, store_path)) == [name]


def test_interrupted_save_preserves_previous_model(spark, small_model, tmp_path):
    models.save_model(spark, small_model, str(tmp_path))
    with stopped_at_move(0), pytest.raises(SimulatedCrash):
        models.save_model(spark, TreeEnsemble([SINGLE_LEAF]), str(tmp_path))
    assert models.load_model(spark, str(tmp_path)).nodes == small_model.nodes
    models.save_model(spark, TreeEnsemble([SINGLE_LEAF]), str(tmp_path))
    assert models.load_model(spark, str(tmp_path)).nodes == [SINGLE_LEAF]


def _xgboost_document(condition, objective="binary:logistic"):
    """Return a handwritten model with one torque split, following XGBoost's published JSON schema."""
    tree = {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [4, 0, 0],
        "split_conditions": [condition, -0.5, 1.5],
        "default_left": [1, 0, 0],
        "sum_hessian": [10.0, 7.5, 2.5],
    }
    learner = {
        "gradient_booster": {"name": "gbtree", "model": {"trees": [tree, tree]}},
        "learner_model_param": {"base_score": "[2E-1]", "num_feature": "8"},
        "objective": {"name": objective},
    }
    return json.dumps({"learner": learner})


@pytest.mark.parametrize("condition", [40.1, 40.2, 64.0, -999.9])
def test_xgboost_model_splits_in_single_precision(spark, tmp_path, condition):
    (tmp_path / "model.json").write_text(_xgboost_document(condition))
    import_xgboost_model(spark, f"{tmp_path}/model.json", f"{tmp_path}/store")
    model = models.load_model(spark, f"{tmp_path}/store")
    threshold = model.nodes[0].threshold
    torques = np.array(
        [
            condition,
            condition - 0.01,
            threshold,
            math.nextafter(threshold, math.inf),
            np.nan,
        ]
    )
    expected = np.where(
        np.float32(torques) >= np.float32(condition), 3.0, -1.0
    ) + math.log(0.25)
    assert model.router.margins(np.tile(torques, (8, 1))) == pytest.approx(expected)


def test_rejects_xgboost_model_with_unsupported_objective():
    with pytest.raises(InvalidModelError, match="objective"):
        from_xgboost_json(_xgboost_document(1.0, "reg:squarederror"))


def test_load_model_raises_for_missing_or_incompatible_model(
    spark, small_model, tmp_path
):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="model"):
            models.load_model(spark, str(path))
    models.save_model(spark, small_model, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="'other'"):
        models.load_model(spark, str(tmp_path), "other")
    manifest = models.read_model_manifest(spark, str(tmp_path))
    incompatible_dir = tmp_path / "model-current" / "2"
    incompatible_dir.mkdir()
    reordered_manifest = manifest | {"features": manifest["features"][::-1]}
    (incompatible_dir / "model.json").write_text(json.dumps(reordered_manifest))
    with pytest.raises(InvalidModelError, match="other features"):
        models.load_model(spark, str(tmp_path))


def test_scoring_large_batch_has_bounded_peak_memory(small_model):
    replicated_nodes = (
        n._replace(tree_no=n.tree_no + 3 * k)
        for k in range(50)
        for n in small_model.nodes
    )
    router = TreeEnsemble(replicated_nodes).router
    ranges = np.array([[30], [40], [15], [3000], [80], [250], [1], [1]])
    features = np.random.default_rng(0).random((8, 10_001)) * ranges
    tracemalloc.start()
    try:
        margins = router.margins(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5e6
    assert (
        margins.tolist()
        == (50 * small_model.router.staged_margins(features)[:, -1]).tolist()
    )
