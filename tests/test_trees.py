"""Tests for tree model scoring and inspection against a reference tree traversal."""

import itertools
import math
import random

import numpy as np
import pytest

from churnlens.errors import MissingDataError
from churnlens.models import registry, trees
from churnlens.models.comparison import compare_versions, evaluate_promotion_candidates
from churnlens.models.explanations import explain_scores
from churnlens.models.inspection import boosting_curve, permutation_importance
from churnlens.models.registry import load_production_model
from churnlens.models.scoring import margin
from churnlens.models.trees import Node, TreeModel
from churnlens.plans.catalog import QUERIES
from churnlens.plans.statements import load_statement
from churnlens.schemas import CATEGORICAL_FEATURES, FEATURE_DEFAULTS, NUMERIC_FEATURES
from tests.support import (
    assert_rows,
    make_features_df,
    mean_log_loss,
    collect_sorted_rows,
    run_sql,
    table,
)

FEATURE_VALUES = {
    "age": [0.0, 1.0, 2.0, 3.0],
    "service_months": [-1.5, 0.0, 0.5],
    "had_cancel": [0.0, 1.0],
    "city": ["unknown", "1", "", "É"],
    "gender": ["unknown", "male"],
}


def make_random_tree(rng, depth):
    def make_split_node():
        name = rng.choice(list(FEATURE_VALUES))
        split_field = "category" if name in CATEGORICAL_FEATURES else "threshold"
        return Node(name, **{split_field: rng.choice(FEATURE_VALUES[name])})

    leaves = [Node(leaf_value=rng.uniform(-1, 1)) for _ in range(2**depth)]
    return [make_split_node() for _ in range(2**depth - 1)] + leaves


def traverse_tree(nodes, row):
    position = 1
    while position <= len(nodes) and (node := nodes[position - 1]):
        if node.feature is None:
            return node.leaf_value or 0.0
        if node.feature in CATEGORICAL_FEATURES:
            goes_left = row[node.feature] == node.category
        else:
            can_compare = (
                node.feature in NUMERIC_FEATURES and node.threshold is not None
            )
            goes_left = can_compare and row[node.feature] < node.threshold
        position = 2 * position + (not goes_left)
    return 0.0


_rng = random.Random(3)
_EDGE_CASE_TREES = [
    [],
    [Node(leaf_value=0.25)],
    [Node("age", threshold=2.0), None, Node(leaf_value=0.5)],
    [Node("age", threshold=2.0), Node("city", category="1"), Node()],
    [
        Node("no_such_feature", threshold=9.0),
        Node(leaf_value=1.0),
        Node(leaf_value=-0.5),
    ],
    [Node("age"), Node(leaf_value=1.0), Node(leaf_value=-0.25)],
]
MODEL = TreeModel(
    7,
    dict(
        enumerate(
            _EDGE_CASE_TREES
            + [make_random_tree(_rng, depth) for depth in (1, 3, 6, 6, 5)],
            1,
        )
    ),
)
ROWS = [
    {
        **FEATURE_DEFAULTS,
        **dict(zip(FEATURE_VALUES, values)),
        "msno": str(n),
        "is_churn": int(n % 3 == 0),
    }
    for n, values in enumerate(list(itertools.product(*FEATURE_VALUES.values())) * 2)
]


def compute_reference_margin(row, last_tree=math.inf):
    return sum(
        traverse_tree(nodes, row)
        for tree_id, nodes in MODEL.trees.items()
        if tree_id <= last_tree
    )


def judged(row, last_tree=math.inf):
    return (
        1 / (1 + math.exp(-compute_reference_margin(row, last_tree))),
        row["is_churn"],
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_features_df(spark, ROWS).coalesce(1)


def test_margins_match_reference_traversal(rows):
    expected = [(row["msno"], compute_reference_margin(row)) for row in ROWS]
    assert_rows(rows.select("msno", margin(MODEL)), expected)


def test_null_features_use_model_fill_values(spark):
    model = TreeModel(1, MODEL.trees, {**FEATURE_DEFAULTS, "age": 3.0, "city": "1"})
    null_features_df = make_features_df(spark, [{}])
    assert_rows(
        null_features_df.select(margin(model)),
        [(compute_reference_margin(model.fills),)],
    )


def test_production_model_is_highest_stored_version(spark):
    tree_rows = [
        (3, 1, [Node(leaf_value=1.0)]),
        *((7, *tree) for tree in MODEL.trees.items()),
    ]
    assert load_production_model(table(spark, "model_trees", tree_rows)) == MODEL
    with pytest.raises(MissingDataError):
        load_production_model(table(spark, "model_trees"))


def test_margins_are_independent_of_tree_group_size(rows, monkeypatch):
    monkeypatch.setattr(trees, "GROUP_TREES", 3)
    margins_df = rows.select("msno", margin(TreeModel(8, MODEL.trees)))
    assert_rows(
        margins_df, [(row["msno"], compute_reference_margin(row)) for row in ROWS]
    )


def test_contributions_match_brute_force_shapley_values(spark):
    def compute_shapley_value(row, feature):
        def score_subset(subset):
            return compute_reference_margin(
                FEATURE_DEFAULTS | {name: row[name] for name in subset}
            )

        prefixes = [
            order[: order.index(feature)]
            for order in itertools.permutations(FEATURE_VALUES)
        ]
        return sum(
            score_subset((*prefix, feature)) - score_subset(prefix)
            for prefix in prefixes
        ) / len(prefixes)

    sample_rows = ROWS[::17]
    explanations = explain_scores(make_features_df(spark, sample_rows), MODEL).collect()
    assert len(explanations) == 18 * len(sample_rows)
    for msno, feature, value, base_margin in explanations:
        expected = (
            compute_shapley_value(ROWS[int(msno)], feature)
            if feature in FEATURE_VALUES
            else 0.0
        )
        assert value == pytest.approx(expected, abs=1e-9)
        assert base_margin == pytest.approx(compute_reference_margin(FEATURE_DEFAULTS))


def test_contributions_reconstruct_high_risk_scores(spark, data_dir):
    scores = run_sql(load_statement("ranked_risk_scores"), data_dir).to_pylist()
    expected = {row["msno"]: row["churn_probability"] for row in scores}
    totals_df = (
        QUERIES["score_explanations"](spark, data_dir)
        .groupBy("msno", "base_margin")
        .sum()
    )
    reconstructed_scores = {
        msno: 1 / (1 + math.exp(-base - total))
        for msno, base, total in collect_sorted_rows(
            totals_df, "msno", "base_margin", "sum(contribution)"
        )
    }
    assert reconstructed_scores == pytest.approx(
        {msno: p for msno, p in expected.items() if p > 0.7}
    )


def test_boosting_curve_evaluates_every_iteration(rows):
    staged_predictions = {
        tree_id: [judged(row, tree_id) for row in ROWS] for tree_id in MODEL.trees
    }
    best_iteration = min(
        staged_predictions,
        key=lambda tree_id: mean_log_loss(staged_predictions[tree_id]),
    )
    assert_rows(
        boosting_curve(rows, MODEL),
        [
            (
                tree_id,
                mean_log_loss(pairs),
                sum((p >= 0.5) != y for p, y in pairs),
                tree_id == best_iteration,
            )
            for tree_id, pairs in staged_predictions.items()
        ],
    )
    assert boosting_curve(rows.filter("is_churn = 2"), MODEL).isEmpty()


def test_permutation_importance_approximates_expected_loss_increase(rows):
    expected_baseline = mean_log_loss(map(judged, ROWS))
    estimates = collect_sorted_rows(permutation_importance(rows, MODEL))
    for feature, baseline_loss, importance, _ in estimates:
        assert baseline_loss == pytest.approx(expected_baseline)
        if feature in FEATURE_VALUES:
            permuted = [
                judged(row | {feature: value})
                for row in ROWS
                for value in FEATURE_VALUES[feature]
            ]
            loss_increase = mean_log_loss(permuted) - expected_baseline
            assert importance == pytest.approx(
                loss_increase, abs=1.5 / math.sqrt(len(ROWS))
            )
        else:
            assert importance == 0
    by_importance = sorted(estimates, key=lambda row: (-row[2], row[0]))
    assert [rank for *_, rank in by_importance] == list(range(1, 19))
    assert_rows(permutation_importance(rows.repartition(3), MODEL), estimates)


def test_compare_versions_returns_no_rows_for_single_version(spark, rows):
    single_version_df = table(spark, "model_trees", [(1, 1, [Node(leaf_value=0.5)])])
    assert compare_versions(rows, single_version_df).collect() == []


def test_compare_versions_processes_many_models_in_bounded_batches(spark):
    def compute_score(version):
        return 1 / (1 + math.exp(-(version - 50.5) / 10))

    def get_risk_band(version):
        return (
            "low"
            if compute_score(version) <= 0.4
            else "medium" if compute_score(version) <= 0.7 else "high"
        )

    tree_keys = itertools.product(range(1, 101), range(1, 251))
    tree_rows = [
        (version, n, [Node(leaf_value=(version - 50.5) / 2500)])
        for version, n in tree_keys
    ]
    trees_df = table(spark, "model_trees", tree_rows).checkpoint()
    assert (
        max(map(len, registry.iter_model_batches(trees_df))) * 250
        <= registry.TREES_AT_ONCE
    )
    expected = [
        (
            version,
            get_risk_band(version),
            "high",
            3,
            3 * (version <= 50),
            *[compute_score(100) - compute_score(version)] * 2,
        )
        for version in range(1, 100)
    ]
    assert_rows(compare_versions(make_features_df(spark, ROWS[:3]), trees_df), expected)


def test_promotion_evaluation_matches_pairwise_delong_test(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(registry, "TREES_AT_ONCE", 2)
    rng = random.Random(5)
    versions = {version: make_random_tree(rng, 3) for version in (1, 2, 3)}
    labeled_rows = [
        row | {"is_churn": int(traverse_tree(versions[1], row) > rng.gauss(0, 0.3))}
        for row in ROWS
    ]
    is_churn = np.array([row["is_churn"] == 1 for row in labeled_rows])

    def predict(version):
        return 1 / (
            1 + np.exp([-traverse_tree(versions[version], row) for row in labeled_rows])
        )

    def compute_concordance(version):
        return (
            np.sign(predict(version)[is_churn, None] - predict(version)[~is_churn]) + 1
        ) / 2

    expected = []
    for version in versions:
        deltas = compute_concordance(version) - compute_concordance(3)
        std_error = (
            sum(
                deltas.mean(axis).var(ddof=1) / deltas.shape[1 - axis]
                for axis in (0, 1)
            )
            ** 0.5
        )
        metrics = compute_concordance(version).mean(), mean_log_loss(
            zip(predict(version), is_churn)
        )
        delong_result = deltas.mean(), std_error, bool(deltas.mean() > 1.96 * std_error)
        expected.append(
            (version, len(labeled_rows), int(is_churn.sum()), *metrics, *delong_result)
        )
    trees_df = table(
        spark,
        "model_trees",
        [(version, 1, nodes) for version, nodes in versions.items()],
    )
    assert expected[0][-1]
    assert_rows(
        evaluate_promotion_candidates(make_features_df(spark, labeled_rows), trees_df),
        expected,
    )


@pytest.mark.parametrize(
    ("outcomes", "figures"),
    [
        ([], (0, 0, None, None, None)),
        ([1, 1], (2, 2, None, math.log(2), None)),
        ([1, 0, 0], (3, 1, 0.5, math.log(2), 0.0)),
    ],
)
def test_promotion_evaluation_returns_null_metrics_for_too_few_examples(
    spark, outcomes, figures
):
    examples_df = make_features_df(
        spark, [(str(n), label) for n, label in enumerate(outcomes)]
    )
    evaluation_df = evaluate_promotion_candidates(
        examples_df, table(spark, "model_trees", [(1, 1, [])])
    )
    assert_rows(evaluation_df, [(1, *figures, None, False)])
