"""Tests for data splitting, feature preparation, model training and publishing."""

import json
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from churnlens.errors import MissingDataError
from churnlens.jobs import chain
from churnlens.jobs.chain import run_pipeline
from churnlens.jobs.features import ONLINE_STORE, SNAPSHOT
from churnlens.jobs.loading import register_parquet_tables
from churnlens.jobs.training import train_and_publish
from churnlens.models.baseline import fit_logistic_baseline
from churnlens.models.preparation import Preparation, fit_fill_values
from churnlens.models.registry import TREES, list_model_versions, load_published_model
from churnlens.models.splits import stratified_folds, stratified_split, with_random_key
from churnlens.operators import history
from churnlens.plans.training import queries
from churnlens.schemas import FEATURE_DEFAULTS, NUMERIC_FEATURES, RAW_TABLES
from tests.support import (
    AS_OF,
    make_features_df,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

LABELS = [
    *((f"subscriber {n}", int(n % 5 == 0)) for n in range(400)),
    *[("repeated", 1)] * 203,
    *[(None, 0), ("unlabelled", None), ("mislabelled", 2)],
]


@pytest.fixture(scope="module")
def training_rows(spark, data_dir):
    return queries.training_frame(spark, data_dir).checkpoint()


def test_stratified_split_has_exact_sizes_and_is_deterministic(spark, as_if_large):
    labels_df = table(spark, "train_label", LABELS)
    split_rows = collect_sorted_rows(stratified_split(labels_df))
    assert Counter(row[:2] for row in split_rows) == Counter(
        row for row in LABELS if row[1] in (0, 1)
    )
    sizes = Counter(row[1:] for row in split_rows)
    for label, total in Counter(row[1] for row in split_rows).items():
        for name, fraction in {"train": 0.7, "valid": 0.15, "test": 0.15}.items():
            assert abs(sizes[label, name] - fraction * total) <= 1
    assert {name for msno, _, name in split_rows if msno == "repeated"} == {
        "train",
        "valid",
        "test",
    }

    reordered_df = table(spark, "train_label", LABELS[::-1]).repartition(5)
    assert collect_sorted_rows(stratified_split(reordered_df)) == split_rows
    assert collect_sorted_rows(stratified_split(labels_df, seed=7)) != split_rows


def test_fold_sizes_differ_by_at_most_one_row_per_label(spark):
    folds_df = stratified_folds(table(spark, "train_label", LABELS), folds=3)
    sizes = Counter(collect_sorted_rows(folds_df, "is_churn", "fold"))
    assert sorted(sizes.values()) == [94, 94, 95, 107, 107, 107]


def test_with_random_key_parses_feature_json_once(spark, as_if_large):
    schema = "snapshot_id bigint, msno string, snapshot_date date, features string"
    snapshots_df = make_df(spark, schema, [(1, "repeated", AS_OF, '{"age": 30}')])
    training_df = history.build_training_rows(
        table(spark, "train_label", LABELS), snapshots_df
    )
    plan = get_physical_plan(with_random_key(training_df, ["msno", "is_churn"], seed=1))
    assert plan.count("from_json(") == 1
    # A sort samples its input first, which recomputes everything since the last shuffle.
    assert plan.index("Exchange") < plan.index("Join") < plan.index("from_json(")


def test_duplicate_rows_get_distinct_random_keys_without_partition_skew(
    spark, as_if_large
):
    duplicates_df = spark.range(400_001).selectExpr(
        "if(id < 0, null, 'repeated') AS msno"
    )
    keyed_df = with_random_key(duplicates_df, ["msno"], seed=1)
    assert keyed_df.select("lot").distinct().count() == 400_001
    partition_sizes = [
        count for _, count in keyed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_001 and max(partition_sizes) < 150_000


def test_fill_values_and_encoding_are_fitted_on_training_data(spark):
    records = [
        {"age": 1, "city": "9"},
        {"age": 2, "city": "10"},
        {"age": 3},
        {"age": 10},
        {},
    ]
    training_df = make_features_df(spark, records)
    assert fit_fill_values(training_df) == FEATURE_DEFAULTS | {"age": 2.5, "city": "10"}

    preparation = Preparation.learn(training_df)
    scoring_df = make_features_df(spark, [{"city": "9"}, {"age": 7, "city": "new"}])
    assert collect_sorted_rows(
        scoring_df.select(preparation.vector(), preparation.unseen_count())
    ) == [
        ([2.5, *[0.0] * 14, 0.0, 1.0], 2),
        ([7.0, *[0.0] * 14, 0.0, 0.0], 3),
    ]


def test_sparse_vectors_match_dense_vectors_at_high_cardinality(spark):
    training_df = make_features_df(
        spark, [{"age": n, "city": str(n), "gender": ""} for n in range(3000)]
    )
    preparation = Preparation.learn(training_df)
    scoring_df = make_features_df(
        spark, [{"city": "7", "gender": ""}, {"age": 0, "city": "new"}, {}]
    )
    for sparse, dense in (
        preparation.with_sparse_vector(scoring_df)
        .select("features", preparation.vector())
        .collect()
    ):
        assert isinstance(sparse, SparseVector) and sparse.toArray().tolist() == dense


def test_failed_stage_skips_downstream_stages(spark, warehouse):
    unlabeled_tables = {name: table(spark, name, [("a",)]) for name in RAW_TABLES}
    with pytest.raises(MissingDataError, match="no training rows"):
        run_pipeline(warehouse, unlabeled_tables, AS_OF)
    assert [warehouse.has(name) for name in (SNAPSHOT, TREES, ONLINE_STORE)] == [
        True,
        False,
        False,
    ]


def test_tuning_selects_hyperparameters_with_lowest_mean_log_loss(
    spark, data_dir, training_rows
):
    trials = queries.cross_validated_tuning(spark, data_dir).collect()
    trials_by_params = defaultdict(list)
    for row in trials:
        trials_by_params[row.max_depth, row.learning_rate_pct].append(row)
    assert sorted(trials_by_params) == [(3, 5), (3, 20), (6, 5), (6, 20)]
    assert len({(row.fold, row.row_count, row.churners) for row in trials}) == 3
    best_trials = min(
        trials_by_params.values(), key=lambda folds: sum(row.log_loss for row in folds)
    )
    assert sum(row.row_count for row in best_trials) == training_rows.count()
    assert all(row.is_best == (row in best_trials) for row in trials)
    assert np.mean([row.auc for row in best_trials]) >= 0.75


def test_logistic_coefficients_match_newtons_method(training_rows):
    constant_age_df = training_rows.withColumn("age", F.lit(0.1))
    data = (
        constant_age_df.fillna(0)
        .select("is_churn", *NUMERIC_FEATURES[1:])
        .toPandas()
        .to_numpy()
    )
    labels, values = data[:, 0], data[:, 1:]
    inputs = np.column_stack(
        [(values - values.mean(0)) / values.std(0), np.ones(len(values))]
    )
    weights = np.zeros(15)
    ridge = np.diag([0.01] * 14 + [0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * p * (1 - p)) @ inputs / len(p) + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (p - labels) / len(p) + ridge @ weights
        )

    expected = dict(zip([*NUMERIC_FEATURES, "intercept"], [0.0, *weights]))
    actual = dict(
        collect_sorted_rows(
            fit_logistic_baseline(constant_age_df), "term", "coefficient"
        )
    )
    assert actual == pytest.approx(expected, abs=0.001)


def test_logistic_baseline_requires_both_classes(training_rows):
    with pytest.raises(MissingDataError):
        fit_logistic_baseline(training_rows.where("is_churn = 1"))
