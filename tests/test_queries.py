"""Test catalog queries against their reference SQL and check their physical plans."""

import re

import pytest

from churnlens.operators.backfill import build_point_in_time_features
from churnlens.operators.snapshot import feature_snapshot
from churnlens.plans.catalog import QUERIES
from churnlens.plans.statements import load_statement, list_statement_names
from churnlens.sources.tables import read_tables
from tests.odd_tables import write_edge_case_tables
from tests.support import AS_OF, assert_matches_sql, get_physical_plan, table


@pytest.fixture(scope="module")
def odd_data_dir(data_dir, tmp_path_factory):
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_statement_names()]
)
def test_query_matches_reference_sql(spark, odd_data_dir, name):
    result_df = QUERIES[name](spark, odd_data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, load_statement(name), odd_data_dir)


def test_usage_features_use_one_scan_and_one_shuffle(spark, data_dir):
    plan = get_physical_plan(QUERIES["log_features"](spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Expand")) == (
        1,
        1,
        0,
    )


def test_snapshot_scans_each_table_once_with_column_pruning(spark, data_dir):
    plan = get_physical_plan(feature_snapshot(read_tables(spark, data_dir), AS_OF))
    assert plan.count("FileScan") == 4
    assert not re.search(
        "num_unq|registered_via|plan_list_price|actual_amount_paid", plan
    )


def test_billing_features_plan_has_no_sort(spark, data_dir):
    assert "Sort" not in get_physical_plan(
        QUERIES["transaction_features"](spark, data_dir)
    )


def test_skewed_label_key_adds_no_shuffle_for_other_keys(spark, data_dir, as_if_large):
    tables = read_tables(spark, data_dir)
    (hot_key,) = (
        tables["train_label"].join(tables["user_logs"], "msno").select("msno").first()
    )
    labels_df = tables["train_label"].union(
        table(spark, "train_label", [(hot_key, 7)] * 20_000)
    )
    baseline_df = feature_snapshot(tables, AS_OF)
    skewed_df = feature_snapshot(tables | {"train_label": labels_df}, AS_OF)
    cold_branch = re.findall(
        r"^ *:.*", get_physical_plan(skewed_df).partition("Union")[2], re.MULTILINE
    )
    indent = cold_branch[0].index(":")
    cold_shuffles = [
        line for line in cold_branch if line[indent] == ":" and "Exchange" in line
    ]
    assert len(cold_shuffles) == get_physical_plan(baseline_df).count("Exchange")

    hot_key_df = (
        baseline_df.filter(baseline_df.msno == hot_key).drop("is_churn").distinct()
    )
    added_df = skewed_df.filter("is_churn = 7").drop("is_churn")
    assert (
        added_df.count()
        == 20_000 * hot_key_df.count()
        == skewed_df.count() - baseline_df.count()
    )
    assert added_df.subtract(hot_key_df).isEmpty()


def test_date_filters_are_pushed_down(spark, data_dir):
    labels_df, _, transactions_df, logs_df = read_tables(spark, data_dir).values()
    backfill_plan = get_physical_plan(
        build_point_in_time_features(labels_df, transactions_df, logs_df, [AS_OF])
    )
    spells_plan = get_physical_plan(QUERIES["membership_spells"](spark, data_dir))
    assert "LessThanOrEqual(date,20240331)" in backfill_plan
    assert all(
        "LessThanOrEqual(transaction_date,20240331)" in plan
        for plan in (backfill_plan, spells_plan)
    )


def test_watchlist_parses_and_scores_once_without_global_sort(spark, data_dir):
    plan = get_physical_plan(QUERIES["watchlist"](spark, data_dir))
    assert (plan.count("from_json("), plan.count("ArrowEvalPython")) == (1, 1)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["scoring_frame", "latest_prediction"])
def test_latest_record_queries_apply_window_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(QUERIES[name](spark, data_dir))
    )
