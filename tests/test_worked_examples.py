"""Tests for catalog queries on small synthetic datasets with hand-computed expected results."""

import json
import math
from datetime import date

import pytest

from churnlens.errors import MissingDataError
from churnlens.models.registry import load_published_model
from churnlens.models.trees import Node
from churnlens.plans.catalog import QUERIES
from churnlens.schemas import RAW_TABLES, TABLES
from tests.support import (
    AS_OF,
    write_input_file,
    assert_rows,
    collect_sorted_rows,
    stopped,
    utc,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def make_leaf(probability):
    return Node(leaf_value=math.log(probability / (1 - probability)))


# The production model scores 0.9 for age < 20, 0.5 for age < 40, else 0.2; version 1 always scores 0.45.
AGE_TREE = [
    Node("age", 20.0),
    make_leaf(0.9),
    Node("age", 40.0),
    None,
    None,
    make_leaf(0.5),
    make_leaf(0.2),
]
TREES = [(1, 1, [make_leaf(0.45)]), (2, 1, AGE_TREE)]
SUBSCRIBERS = {
    "a": {
        "age": 19,
        "city": "1",
        "gender": "male",
        "had_cancel": 1,
        "service_months": 3.125,
    },
    "b": {"engagement_drop_ratio": 0.5, "listen_days_30d": 1, "city": ""},
    "c": {
        "age": 20,
        "city": "1",
        "latest_is_auto_renew": 1,
        "engagement_drop_ratio": 0.49,
    },
    "d": {"age": 40, "city": "2", "listen_days_30d": 9},
}


def make_feature_document(snapshot_id, msno, day, features, created_at=None):
    return snapshot_id, msno, day, json.dumps(features), None, created_at


def make_transaction(
    msno, day, expiry_date, cancels=0, paid=100.0, list_price=100.0, days=30, method=1
):
    return msno, method, days, list_price, paid, 0, day, expiry_date, cancels


def make_user_log(msno, day, total_secs=60.0):
    return {"msno": msno, "date": day, "total_secs": total_secs}


def make_prediction(prediction_id, msno, score, created_at, day=FEBRUARY):
    return prediction_id, msno, day, score, int(score >= 0.5), "1", None, created_at


def make_delivery(delivery_id, target_table, day, *records):
    return (
        delivery_id,
        target_table,
        utc(2024, 4, day),
        "\n".join([",".join(RAW_TABLES[target_table]), *records]),
    )


@pytest.fixture
def query_on(spark, tmp_path):
    """Return a factory that writes the input tables and returns a query runner.

    Tables default to empty, except for the model trees and subscriber feature snapshots.
    """

    def make_query_runner(**tables):
        snapshots = [
            make_feature_document(ord(msno), msno, FEBRUARY, features)
            for msno, features in SUBSCRIBERS.items()
        ]
        tables = {"model_trees": TREES, "feature_snapshots": snapshots} | tables
        for name in TABLES:
            write_input_file(
                tmp_path / "tables" / f"{name}.parquet", name, tables.get(name, [])
            )
        return lambda name, **options: QUERIES[name](
            spark, str(tmp_path / "tables"), **options
        )

    return make_query_runner


def test_reports_on_scored_subscribers(query_on):
    run_query = query_on()
    assert [tuple(row)[1:] for row in run_query("behavior_flags").collect()] == [
        (2, 50.0),
        (1, 25.0),
        (1, 25.0),
    ]
    assert_rows(
        run_query("portfolio_kpis"), [(FEBRUARY, 4, 0.625, 26.33, 1, 50.0, 50.0, 25.0)]
    )
    assert_rows(
        run_query("watchlist", size=3).select(
            "risk_rank", "msno", "risk_band", "service_months"
        ),
        [(1, "a", "high", 3.12), (2, "b", "high", 0.0), (3, "c", "medium", 0.0)],
    )
    assert_rows(
        run_query("risk_by_segment").filter("dimension = 'city'").drop("dimension"),
        [("1", 2, 1.4, 1, 50.0), ("2", 1, 0.2, 0, 0.0), ("unknown", 1, 0.9, 1, 100.0)],
    )
    assert_rows(
        run_query("model_version_comparison"),
        [
            (1, "medium", "high", 2, 2, 0.45, 0.45),
            (1, "medium", "medium", 1, 1, 0.05, 0.05),
            (1, "medium", "low", 1, 0, 0.25, 0.25),
        ],
    )


def test_trial_model_does_not_affect_production_model(query_on, warehouse):
    scores_df = query_on()("named_model_registry", warehouse=warehouse).filter(
        "msno = 'a'"
    )
    assert_rows(scores_df, [("churn", "a", 2, [1], 0.9), ("trial", "a", 2, [1], 0.45)])
    with pytest.raises(MissingDataError):
        load_published_model(warehouse, "Trial")


def test_cancellations_move_memberships_into_and_out_of_expiry_window(query_on):
    transactions = [
        *(
            make_transaction("a", 20240310, 20240410),
            make_transaction("a", 20240315, 20240315, cancels=1),
        ),
        *(
            make_transaction("b", 20240301, 20250301),
            make_transaction("b", 20240301, 20240430, cancels=1),
        ),
        *(
            make_transaction("c", 20240301, 20240331),
            make_transaction("c", 20240302, 0),
            make_transaction("c", 20240401, 20240601),
        ),
        make_transaction("d", 20240310, 20240410),
    ]
    assert_rows(
        query_on(billing_transactions=transactions)("expiring_at_risk"),
        [
            ("b", 0.9, "high", False, date(2024, 4, 30), 30),
            ("c", 0.5, "medium", True, AS_OF, 0),
        ],
    )


def test_revenue_includes_null_msno_and_revenue_at_risk_uses_latest_payment(query_on):
    transactions = [
        *(
            make_transaction("a", 20240301, 0),
            make_transaction("a", 20240331, 0, paid=60.0, days=90),
        ),
        *(
            make_transaction("a", 20240331, 0, cancels=1),
            make_transaction("a", 20240401, 0),
        ),
        *(
            make_transaction(None, 20240305, 0),
            make_transaction("b", 20240229, 0, paid=-30.0),
            make_transaction("c", 20240230, 0),
        ),
    ]
    run_query = query_on(billing_transactions=transactions)
    assert_rows(
        run_query("monthly_revenue"),
        [
            (date(2024, 2, 1), 0, 0, 0, 0.0, 0.0, 30.0, None),
            (date(2024, 3, 1), 1, 3, 1, 260.0, 40.0, 0.0, 260.0),
        ],
    )
    assert_rows(
        run_query("revenue_at_risk"),
        [
            ("high", 2, 1, 20.0, 18.0),
            ("medium", 1, 0, 0.0, 0.0),
            ("low", 1, 0, 0.0, 0.0),
        ],
    )


def test_renewal_counts_through_last_day_of_grace_period(query_on):
    transactions = [
        *(make_transaction(msno, 20240110, 20240210) for msno in "abcd"),
        *(
            make_transaction("a", 20240311, 20240411),
            make_transaction("b", 20240312, 20240412),
        ),
        *(
            make_transaction("c", 20240201, 20240210),
            make_transaction("c", 20240202, 20240601, cancels=1),
        ),
        make_transaction("d", 20240131, 20240301),
        *(
            make_transaction("e", 20240131, 20240301),
            make_transaction("e", 20240131, 20240229, cancels=2),
        ),
    ]
    expiry_date = date(2024, 2, 10)
    assert_rows(
        query_on(billing_transactions=transactions * 2)("churn_labels_from_billing"),
        [
            ("a", JANUARY, expiry_date, date(2024, 3, 11), 0),
            ("b", JANUARY, expiry_date, None, 1),
            ("c", JANUARY, expiry_date, None, 1),
            ("e", JANUARY, FEBRUARY, None, 1),
        ],
    )


def test_raw_table_quality_checks(query_on):
    run_query = query_on(
        train_label=[("a", 1), ("a", 0), ("b", 1), ("b", 1), (None, 2)],
        members=[
            ("a", 5, 100, "MALE", 1, 20200101),
            ("z", None, 101, " male", 1, 20200230),
        ],
        billing_transactions=[
            make_transaction("a", 20240229, 20240228),
            make_transaction("a", 0, 20240401, method=2),
        ],
        user_logs=[
            make_user_log("a", 20240301, 86_400.0),
            make_user_log("A", 20240401, -1.0),
        ],
    )
    assert_rows(
        run_query("raw_quality_report").filter("row_count > 0"),
        [
            ("train_label", "repeated_row", 1, 0.2),
            *(("train_label", issue, 1, 0.2) for issue in ("null_msno", "bad_label")),
            ("train_label", "conflicting_label", 2, 0.4),
            *(
                ("members", issue, 1, 0.5)
                for issue in ("bad_date", "bad_age", "bad_gender")
            ),
            ("billing_transactions", "bad_date", 1, 0.5),
            ("billing_transactions", "expiry_before_transaction", 1, 0.5),
            *(("user_logs", issue, 1, 0.5) for issue in ("future_date", "bad_seconds")),
        ],
    )
    assert_rows(
        run_query("subscriber_coverage"),
        [
            (*(flag == "y" for flag in flags), 1)
            for flags in ("yyyy", "ynnn", "nynn", "nnny")
        ],
    )
    assert_rows(
        run_query("label_member_preview", rows=3),
        [("a", 0, 5), ("a", 1, 5), ("b", 1, None)],
    )
    assert_rows(
        run_query("keyed_layout"),
        [
            ("a", 2, FEBRUARY, FEBRUARY, 1, date(2024, 3, 1), date(2024, 3, 1)),
            ("A", 0, None, None, 1, date(2024, 4, 1), date(2024, 4, 1)),
        ],
    )
    assert_rows(
        run_query("segment_churn_rates").filter(
            "gender = 'all' AND dominant_payment_method = 'all'"
        ),
        [
            ("5", "all", "all", 2, 1, 0.5),
            ("unknown", "all", "all", 2, 2, 1.0),
            ("all", "all", "all", 4, 3, 0.75),
        ],
    )
    snapshot_df = run_query("point_in_time_snapshot").filter("msno = 'a'")
    assert (
        collect_sorted_rows(snapshot_df, "transaction_count", "days_since_last_listen")
        == [(1.0, 0.0)] * 2
    )


def test_online_store_lookup_audit_skew_and_publish(query_on):
    records = {
        "a": {
            "snapshot_date": "2024-02-29",
            "age": "21.5",
            "city": "1",
            "had_cancel": "x",
        },
        "b": {"snapshot_date": "2024-02-28"},
        "c": {"snapshot_date": "soon"},
        "d": {},
        "gone": {"snapshot_date": "2024-01-31"},
    }
    run_query = query_on(
        online_features=[
            (f"churn:features:{msno}", fields) for msno, fields in records.items()
        ],
        train_label=[("a", 0), ("a", 1), ("b", 0), ("d", 0), (None, 0)],
    )
    assert_rows(
        run_query("feature_lookup").select(
            "msno", "found", "age", "had_cancel", "city"
        ),
        [
            ("a", True, 21.5, None, "1"),
            ("b", True, 0.0, 0.0, "unknown"),
            ("d", False, *[None] * 3),
        ],
    )
    assert_rows(
        run_query("online_store_audit"),
        [
            ("a", FEBRUARY, FEBRUARY, "current", 0),
            ("b", FEBRUARY, date(2024, 2, 28), "stale", 1),
            ("c", FEBRUARY, None, "undated", None),
            ("d", FEBRUARY, None, "missing", None),
            ("gone", None, JANUARY, "orphan", None),
        ],
    )
    assert_rows(
        run_query("online_offline_skew").filter("unreadable + mismatches > 0"),
        [
            ("age", 1, 0, 1, 2.5),
            ("service_months", 1, 0, 1, 3.125),
            ("had_cancel", 1, 1, 0, None),
            ("gender", 1, 0, 1, None),
        ],
    )
    published_df = run_query("external_store_publish").filter(
        "store_key RLIKE ':(a|gone)$'"
    )
    assert_rows(
        published_df.select("store_key", "field_count", "snapshot_date", "age"),
        [
            ("churn:features:a", 19, "2024-02-29", 19.0),
            ("trial:features:a", 19, "2024-02-29", 19.0),
            ("churn:features:gone", 1, "2024-01-31", None),
        ],
    )


def test_prediction_log_queries(query_on):
    earlier_ts = utc(2024, 2, 1)
    later_ts = utc(2024, 3, 1, 23)
    run_query = query_on(
        feature_snapshots=[
            make_feature_document(1, "a", JANUARY, {"gender": "male"}, earlier_ts),
            make_feature_document(
                2, "a", FEBRUARY, {"gender": "male"}, utc(2024, 3, 2)
            ),
        ],
        prediction_log=[
            make_prediction(1, "a", 0.4, earlier_ts, JANUARY),
            make_prediction(2, "a", 0.9, later_ts),
            make_prediction(3, "a", 0.7, later_ts),
            make_prediction(4, "b", 0.5, later_ts),
            make_prediction(5, "b", 1.5, earlier_ts),
        ],
        label_feedback=[(n, n, "a", FEBRUARY, int(n in (3, 4))) for n in range(1, 6)],
    )
    columns = ("prediction_id", "previous_probability", "prediction_count")
    assert collect_sorted_rows(run_query("latest_prediction"), *columns) == [
        (3, 0.9, 3),
        (4, 1.5, 2),
    ]
    assert_rows(
        run_query("risk_band_migration"),
        [
            (JANUARY, "new", "low", 1, 1.0),
            (FEBRUARY, "low", "medium", 1, 1.0),
            (FEBRUARY, "new", "medium", 1, 1.0),
        ],
    )
    assert_rows(
        run_query("features_at_prediction"),
        [
            (1, 1, JANUARY, 1, True),
            *((prediction_id, 1, JANUARY, 30, False) for prediction_id in (2, 3)),
            *((prediction_id, None, None, None, False) for prediction_id in (4, 5)),
        ],
    )
    gender_metrics_df = run_query("segment_model_quality").filter(
        "dimension = 'gender'"
    )
    assert_rows(
        gender_metrics_df.select("segment", "auc", "log_loss"),
        [("male", 0.5, -math.log(0.6 * 0.1 * 0.7) / 3), ("unknown", None, math.log(2))],
    )


def test_null_rules_are_applied_per_table(query_on):
    deliveries = [
        make_delivery(1, "train_label", 1, '"",""', "NA,1"),
        make_delivery(2, "train_label", 1, "a,NA"),
        make_delivery(3, "members", 1, '"","",7,"",,20240230'),
        make_delivery(4, "billing_transactions", 1, '"null",NA,"N/A",1e30,None,,1,1,1'),
        make_delivery(5, "billing_transactions", 1, 'a,"",1,1,1,1,1,1,1'),
    ]
    totals_df = query_on(csv_deliveries=deliveries)("manifest_null_rules")
    assert totals_df.count() == 26
    assert_rows(
        totals_df.filter(
            "column_name IN ('msno', 'city', 'gender', 'plan_list_price')"
        ),
        [
            ("train_label", "msno", 1, 2, 1, 2.0),
            ("members", "msno", 0, 1, 0, 0.0),
            ("members", "city", 0, 1, 1, 0.0),
            ("members", "gender", 0, 1, 0, 0.0),
            ("billing_transactions", "msno", 1, 1, 1, 0.0),
            ("billing_transactions", "plan_list_price", 1, 1, 0, 1e30),
            ("user_logs", "msno", 0, 0, 0, 0.0),
        ],
    )


def test_daily_scoring_matches_fresh_run_after_prior_run_and_interruption(
    query_on, warehouse
):
    run_query = query_on(
        members=[("a", 1, 50)],
        billing_transactions=[
            make_transaction("b", 20240301, 20240401),
            make_transaction(None, 20240301, 20240401),
        ],
        csv_deliveries=[
            make_delivery(1, "members", 7, "a,2,30"),
            *(make_delivery(n, "billing_transactions", n, "b") for n in (2, 3)),
            make_delivery(4, "user_logs", 1, "c,20240401"),
            make_delivery(5, "user_logs", 1, "refused,20240401,many"),
            make_delivery(6, "user_logs", 8, "too late,20240401"),
        ],
    )
    run_query("daily_scoring_run", run_date=date(2024, 4, 2), warehouse=warehouse)
    with stopped(just_after_publishing=True):
        run_query("daily_scoring_run", warehouse=warehouse)
    scores_df = run_query("daily_scoring_run", warehouse=warehouse)
    assert_rows(
        scores_df.select(
            "msno", "age", "transaction_count", "listen_days_7d", "churn_probability"
        ),
        [
            ("a", 30.0, 0.0, 0.0, 0.5),
            ("b", 0.0, 3.0, 0.0, 0.9),
            ("c", 0.0, 0.0, 1.0, 0.9),
        ],
    )
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        run_query("daily_scoring_run")
    )
    assert warehouse.read("daily_scores").count() == 6
    assert collect_sorted_rows(warehouse.read("delivery_quarantine"), "reason") == [
        ("bad_records",)
    ]
