"""Tests for the 18 features against hand-computed values, and for the jobs that store them."""

from datetime import date

import pytest

from churnlens.errors import InvalidInputError, MissingDataError
from churnlens.jobs.features import (
    BACKFILL,
    HISTORY,
    SNAPSHOT,
    backfill_features,
    build_snapshot,
    upsert_history,
)
from churnlens.operators.billing import billing_features, running_billing_features
from churnlens.operators.history import (
    detect_feature_changes,
    build_scoring_rows,
    build_training_rows,
)
from churnlens.operators.profile import build_profile_features
from churnlens.operators.snapshot import feature_snapshot
from churnlens.operators.usage import compute_rolling_usage, build_usage_features
from churnlens.schemas import RAW_TABLES
from tests.support import (
    AS_OF,
    assert_rows,
    make_feature_history_df,
    publish_tables,
    collect_sorted_rows,
    stopped,
    table,
    utc,
)

FEBRUARY = date(2024, 2, 29)

RAW_ROWS = {
    "train_label": [
        ("edges", 0),
        ("quiet", 1),
        ("quiet", 0),
        ("nobody", None),
        (None, 1),
    ],
    "members": [
        ("edges", 5, 10, "MALE"),
        ("edges", 13, 100, "Female"),
        ("quiet", -1, 101, " male"),
        (None, None, 9, None),
    ],
    "billing_transactions": [
        # Payment methods 9 and 10 tie, and the latest date has two rows with different expiry dates.
        ("edges", 10, 30, 1.0, 1.0, 0, 20240101, 20240131, 0),
        ("edges", 10, 30, 1.0, 1.0, 0, 20240201, 20240301, None),
        ("edges", 9, 30, 1.0, 1.0, 0, 20240301, 20240301, 1),
        ("edges", 9, 30, 1.0, 1.0, 1, 20240301, 20240430, 0),
        # No valid expiry date; one row also has an invalid transaction date and no payment method.
        ("quiet", 41, 30, 1.0, 1.0, 1, 20240301, None, None),
        ("quiet", None, 30, 1.0, 1.0, None, 20240230, 0, None),
        (None, 1, 30, 1.0, 1.0, 1, 20240301, 20250101, 1),
    ],
    "user_logs": [
        # One row on each side of every window boundary, a duplicate date and a future date.
        *(
            ("edges", day, 1, 1, 0, None, 2, 9, 100.0)
            for day in (
                20240331,
                20240331,
                20240325,
                20240324,
                20240318,
                20240317,
                20240302,
            )
        ),
        ("edges", 20240301, 1, 1, 1, 1, 1, 1, 1.0),
        ("edges", 20240402, 1, 1, 1, 1, 1, 1, 1.0),
        ("quiet", 20240320, None, None, None, None, None, None, 50.0),
        ("quiet", 20240110, 1, 1, 1, 1, 1, 1, 1.0),
        ("undated", 2024031, 1, 1, 1, 1, 1, 1, 1.0),
        (None, 20240331, 1, 1, 1, 1, 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: table(spark, name, rows) for name, rows in RAW_ROWS.items()}


def test_profile_features_validate_age_and_gender(raw):
    assert_rows(
        build_profile_features(raw["members"]),
        [
            ("edges", "5", 10.0, "male"),
            ("edges", "13", 100.0, "female"),
            ("quiet", "-1", None, "unknown"),
            (None, "unknown", None, "unknown"),
        ],
    )


@pytest.mark.parametrize("features", [billing_features, running_billing_features])
def test_billing_features_handle_ties_and_invalid_dates(raw, features):
    assert_rows(
        features(raw["billing_transactions"], AS_OF),
        [("edges", 4.0, 4.0, 1.0, "9", 1.0), ("quiet", 2.0, 1.0, 0.0, "unknown", 0.0)],
    )


def test_usage_window_bounds_are_inclusive(raw):
    assert_rows(
        build_usage_features(raw["user_logs"], AS_OF),
        [
            ("edges", 2.0, 4.0, 6.0, 7.0, 7.0, 14.0, 700.0, 0.5, -0.5, -2.0),
            ("quiet", 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 50.0, 0.0, 1.0, 11.0),
            ("undated", *[0.0] * 9, None),
        ],
    )


def test_large_track_counts_do_not_overflow(spark):
    logs_df = table(spark, "user_logs", [("a", 20240331, *[2**31 - 1] * 6, 1.0)] * 2)
    assert_rows(
        build_usage_features(logs_df, AS_OF).select("completion_ratio_30d"), [(0.2,)]
    )


def test_rolling_features_match_point_in_time_values(raw):
    rolling_df = compute_rolling_usage(raw["user_logs"]).filter(
        "listen_date = '2024-03-31'"
    )
    assert_rows(rolling_df, [("edges", AS_OF, 2.0, 4.0, 6.0, 700.0, 0.5, -0.5, 6)])


def test_snapshot_fans_out_duplicate_keys_and_fills_defaults(raw):
    columns = (
        "msno",
        "is_churn",
        "age",
        "dominant_payment_method",
        "days_since_last_listen",
    )
    assert_rows(
        feature_snapshot(raw, AS_OF).select(*columns),
        [
            ("edges", 0, 10.0, "9", -2.0),
            ("edges", 0, 100.0, "9", -2.0),
            ("quiet", 0, 0.0, "unknown", 11.0),
            ("quiet", 1, 0.0, "unknown", 11.0),
            ("nobody", None, 0.0, "unknown", 0.0),
            (None, 1, 0.0, "unknown", 0.0),
        ],
    )


def test_snapshot_date_defaults_to_latest_input_date(warehouse, raw):
    build_snapshot(warehouse, raw, AS_OF)
    report = build_snapshot(warehouse, raw).report()
    assert report == {"rows_written": 6, "snapshot_date": date(2025, 1, 1)}
    assert (
        collect_sorted_rows(warehouse.read(SNAPSHOT), "snapshot_date")
        == [(date(2025, 1, 1),)] * 6
    )


def test_snapshot_fails_without_any_valid_date(spark, warehouse):
    undated_tables = {name: table(spark, name, [("a",)]) for name in RAW_TABLES}
    with pytest.raises(MissingDataError):
        build_snapshot(warehouse, undated_tables)
    assert not warehouse.has(SNAPSHOT)


def test_backfill_excludes_future_rows_and_overwrites_only_requested_dates(
    spark, warehouse, raw
):
    columns = ("msno", "snapshot_date", "transaction_count", "days_since_last_listen")
    february_rows = [("edges", FEBRUARY, 2.0, 0.0), ("quiet", FEBRUARY, 0.0, 50.0)]
    february_rows.append(("nobody", FEBRUARY, 0.0, 0.0))
    march_rows = [
        ("edges", AS_OF, 4.0, 0.0),
        ("quiet", AS_OF, 1.0, 11.0),
        ("nobody", AS_OF, 0.0, 0.0),
    ]
    backfill_df = backfill_features(warehouse, raw, [AS_OF, FEBRUARY])
    assert_rows(backfill_df.select(*columns), february_rows + march_rows)

    single_label_tables = {
        **raw,
        "train_label": table(spark, "train_label", [("edges", 0)]),
    }
    backfill_features(warehouse, single_label_tables, [AS_OF])
    assert_rows(
        warehouse.read(BACKFILL).select(*columns), february_rows + march_rows[:1]
    )


def test_backfill_requires_at_least_one_date(warehouse, raw):
    with pytest.raises(InvalidInputError):
        backfill_features(warehouse, raw, [])


def test_history_upsert_preserves_ids_and_is_atomic_and_idempotent(warehouse, raw):
    existing_rows = [(7, "edges", AS_OF, "{}"), (2**63 - 1, "edges", FEBRUARY, "{}")]
    publish_tables(warehouse, feature_snapshots=existing_rows)
    snapshot_df = build_snapshot(warehouse, raw, AS_OF).rows
    now = utc(2024, 4, 8)
    with stopped():
        upsert_history(warehouse, snapshot_df, now)
    assert warehouse.read(HISTORY).count() == 2

    merged_rows = upsert_history(warehouse, snapshot_df, now).collect()
    assert sorted(row.action for row in merged_rows) == [
        "inserted",
        "inserted",
        "kept",
        "updated",
    ]
    assert len({row.snapshot_id for row in merged_rows}) == 4
    (updated_row,) = (row for row in merged_rows if row.action == "updated")
    assert updated_row.snapshot_id == 7 and updated_row.features.startswith(
        '{"age":100.0,'
    )

    rows_before_rerun = collect_sorted_rows(warehouse.read(HISTORY))
    upsert_history(warehouse, snapshot_df, now)
    assert collect_sorted_rows(warehouse.read(HISTORY)) == rows_before_rerun


def test_missing_features_are_not_forward_filled(spark):
    history_df = make_feature_history_df(
        spark, ("a", FEBRUARY, {"age": 30, "city": "1"}), ("a", AS_OF, {})
    )
    labels_df = table(
        spark, "train_label", [("a", 1), ("a", 0), ("a", 2), ("A", 1), (None, 1)]
    )
    assert collect_sorted_rows(build_scoring_rows(history_df), "age", "city") == [
        (0.0, "unknown")
    ]
    assert collect_sorted_rows(
        build_training_rows(labels_df, history_df), "is_churn", "age", "city"
    ) == [
        (0, None, "unknown"),
        (1, None, "unknown"),
    ]


def test_scoring_and_training_require_feature_history(spark, raw):
    with pytest.raises(MissingDataError):
        build_scoring_rows(make_feature_history_df(spark))
    with pytest.raises(MissingDataError):
        build_training_rows(raw["train_label"], make_feature_history_df(spark))


def test_change_detection_ignores_number_formatting(spark):
    history_df = make_feature_history_df(
        spark,
        (
            "a",
            date(2023, 11, 30),
            {"age": 3, "latest_is_auto_renew": 1, "city": 5, "gender": ""},
        ),
        (
            "a",
            AS_OF,
            {"city": "5", "latest_is_auto_renew": "0", "age": "3.0", "extra": 1},
        ),
    )
    changed_features = ["latest_is_auto_renew", "gender"]
    assert_rows(
        detect_feature_changes(history_df),
        [("a", AS_OF, date(2023, 11, 30), changed_features, None, True)],
    )
