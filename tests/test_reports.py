"""Test the risk, membership, listener and data quality reports."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.models.segments import listener_segments
from churnlens.operators.audience import active_listeners
from churnlens.operators.constraints import (
    WAREHOUSE_CONSTRAINTS,
    count_constraint_violations,
)
from churnlens.operators.membership import (
    compute_cohort_retention,
    membership_spells,
    compute_monthly_flow,
    estimate_survival_curve,
)
from churnlens.operators.reporting import risk_overview, segment_distribution
from churnlens.plans.catalog import QUERIES
from churnlens.plans.statements import load_statement
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_rows,
    make_df,
    run_sql,
    table,
)

USAGE_SCHEMA = (
    "msno string, listen_days_7d double, listen_days_30d double, completion_ratio_30d double,"
    " num_100_30d double"
)


def make_transaction(msno, transaction_date, expiry_date, is_cancel=0):
    return msno, 1, 30, 1.0, 1.0, 1, transaction_date, expiry_date, is_cancel


@pytest.fixture(scope="module")
def spells(spark):
    transactions = [
        make_transaction("steady", 20240101, 20240131),
        make_transaction("steady", 20240301, 20240301),
        make_transaction("returning", 20240101, 20240110),
        make_transaction("returning", 20240101, 20240130),
        make_transaction("returning", 20240201, 20240229, is_cancel=1),
        make_transaction("returning", 20240301, 20240331),
        make_transaction("ignored", 20240301, 20240229),
    ]
    return membership_spells(table(spark, "billing_transactions", transactions), AS_OF)


def test_retention_report_sections_match_reference_sql(spark, tiny_data_dir):
    report_df = QUERIES["retention_report"](spark, tiny_data_dir).checkpoint()
    sections = {
        "portfolio_kpis": report_df.select(report_df.columns[2:10]),
        "risk_overview": report_df.select(F.inline("risk_overview")),
        "behavior_flags": report_df.select(F.inline("behavior_flags")),
        "segment_distribution": report_df.select(F.inline("segments")),
        "watchlist": report_df.select(F.inline("watchlist")).drop("short_id"),
    }
    for name, section_df in sections.items():
        assert_matches_sql(section_df, load_statement(name), tiny_data_dir)
    row = report_df.first()
    assert [entry.risk_rank for entry in row.watchlist] == list(range(1, 16))
    assert (
        dict(row.summary_cards)["avg_churn_probability"]
        == f"{row.avg_churn_probability:.2%}"
    )


def test_risk_summary_includes_empty_bands(spark):
    scored_df = make_df(spark, "risk_band string", [("high",)] + [("low",)] * 31)
    assert_rows(
        risk_overview(scored_df),
        [
            ("high", "High risk", 1, 3.12),
            ("medium", "Watch", 0, 0.0),
            ("low", "Stable", 31, 96.88),
        ],
    )


def test_segment_shares_are_relative_to_top_n_groups(spark):
    genders = ["", "unknown", None, "male", "male", "Male", "female"]
    schema = "gender string, city string, dominant_payment_method string"
    assert_rows(
        segment_distribution(
            make_df(spark, schema, [(value,) for value in genders]), {"gender": 3}
        ),
        [
            ("gender", 1, "unknown", "Not known", 3, 50.0),
            ("gender", 2, "male", "Male", 2, 33.33),
            ("gender", 3, "Male", "Male", 1, 16.67),
        ],
    )


def test_gap_over_thirty_days_ends_spell(spells):
    assert_rows(
        spells,
        [
            ("steady", 1, date(2024, 1, 1), date(2024, 3, 1), 2, False),
            ("returning", 1, date(2024, 1, 1), date(2024, 1, 30), 2, True),
            ("returning", 2, date(2024, 3, 1), AS_OF, 1, False),
        ],
    )


def test_monthly_opening_count_equals_previous_closing_count(spells):
    assert_rows(
        compute_monthly_flow(spells, date(2023, 12, 1), AS_OF),
        [
            (date(2023, 12, 1), 0, 0, 0, 0, 0, None),
            (date(2024, 1, 1), 0, 2, 0, 1, 1, None),
            (date(2024, 2, 1), 1, 0, 0, 0, 1, 0.0),
            (date(2024, 3, 1), 1, 0, 1, 0, 2, 0.0),
        ],
    )


def test_cohort_retention_counts_spells_active_at_month_end(spells):
    expected = [(date(2024, 1, 1), months, 2, 1, 0.5) for months in range(3)]
    assert_rows(compute_cohort_retention(spells, AS_OF), expected)


def test_survival_curve_censors_open_spells_when_churn_is_unobservable(spells):
    expected = [(False, 29, 1, 0, 2, 0.5), (False, 59, 0, 1, 1, 0.5)]
    assert_rows(estimate_survival_curve(spells, AS_OF), expected)


def test_listener_becomes_inactive_after_exactly_thirty_days(spark):
    listens = [
        ("a", 19691215),
        ("a", 19691215),
        ("b", 19700113),
        ("", 19700114),
        (None, 19700115),
    ]
    assert_rows(
        active_listeners(table(spark, "user_logs", listens)),
        [
            (date(1969, 12, 15), 1, 1, 1, 0),
            (date(1970, 1, 13), 1, 1, 2, 0),
            (date(1970, 1, 14), 1, 2, 2, 1),
        ],
    )


def test_counts_violations_for_each_constraint_type(spark):
    rows_by_table = {
        "members": [
            ("a",),
            ("a",),
            ("a",),
            (None,),
            (None,),
            ("😀" * 255, 1, 1, " " * 21),
        ],
        "prediction_log": [(1, "a")],
        "label_feedback": [(1, 1, "a"), (2, 9, "a"), (3, 9, "x" * 256), (4, None, "a")],
    }
    tables = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    constraints = {
        name: WAREHOUSE_CONSTRAINTS[name] for name in ("members", "label_feedback")
    }
    violations = {
        row[:3]: row.violations
        for row in count_constraint_violations(tables, constraints).collect()
    }
    assert violations.items() >= {
        (("members", "not_null", "msno"), 2),
        (("members", "unique", "msno"), 2),
        (("members", "max_length", "msno"), 0),
        (("members", "max_length", "gender"), 1),
        (("label_feedback", "max_length", "msno"), 1),
        (("label_feedback", "foreign_key", "prediction_id"), 2),
    }


def test_listener_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    usage_pdf = (
        run_sql(load_statement("log_features"), data_dir)
        .to_pandas()
        .query("listen_days_30d > 0")
    )
    result_pdf = QUERIES["listener_segments"](spark, data_dir).toPandas()
    joined_pdf = result_pdf.merge(
        usage_pdf, on=["msno", "listen_days_30d"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(usage_pdf) == len(result_pdf)

    features_pdf = joined_pdf[
        ["listen_days_7d", "listen_days_30d", "completion_ratio_30d"]
    ]
    points = np.column_stack([features_pdf, np.log1p(joined_pdf.num_100_30d.clip(0))])
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[joined_pdf.segment == segment].mean(0) for segment in range(1, 7)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[
        np.arange(len(joined_pdf)), joined_pdf.segment - 1
    ]
    np.testing.assert_allclose(
        joined_pdf.squared_distance, assigned_sq_distances, atol=1e-9
    )
    assert assigned_sq_distances.mean() <= 1.3
    assert (assigned_sq_distances <= sq_distances.min(1)).mean() >= 0.98


@pytest.mark.parametrize("distinct_points", [0, 3])
def test_small_input_yields_one_cluster_per_distinct_point(spark, distinct_points):
    rows = [
        (f"{n} {suffix}", 1, 1 + n, 0.5, 9)
        for n in range(distinct_points)
        for suffix in "ab"
    ]
    assignments = listener_segments(
        make_df(spark, USAGE_SCHEMA, rows), starts=1
    ).collect()
    assert len(assignments) == len(rows)
    assert len({row.segment for row in assignments}) == distinct_points
    assert all(row.squared_distance == 0 for row in assignments)
