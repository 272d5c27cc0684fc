"""Test quality, calibration and drift against brute force, and sketches against error bounds."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from churnlens.jobs.summaries import summarise_listeners
from churnlens.operators.calibration import (
    POOLS_PER_BLOCK,
    build_calibration_table,
    fit_isotonic_calibration,
)
from churnlens.operators.drift import compute_feature_drift, compute_score_drift
from churnlens.operators.evaluation import (
    compute_lift_by_decile,
    compute_ranking_metrics,
    sweep_thresholds,
)
from churnlens.operators.predictions import join_prediction_outcomes
from churnlens.operators.sketches import summarize_daily_scores, find_heavy_hitters
from churnlens.plans.catalog import QUERIES
from churnlens.plans.statements import load_statement
from tests.support import (
    AS_OF,
    assert_rows,
    make_feature_history_df,
    make_df,
    mean_log_loss,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    table,
)

JANUARY = date(2024, 1, 31)

_rng = random.Random(4)
SCORES = [
    _rng.choice([0.5, _rng.randrange(101) / 100, _rng.random()]) for _ in range(300)
]
LABELLED_SCORES = [(score, int(_rng.random() < score)) for score in SCORES] + [
    (0.0, 1),
    (1.0, 0),
]


def make_labelled_predictions_df(spark, **versions):
    rows = [
        (name, n, *pair)
        for name, pairs in versions.items()
        for n, pair in enumerate(pairs)
    ]
    schema = (
        "version string, prediction_id bigint, churn_probability double, outcome int"
    )
    return make_df(spark, schema, rows)


def test_valid_predictions_join_only_latest_linked_feedback(spark):
    scores = {1: 0.2, 2: 0.2, 3: 1.5, 4: math.nan, 5: 0.2}
    log_df = table(
        spark, "prediction_log", [(n, "a", AS_OF, score) for n, score in scores.items()]
    )
    outcomes = [(1, 0), (1, 1), (2, 1), (2, -1), (3, 1), (4, 1), (None, 1)]
    feedback = [
        (n, prediction_id, "a", AS_OF, outcome)
        for n, (prediction_id, outcome) in enumerate(outcomes)
    ]
    result_df = join_prediction_outcomes(
        log_df, table(spark, "label_feedback", feedback)
    )
    assert collect_sorted_rows(result_df, "prediction_id", "outcome") == [(1, 1)]


def test_auc_matches_pairwise_reference(spark, as_if_large):
    metrics_df = compute_ranking_metrics(
        make_labelled_predictions_df(spark, mixed=LABELLED_SCORES, loyal=[(0.5, 0)]),
        ["version"],
    )
    assert_rows(
        metrics_df.select("version", "auc", "log_loss"),
        [
            ("mixed", pairwise_auc(LABELLED_SCORES), mean_log_loss(LABELLED_SCORES)),
            ("loyal", None, math.log(2)),
        ],
    )


def test_thresholds_and_bin_lower_bounds_are_inclusive(spark):
    boundary_scores = [(percent / 100, 1) for percent in range(101)]
    sweep_df = sweep_thresholds(
        make_labelled_predictions_df(spark, only=boundary_scores), ["version"]
    )
    assert dict(collect_sorted_rows(sweep_df, "threshold_pct", "false_negatives")) == {
        n: n for n in range(101)
    }
    bins_df = build_calibration_table(
        make_labelled_predictions_df(spark, only=boundary_scores), ["version"]
    )
    assert dict(collect_sorted_rows(bins_df, "bin", "predictions")) == dict.fromkeys(
        range(9), 10
    ) | {9: 11}


def test_lift_skips_empty_deciles_and_is_null_without_churners(spark):
    predictions_df = make_labelled_predictions_df(
        spark, few=[(0.9, 0), (0.9, 1), (0.1, 0)], loyal=[(0.5, 0)]
    )
    assert_rows(
        compute_lift_by_decile(predictions_df, ["version"]).select(
            "version", "decile", "lift", "cumulative_gain"
        ),
        [
            ("few", 1, 0.0, 0.0),
            ("few", 4, 3.0, 1.0),
            ("few", 7, 0.0, 1.0),
            ("loyal", 1, None, None),
        ],
    )


@pytest.mark.parametrize("block_size", [POOLS_PER_BLOCK, 6])
def test_isotonic_calibration_matches_max_min_formula(spark, as_if_large, block_size):
    versions = {
        "noisy": LABELLED_SCORES,
        "reversed": [(score, int(score < 0.3)) for score in SCORES],
    }
    expected = []
    for name, pairs in versions.items():
        scores = sorted({score for score, _ in pairs})
        cum_rows = [
            0,
            *(sum(score <= cutoff for score, _ in pairs) for cutoff in scores),
        ]
        cum_churners = [
            0,
            *(sum(y for score, y in pairs if score <= cutoff) for cutoff in scores),
        ]
        for i, score in enumerate(scores):
            ends = range(i + 1, len(cum_rows))
            rate = max(
                min(
                    (cum_churners[end] - cum_churners[start])
                    / (cum_rows[end] - cum_rows[start])
                    for end in ends
                )
                for start in range(i + 1)
            )
            counts = (
                cum_rows[i + 1] - cum_rows[i],
                cum_churners[i + 1] - cum_churners[i],
            )
            expected.append((name, score, *counts, rate))
    assert_rows(
        fit_isotonic_calibration(
            make_labelled_predictions_df(spark, **versions), ["version"], block_size
        ),
        expected,
    )


def test_score_drift_matches_ks_statistic(spark, as_if_large):
    scores_by_date = {
        JANUARY: SCORES[:100],
        AS_OF: [score**2 for score in SCORES[100:]],
    }
    log_rows = [
        (0, "a", day, score)
        for day, scores in scores_by_date.items()
        for score in [*scores, 2.0]
    ]

    def compute_ecdf_gap(cutoff):
        before, after = (
            sum(s <= cutoff for s in scores) / len(scores)
            for scores in scores_by_date.values()
        )
        return abs(after - before)

    ks_statistic = max(map(compute_ecdf_gap, itertools.chain(*scores_by_date.values())))
    drift_df = compute_score_drift(
        table(spark, "prediction_log", log_rows), threshold=0.1
    )
    assert_rows(
        drift_df.drop("mean_probability"),
        [(JANUARY, 100, None, None, False), (AS_OF, 200, JANUARY, ks_statistic, True)],
    )


def test_feature_drift_includes_bins_missing_from_one_snapshot(spark):
    history_df = make_feature_history_df(
        spark,
        ("a", JANUARY, {"age": 20, "city": "1"}),
        ("a", AS_OF, {"age": 20, "city": "2", "had_cancel": 1}),
        ("b", AS_OF, {"age": 19}),
    )

    def psi_term(current, baseline):
        return (current - baseline) * math.log(current / baseline)

    drift = {
        row.feature: row
        for row in compute_feature_drift(history_df, threshold=0.2).collect()
    }
    assert len(drift) == 18
    assert drift["age"][2:] == (0.0, 0.0, False)
    assert drift["city"][2:] == pytest.approx(
        (psi_term(1e-4, 1) + 2 * psi_term(0.5, 1e-4), 0.5, True)
    )
    assert drift["had_cancel"].psi == pytest.approx(
        psi_term(0.5, 1) + psi_term(0.5, 1e-4)
    )


def test_approx_active_listeners_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(load_statement("active_listeners"), data_dir).to_pylist()
    approx_rows = QUERIES["approx_active_listeners"](spark, data_dir).collect()
    estimates = {row.activity_date: row for row in approx_rows}
    assert len(estimates) == len(exact_rows)
    for row, column in itertools.product(
        exact_rows, ("listeners_1d", "listeners_7d", "listeners_30d")
    ):
        assert estimates[row["activity_date"]][column] == pytest.approx(
            row[column], rel=0.05, abs=2
        )


def test_incremental_runs_upsert_daily_sketches(spark, warehouse):
    for listens in (
        [("a", 20240301), ("b", 20240302)],
        [("", 20240302), ("a", 20240303)] * 2,
    ):
        sketches_df = summarise_listeners(warehouse, table(spark, "user_logs", listens))
    estimates_df = summarize_daily_scores(sketches_df).select(
        "activity_date", "log_rows", "listeners_7d"
    )
    expected = [
        (date(2024, 3, 1), 1, 1),
        (date(2024, 3, 2), 2, 2),
        (date(2024, 3, 3), 2, 2),
    ]
    assert_rows(estimates_df, expected)


def test_approx_trailing_auc_is_within_tolerance(spark, data_dir):
    exact_rows = run_sql(load_statement("trailing_auc"), data_dir).to_pylist()
    estimates = {
        row[:4]: row.auc for row in QUERIES["approx_roc_auc"](spark, data_dir).collect()
    }
    expected = {tuple(row.values())[:4]: row["auc"] for row in exact_rows}
    assert estimates == pytest.approx(expected, abs=0.01)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    non_null_values = defaultdict(list)
    values_sql = f"SELECT snapshot_date, feature, number FROM ({load_statement('document_values')})"
    for row in run_sql(f"{values_sql} WHERE number IS NOT NULL", data_dir).to_pylist():
        non_null_values[row["snapshot_date"], row["feature"]].append(row["number"])
    quantiles = collect_sorted_rows(
        QUERIES["approx_feature_quantiles"](spark, data_dir)
    )
    assert len(quantiles) == 7 * len(non_null_values)
    for day, feature, percentile, count, estimate in quantiles:
        values = non_null_values[day, feature]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * count - 1
        )


def test_finds_heavy_hitters_among_many_infrequent_keys(spark):
    counts = Counter({"shared": 20_000, "": 125, "borderline": 55, None: 9_000})
    counts.update(f"light {n}" for n in range(40_000))
    df = make_df(
        spark, "msno string", [(msno,) for msno in counts.elements()]
    ).coalesce(2)
    total = counts.total() - counts[None]
    heavy_hitters = find_heavy_hitters({"logs": df, "empty": df.limit(0)}).collect()
    assert sorted(row.msno for row in heavy_hitters) == ["", "shared"]
    for row in heavy_hitters:
        assert (row.table_name, row.total_rows) == ("logs", total)
        assert abs(row.estimated_rows - counts[row.msno]) <= total / 1000


def test_heavy_hitters_satisfy_frequency_and_error_bounds(spark, data_dir):
    heavy_hitters = collect_sorted_rows(
        QUERIES["approx_heavy_subscribers"](spark, data_dir)
    )
    for name in ("user_logs", "billing_transactions", "prediction_log"):
        ids = run_sql(f"SELECT msno FROM {name} WHERE msno IS NOT NULL", data_dir)[
            "msno"
        ]
        exact_shares = {
            msno: count / len(ids) for msno, count in Counter(ids.to_pylist()).items()
        }
        approx_shares = {
            msno: count / total
            for source, msno, count, total in heavy_hitters
            if source == name
        }
        assert approx_shares.keys() >= {
            msno for msno, share in exact_shares.items() if share >= 0.002
        }
        for msno, share in approx_shares.items():
            assert exact_shares[msno] >= 0.001 >= abs(share - exact_shares[msno])
