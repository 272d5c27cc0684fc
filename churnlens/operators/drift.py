"""Feature and score drift detection, which does not require ground-truth labels."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnlens.functions.json_text import parse_feature_json
from churnlens.functions.literals import create_literal_df
from churnlens.functions.numbers import sum_or_zero
from churnlens.operators.ordered import with_running_sums
from churnlens.operators.predictions import filter_valid_predictions
from churnlens.operators.quantiles import compute_exact_cut_points
from churnlens.schemas import FEATURES, NUMERIC_FEATURES
from churnlens.session import checkpoint_frame, collect_bounded

NUMERIC_BINS = 10

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty on one side.
MIN_BIN_SHARE = 0.0001

# Caps the per-date statistics that are broadcast. This allows centuries of daily snapshots.
MAX_DATES = 100_000

_DATE_COLUMNS = {
    "snapshot_date": "date",
    "predictions": "bigint",
    "mean_probability": "double",
    "previous_date": "date",
}


def _collect_stats_by_date(df: DataFrame, *aggregates: Column) -> list[Row]:
    stats_df = df.groupBy("snapshot_date").agg(*aggregates)
    return sorted(collect_bounded(stats_df, MAX_DATES, "snapshot dates"))


def _count_by_bin(
    snapshots_df: DataFrame, cut_points: dict[str, list[float]]
) -> DataFrame:
    """Count records per date, feature and bin. Missing values fall in the null bin."""

    def assign_bin(name: str) -> Column:
        if name not in cut_points:
            return F.col(name)
        when_clauses = [
            f"WHEN {name} <= {cut!r}D THEN '{n}'"
            for n, cut in enumerate(cut_points[name])
        ]
        return F.expr(
            f"CASE {' '.join(when_clauses)} WHEN {name} IS NOT NULL THEN 'top' END"
        )

    return (
        parse_feature_json(snapshots_df)
        .withColumns({name: assign_bin(name) for name in FEATURES})
        .unpivot("snapshot_date", list(FEATURES), "feature", "bin")
        .groupBy("snapshot_date", "feature", "bin")
        .agg(F.count("*").alias("documents"))
    )


def _compute_psi_term(share: Column, baseline_share: Column) -> Column:
    actual, expected = (
        F.greatest(value, F.lit(MIN_BIN_SHARE)) for value in (share, baseline_share)
    )
    return (actual - expected) * F.log(actual / expected)


def compute_feature_drift(history: DataFrame, threshold: float) -> DataFrame:
    """Compute each feature's population stability index (PSI) per date against the first date.

    Numeric features are binned at the baseline's exact deciles; each category is its own bin.
    To avoid replicating the baseline bins for every date, each date starts with the penalty for
    missing all of them, and the penalty is subtracted again for the bins that are present.
    """
    snapshots_df = history.select("snapshot_date", "features")
    date_counts = _collect_stats_by_date(history, F.count("*"))
    sizes_df = create_literal_df(
        history.sparkSession, date_counts, {"snapshot_date": "date", "size": "bigint"}
    )
    is_baseline = F.col("snapshot_date") == min(
        (day for day, _ in date_counts), default=None
    )
    baseline_values_df = parse_feature_json(
        snapshots_df.filter(is_baseline), NUMERIC_FEATURES
    )
    bin_counts_df = _count_by_bin(
        snapshots_df, compute_exact_cut_points(baseline_values_df, NUMERIC_BINS)
    )

    share = F.col("share")
    baseline_share = F.col("baseline_share")
    # Both broadcast tables are small: one row per date and one row per feature, respectively.
    shares_df = checkpoint_frame(
        bin_counts_df.join(F.broadcast(sizes_df), "snapshot_date").select(
            "snapshot_date",
            "feature",
            "bin",
            (F.col("documents") / F.col("size")).alias("share"),
        )
    ).withColumn("place", F.struct("feature", "bin"))
    baseline_df = shares_df.filter(is_baseline).select(
        "feature", "place", share.alias("baseline_share")
    )
    missing_bin_penalty = _compute_psi_term(F.lit(0.0), baseline_share)
    penalties_df = baseline_df.groupBy("feature").agg(
        F.sum(missing_bin_penalty).alias("charge")
    )

    psi_terms_df = (
        shares_df.filter(~is_baseline)
        .join(baseline_df.drop("feature"), "place", "left")
        .groupBy("snapshot_date", "feature")
        .agg(
            F.sum(_compute_psi_term(share, baseline_share)).alias("present"),
            F.sum(missing_bin_penalty).alias("refund"),
            sum_or_zero(F.when(F.col("bin").isNull(), share)).alias("missing_share"),
        )
        .join(F.broadcast(penalties_df), "feature")
    )
    psi = F.col("present") + F.greatest(F.col("charge") - F.col("refund"), F.lit(0.0))
    return psi_terms_df.select(
        "snapshot_date",
        "feature",
        psi.alias("psi"),
        "missing_share",
        (psi > threshold).alias("drift_detected"),
    )


def compute_score_drift(predictions: DataFrame, threshold: float) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the scores of consecutive snapshots."""
    score = F.col("churn_probability")
    row_count = F.col("rows")
    score_counts_df = checkpoint_frame(
        filter_valid_predictions(predictions)
        .groupBy("snapshot_date", score)
        .agg(F.count("*").alias("rows"))
    )
    date_stats = _collect_stats_by_date(
        score_counts_df, F.sum(row_count), F.sum(score * row_count) / F.sum(row_count)
    )
    previous_dates = [None, *(row.snapshot_date for row in date_stats)]
    date_rows = [
        (*row, previous_date) for row, previous_date in zip(date_stats, previous_dates)
    ]
    dates_df = F.broadcast(
        create_literal_df(predictions.sparkSession, date_rows, _DATE_COLUMNS)
    )

    current_df = score_counts_df.select(
        "snapshot_date", score, row_count.alias("later"), F.lit(0).alias("earlier")
    )
    previous_df = (
        score_counts_df.withColumnRenamed("snapshot_date", "previous_date")
        .join(dates_df, "previous_date")
        .select(
            "snapshot_date", score, F.lit(0).alias("later"), row_count.alias("earlier")
        )
    )
    combined_df = (
        current_df.unionByName(previous_df)
        .groupBy("snapshot_date", score)
        .agg(F.sum("later").alias("later"), F.sum("earlier").alias("earlier"))
    )
    cdf_diff = F.try_divide("running_later", "total_later") - F.try_divide(
        "running_earlier", "total_earlier"
    )
    distances_df = (
        with_running_sums(
            combined_df, ["snapshot_date"], ["churn_probability"], ["later", "earlier"]
        )
        .groupBy("snapshot_date")
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )
    drift_detected = F.coalesce(F.col("ks_distance") > threshold, F.lit(False))
    return dates_df.join(distances_df, "snapshot_date").withColumn(
        "drift_detected", drift_detected
    )
