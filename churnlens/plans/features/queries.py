"""Queries for current and historical features, and for the feature history table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import timestamp_literal
from churnlens.functions.json_text import parse_feature_json
from churnlens.jobs.deliveries import refresh_usage, initialize_usage_state
from churnlens.jobs.features import (
    HISTORY,
    backfill_features,
    build_snapshot,
    upsert_history,
)
from churnlens.jobs.loading import register_parquet_tables
from churnlens.operators import billing, history, snapshot, usage
from churnlens.operators.profile import build_profile_features
from churnlens.plans.defaults import (
    BACK_DATE,
    BACKFILL_DATES,
    MIDWEEK,
    REFERENCE_DATE,
    REFRESH_DATE,
    RUN_TIME,
)
from churnlens.sources.tables import read_for_parsing, read_table, read_tables
from churnlens.sources.warehouse import Warehouse


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default as-of date for a feature run. The query fails if no valid date exists."""
    transactions = read_table(spark, data_dir, "billing_transactions")
    latest_dates = snapshot.get_latest_dates(
        transactions, read_table(spark, data_dir, "user_logs")
    )
    date_or_error = F.coalesce(
        "reference_date", F.raise_error(snapshot.NO_VALID_DATE_MESSAGE)
    )
    return latest_dates.withColumn("reference_date", date_or_error)


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned city, age and gender features from member profiles."""
    return build_profile_features(read_table(spark, data_dir, "members"))


def transaction_features(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Aggregate each subscriber's full billing history into the five billing features."""
    return billing.billing_features(
        read_table(spark, data_dir, "billing_transactions"), as_of
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and counts used to derive each subscriber's service months."""
    return billing.summarize_billing(
        read_table(spark, data_dir, "billing_transactions")
    )


def log_features(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Aggregate each subscriber's listening history into the ten usage features."""
    return usage.build_usage_features(read_table(spark, data_dir, "user_logs"), as_of)


def weekly_usage(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Compare each subscriber's seconds played in the last week with the week before."""
    return usage.compute_weekly_usage(read_table(spark, data_dir, "user_logs"), as_of)


def build_feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFERENCE_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the 18 features for every labelled subscriber as of a given date."""
    return build_snapshot(
        warehouse or Warehouse(spark), read_tables(spark, data_dir), as_of
    ).rows


def build_snapshot_default_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the snapshot as of the latest date in the data, the default for automated runs."""
    return build_snapshot(
        warehouse or Warehouse(spark), read_tables(spark, data_dir)
    ).rows


def point_in_time_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BACK_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write a point-in-time training snapshot, excluding billing and usage after ``as_of``."""
    tables = read_tables(spark, data_dir)
    return build_snapshot(
        warehouse or Warehouse(spark), tables, as_of, point_in_time=True
    ).rows


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = BACKFILL_DATES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill point-in-time billing and usage features for the given dates."""
    tables = read_tables(
        spark, data_dir, ("train_label", "billing_transactions", "user_logs")
    )
    return backfill_features(warehouse or Warehouse(spark), tables, dates)


def rolling_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling usage features as of each day a subscriber listened."""
    return usage.compute_rolling_usage(read_table(spark, data_dir, "user_logs"))


def incremental_usage_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFRESH_DATE,
    earlier_runs: Sequence[datetime] = (MIDWEEK,),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally refresh usage features from delivered files without rescanning the history.

    Runs once per timestamp in ``earlier_runs`` on the files received before it, then once more
    for the remaining files.
    """
    warehouse = warehouse or Warehouse(spark)
    initialize_usage_state(warehouse, read_table(spark, data_dir, "user_logs"), as_of)
    files = read_for_parsing(spark, data_dir, "csv_deliveries")
    for run_time in earlier_runs:
        refresh_usage(
            warehouse,
            files.filter(F.col("received_at") < timestamp_literal(run_time)),
            as_of,
        )
    return refresh_usage(warehouse, files, as_of)


def feature_history_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFERENCE_DATE,
    created_at: datetime = RUN_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert a new snapshot into the feature history and return all rows with parsed features."""
    warehouse = register_parquet_tables(
        warehouse or Warehouse(spark), data_dir, HISTORY
    )
    new_snapshot = snapshot.feature_snapshot(read_tables(spark, data_dir), as_of)
    merged = upsert_history(warehouse, new_snapshot, created_at)
    return parse_feature_json(
        merged.select(
            "msno", "snapshot_date", "snapshot_id", "action", "created_at", "features"
        )
    )


def feature_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feature changes between each subscriber's consecutive snapshots."""
    return history.detect_feature_changes(read_for_parsing(spark, data_dir, HISTORY))


def features_at_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each logged prediction against the feature snapshot available at prediction time."""
    return history.get_documents_as_of_prediction(
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, HISTORY),
    )
