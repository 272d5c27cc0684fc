"""Retention, churn and engagement queries that depend only on the raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlens.jobs.labels import derive_labels
from churnlens.jobs.summaries import summarise_listeners
from churnlens.models import segments
from churnlens.operators import audience, membership, sketches, snapshot
from churnlens.operators.billing import aggregate_monthly_billing
from churnlens.operators.usage import build_usage_features
from churnlens.plans.defaults import FIRST_BILLED_MONTH, LABEL_DATES, REFERENCE_DATE
from churnlens.sources.tables import read_table
from churnlens.sources.warehouse import Warehouse


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn rate by city, gender and payment method, with all subtotals."""
    return snapshot.segment_churn_rates(
        read_table(spark, data_dir, "train_label"),
        read_table(spark, data_dir, "members"),
        read_table(spark, data_dir, "billing_transactions"),
    )


def membership_spells(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Merge each subscriber's billing periods into continuous membership spells to show lapses."""
    return membership.membership_spells(
        read_table(spark, data_dir, "billing_transactions"), as_of
    )


def churn_labels_from_billing(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = LABEL_DATES,
    grace_days: int = membership.GRACE_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Derive and write churn labels for memberships due for renewal, for each past month end."""
    transactions = read_table(spark, data_dir, "billing_transactions")
    return derive_labels(warehouse or Warehouse(spark), transactions, dates, grace_days)


def monthly_subscriber_flow(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_BILLED_MONTH,
    as_of: date = REFERENCE_DATE,
) -> DataFrame:
    """Count new, reactivated and churned subscribers per month, with the monthly churn rate."""
    return membership.compute_monthly_flow(
        membership_spells(spark, data_dir, as_of), first_month, as_of
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Compute each monthly cohort's retention rate at every subsequent month end."""
    return membership.compute_cohort_retention(
        membership_spells(spark, data_dir, as_of), as_of
    )


def membership_survival(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Estimate survival curves for first and repeat memberships, right-censoring active ones."""
    return membership.estimate_survival_curve(
        membership_spells(spark, data_dir, as_of), as_of
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Aggregate revenue, discounts, refunds, payer counts and cancellation counts by month."""
    return aggregate_monthly_billing(
        read_table(spark, data_dir, "billing_transactions"), as_of
    )


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active listener counts, and newly inactive counts."""
    return audience.active_listeners(read_table(spark, data_dir, "user_logs"))


def approx_active_listeners(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily listener sketches and estimate trailing distinct counts from them alone."""
    logs = read_table(spark, data_dir, "user_logs")
    return sketches.summarize_daily_scores(
        summarise_listeners(warehouse or Warehouse(spark), logs)
    )


def listener_segments(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Cluster active subscribers into six segments by listening behaviour."""
    usage = build_usage_features(read_table(spark, data_dir, "user_logs"), as_of)
    return segments.listener_segments(usage)
