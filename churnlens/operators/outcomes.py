"""Ground-truth churn labels, derived from membership expiries and renewals in billing data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.operators.billing import (
    clean_transactions,
    extract_expiry_date,
    build_expiry_sort_key,
    is_cancellation,
)
from churnlens.operators.membership import GRACE_DAYS


def derive_churn_labels(
    transactions: DataFrame, dates: Sequence[date], grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Label subscribers whose membership, as of each date, expires in the next calendar month.

    A subscriber has churned unless a later payment extends it by the end of the grace period.
    Transactions are first aggregated to one row per subscriber and day to limit skew.
    """
    if not dates:
        raise InvalidInputError("Labels need at least one date.")
    dates = sorted(set(dates))
    day = F.col("day")
    expiry = F.col("membership_expire_date")
    daily_billing = (
        clean_transactions(transactions)
        .filter(F.col("transaction_date").isNotNull() & expiry.isNotNull())
        .groupBy("msno", F.col("transaction_date").alias("day"))
        .agg(
            F.max(build_expiry_sort_key()).alias("claim"),
            F.max(F.when(~is_cancellation(), expiry)).alias("paid_until"),
        )
    )
    next_transaction_date = F.lead(day).over(Window.partitionBy("msno").orderBy(day))
    snapshot_date = F.col("snapshot_date")
    due_date = F.col("expiry_date")
    prior_month_end = F.last_day(F.add_months(due_date, -1))
    expiring_memberships = (
        daily_billing.select(
            "msno",
            day,
            next_transaction_date.alias("next_day"),
            extract_expiry_date(F.col("claim")),
        )
        .toDF("msno", "day", "next_day", "expiry_date")
        .withColumn(
            "dates", F.filter(F.lit(dates), lambda d: F.last_day(d) == prior_month_end)
        )
        .withColumn("snapshot_date", F.explode("dates"))
        .filter(
            (day <= snapshot_date)
            & (F.col("next_day").isNull() | (snapshot_date < F.col("next_day")))
        )
        .select("msno", snapshot_date, due_date)
    )
    is_renewal = (
        (day > snapshot_date)
        & (day <= F.date_add(due_date, grace_days))
        & (F.col("paid_until") > due_date)
    )
    return (
        expiring_memberships.join(daily_billing, "msno")
        .groupBy("msno", snapshot_date, due_date)
        .agg(F.min(F.when(is_renewal, day)).alias("renewal_date"))
        .withColumn("is_churn", F.col("renewal_date").isNull().cast("int"))
    )
