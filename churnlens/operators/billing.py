"""The five billing features over each subscriber's full history, and revenue metrics.

Every feature aggregate is a count, minimum or maximum, which allows partial aggregation before the
shuffle and avoids sorting or collecting an account's history. Sort keys are packed into decimals,
since Spark would fall back to a sort-based aggregation for the maximum of a struct.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import filter_through_date, parse_date_columns
from churnlens.functions.numbers import sum_or_zero
from churnlens.schemas import UNKNOWN

BILLING_FEATURES = (
    "transaction_count",
    "service_months",
    "had_cancel",
    "dominant_payment_method",
    "latest_is_auto_renew",
)
DAYS_PER_MONTH = 30.0

# Sentinel for a null payment method or flag. It sorts below every 32-bit value.
_NULL_SENTINEL = -(1 << 32)

# Radixes for packed keys, large enough for a 32-bit value or the sentinel, and any day ordinal.
_VALUE_RADIX = 1 << 34
_DAY_RADIX = 1 << 22
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null ``msno``, parse the date columns and add a non-null ``method``."""
    method = F.coalesce(
        F.col("payment_method_id").cast("bigint"), F.lit(_NULL_SENTINEL)
    )
    valid_df = transactions.filter(F.col("msno").isNotNull())
    return parse_date_columns(valid_df).withColumn("method", method)


def get_transactions_as_of(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return cleaned transactions with a valid date on or before ``as_of``."""
    return clean_transactions(
        filter_through_date(transactions, "transaction_date", as_of)
    )


def is_cancellation() -> Column:
    """Return whether a row is a cancellation, meaning ``is_cancel`` is neither 0 nor null."""
    return F.zeroifnull("is_cancel") != 0


def build_expiry_sort_key() -> Column:
    """Build a key that sorts by transaction date, then cancellation flag, then expiry date."""
    priority = 2 * _to_day_ordinal("transaction_date", 0) + is_cancellation().cast(
        "int"
    )
    return priority * _DAY_RADIX + _to_day_ordinal("membership_expire_date", 0)


def extract_expiry_date(sort_key: Column) -> Column:
    """Decode the expiry date from the ``build_expiry_sort_key`` of a row with a non-null expiry."""
    return F.date_from_unix_date((sort_key % _DAY_RADIX - _EPOCH_ORDINAL).cast("int"))


def get_current_expiries(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each subscriber's most recently recorded expiry date, including from cancellations."""
    valid_df = get_transactions_as_of(transactions, as_of).filter(
        F.col("membership_expire_date").isNotNull()
    )
    return valid_df.groupBy("msno").agg(
        extract_expiry_date(F.max(build_expiry_sort_key())).alias("expires_on")
    )


def _pack_sort_key(rank: Column, value: Column) -> Column:
    """Pack a non-negative rank and a tie-breaking value into one decimal sort key."""
    return rank.cast("decimal(19,0)") * _VALUE_RADIX + (value - _NULL_SENTINEL)


def _unpack_value(sort_key: Column) -> Column:
    return (sort_key % _VALUE_RADIX).cast("bigint") + _NULL_SENTINEL


def _to_day_ordinal(column: str, if_missing: int) -> Column:
    return F.coalesce(F.unix_date(column) + _EPOCH_ORDINAL, F.lit(if_missing)).cast(
        "bigint"
    )


def _build_history_aggregates() -> list[Column]:
    # A null transaction date sorts as the latest; ties prefer the later expiry, then auto-renewal.
    transaction_day = _to_day_ordinal("transaction_date", if_missing=_DAY_RADIX)
    expiry_day = _to_day_ordinal("membership_expire_date", if_missing=0)
    auto_renew = F.coalesce(
        F.col("is_auto_renew").cast("bigint"), F.lit(_NULL_SENTINEL)
    )
    recency_key = _pack_sort_key(transaction_day * _DAY_RADIX + expiry_day, auto_renew)
    return [
        F.count("*").alias("transaction_count"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("membership_expire_date").alias("latest_expire_date"),
        F.max(F.zeroifnull("is_cancel")).alias("had_cancel"),
        F.max(recency_key).alias("latest"),
    ]


def aggregate_by_payment_method(
    transactions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate cleaned transactions by ``keys`` and payment method."""
    return transactions.groupBy(*keys, "method").agg(*_build_history_aggregates())


def merge_payment_method_totals(
    method_totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge totals by ``keys``, keeping the most frequent ``method`` unless it is a key."""
    dominant_method = -_unpack_value(
        F.max(_pack_sort_key(F.col("transaction_count"), -F.col("method")))
    )
    return method_totals_df.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.min("first_transaction_date").alias("first_transaction_date"),
        F.max("latest_expire_date").alias("latest_expire_date"),
        F.max("had_cancel").alias("had_cancel"),
        F.max("latest").alias("latest"),
        *([] if "method" in keys else [dominant_method.alias("method")]),
    )


def derive_features_from_totals(reference_date: Column) -> list[Column]:
    """Derive the five billing features from a subscriber's totals."""
    paid_until = F.coalesce("latest_expire_date", reference_date)
    service_months = F.datediff(paid_until, "first_transaction_date") / DAYS_PER_MONTH
    method = F.when(F.col("method") != _NULL_SENTINEL, F.col("method").cast("string"))
    auto_renew = F.nullif(_unpack_value(F.col("latest")), F.lit(_NULL_SENTINEL))
    return [
        F.col("transaction_count").cast("double"),
        F.zeroifnull(service_months).alias("service_months"),
        F.col("had_cancel").cast("double"),
        method.otherwise(UNKNOWN).alias("dominant_payment_method"),
        F.zeroifnull(auto_renew).cast("double").alias("latest_is_auto_renew"),
    ]


def billing_features(transactions: DataFrame, reference_date: date) -> DataFrame:
    """Compute features per subscriber, counting duplicates, cancellations and future-dated rows."""
    totals_df = merge_payment_method_totals(
        aggregate_by_payment_method(clean_transactions(transactions), ["msno"]),
        ["msno"],
    )
    return totals_df.select("msno", *derive_features_from_totals(F.lit(reference_date)))


def running_billing_features(
    transactions: DataFrame, reference_date: date
) -> DataFrame:
    """Compute the billing features in a single aggregation, suitable for stateful streaming.

    The state per subscriber is a few scalars plus one counter for each payment method used.
    """
    dominant_method = F.mode("method", deterministic=True).alias("method")
    totals_df = (
        clean_transactions(transactions)
        .groupBy("msno")
        .agg(*_build_history_aggregates(), dominant_method)
    )
    return totals_df.select("msno", *derive_features_from_totals(F.lit(reference_date)))


def summarize_billing(transactions: DataFrame) -> DataFrame:
    """Return each subscriber's row count, first transaction, latest expiry and cancel flag."""
    return (
        clean_transactions(transactions)
        .groupBy("msno")
        .agg(*_build_history_aggregates())
        .drop("latest")
    )


def compute_monthly_values(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each paying subscriber's latest payment, normalised to 30 days."""
    amount = F.col("actual_amount_paid")
    plan_days = F.col("payment_plan_days")
    is_payment = ~is_cancellation() & (plan_days > 0) & (amount > 0)
    payments_df = get_transactions_as_of(transactions, as_of).filter(is_payment)
    latest_payment = F.max(
        F.struct(
            "transaction_date", (DAYS_PER_MONTH * amount / plan_days).alias("value")
        )
    )
    return payments_df.groupBy("msno").agg(
        latest_payment["value"].alias("monthly_value")
    )


def aggregate_monthly_billing(transactions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate paying users, revenue, discounts, refunds and cancellations by month.

    Cancellations contribute no revenue, regardless of amount; a negative amount is a refund.
    Rows with a null ``msno`` count towards every metric except ``paying_users``.
    """
    amount = F.col("actual_amount_paid")
    is_cancel = is_cancellation()
    discount = F.when(~is_cancel & (amount >= 0), F.col("plan_list_price") - amount)
    metrics = {
        "payments": F.count_if(~is_cancel & (amount > 0)),
        "cancellations": F.count_if(is_cancel),
        "revenue": sum_or_zero(F.when(~is_cancel & (amount > 0), amount)),
        "discounts": sum_or_zero(F.when(discount > 0, discount)),
        "refunds": sum_or_zero(F.when(amount < 0, -amount)),
    }
    return (
        filter_through_date(transactions, "transaction_date", as_of)
        .groupBy(F.trunc("transaction_date", "month").alias("month_start"), "msno")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("month_start")
        .agg(
            F.count_if((F.col("payments") > 0) & F.col("msno").isNotNull()).alias(
                "paying_users"
            ),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("revenue_per_payer", F.try_divide("revenue", "paying_users"))
    )
