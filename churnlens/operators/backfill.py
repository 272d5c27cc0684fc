"""Point-in-time backfill of billing and usage features, without leakage from later rows.

Each table is read once for all snapshot dates. A raw row is counted only towards the snapshots
whose date ranges contain it; later snapshots carry it forward from the aggregates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.functions.dates import filter_through_date
from churnlens.operators import billing, usage
from churnlens.operators.snapshot import fill_feature_defaults

_SNAPSHOT_KEY = ["msno", "snapshot_date"]


def _count_snapshots_before(dates: Sequence[date], date_col: Column) -> Column:
    return sum((date_col > snapshot_date).cast("int") for snapshot_date in dates)


def _compute_billing_as_of(transactions: DataFrame, dates: list[date]) -> DataFrame:
    valid_df = billing.get_transactions_as_of(transactions, dates[-1])
    period = _count_snapshots_before(dates, F.col("transaction_date"))
    period_totals_df = billing.aggregate_by_payment_method(
        valid_df.withColumn("period", period), ["msno", "period"]
    )
    applicable_dates = F.slice(F.lit(dates), F.col("period") + 1, len(dates))
    exploded_df = period_totals_df.repartition("msno").withColumn(
        "snapshot_date", F.explode(applicable_dates)
    )
    totals_df = billing.merge_payment_method_totals(
        billing.merge_payment_method_totals(exploded_df, [*_SNAPSHOT_KEY, "method"]),
        _SNAPSHOT_KEY,
    )
    return totals_df.select(
        *_SNAPSHOT_KEY, *billing.derive_features_from_totals(F.col("snapshot_date"))
    )


def _compute_usage_as_of(logs: DataFrame, dates: list[date]) -> DataFrame:
    """Aggregate usage over each snapshot's lookback window.

    Every row is assigned at least to the next snapshot, so that it can count as the last listen.
    """
    valid_df = usage.clean_usage_logs(filter_through_date(logs, "date", dates[-1]))
    start_index = _count_snapshots_before(dates, F.col("date"))
    end_index = _count_snapshots_before(
        dates, F.date_add("date", usage.LAST_MONTH[1] + 1)
    )
    applicable_dates = F.slice(
        F.lit(dates), start_index + 1, F.greatest(end_index - start_index, F.lit(1))
    )
    exploded_df = valid_df.withColumn("snapshot_date", F.explode(applicable_dates))
    totals_df = usage.aggregate_usage(
        exploded_df, _SNAPSHOT_KEY, F.col("snapshot_date")
    )
    return totals_df.select(*_SNAPSHOT_KEY, *usage.features_from_totals())


def build_point_in_time_features(
    labels: DataFrame, transactions: DataFrame, logs: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return one feature row per labelled subscriber and date, using data on or before that date.

    Profile features are excluded because the member table has no history.
    """
    if not dates:
        raise InvalidInputError("A backfill needs at least one date.")
    dates = sorted(set(dates))
    subscribers_df = labels.select("msno").filter(F.col("msno").isNotNull()).distinct()
    features_df = (
        subscribers_df.withColumn("snapshot_date", F.explode(F.lit(dates)))
        .join(_compute_billing_as_of(transactions, dates), _SNAPSHOT_KEY, "left")
        .join(_compute_usage_as_of(logs, dates), _SNAPSHOT_KEY, "left")
    )
    snapshot_day = F.unix_date("snapshot_date")
    cumulative_window = Window.partitionBy("msno").orderBy("snapshot_date")
    last_listen_day = F.max(snapshot_day - F.col("days_since_last_listen")).over(
        cumulative_window
    )
    return fill_feature_defaults(
        features_df.withColumn("days_since_last_listen", snapshot_day - last_listen_day)
    )
