"""The feature snapshot: every labeled subscriber's 18 features as of a reference date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import MissingDataError
from churnlens.functions.dates import filter_through_date, parse_date_columns
from churnlens.operators.billing import BILLING_FEATURES, billing_features
from churnlens.operators.profile import PROFILE_FEATURES, build_profile_features
from churnlens.operators.skew import HotKeys, many_to_many_left_join
from churnlens.operators.usage import USAGE_FEATURES, build_usage_features
from churnlens.schemas import CATEGORICAL_FEATURES, FEATURE_DEFAULTS, FEATURES
from churnlens.session import run_concurrently

RawTables = Mapping[str, DataFrame]

NO_VALID_DATE_MESSAGE = "Neither billing nor listening history holds a valid date."


def get_latest_dates(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the latest valid transaction, expiry and log date, and the latest of the three.

    Expiry dates are included intentionally, so a far-future expiry moves ``reference_date`` past
    all listening activity.
    """
    billing_dates = parse_date_columns(
        transactions.select("transaction_date", "membership_expire_date")
    )
    latest = billing_dates.unionByName(
        parse_date_columns(logs.select("date")), allowMissingColumns=True
    ).agg(
        F.max("transaction_date").alias("max_transaction_date"),
        F.max("membership_expire_date").alias("max_expire_date"),
        F.max("date").alias("max_log_date"),
    )
    return latest.withColumn("reference_date", F.greatest(*latest.columns))


def get_default_reference_date(tables: RawTables) -> date:
    """Return the latest valid billing or log date, the default reference date for features."""
    latest = get_latest_dates(
        tables["billing_transactions"], tables["user_logs"]
    ).first()
    if latest["reference_date"] is None:
        raise MissingDataError(NO_VALID_DATE_MESSAGE)
    return latest["reference_date"]


def fill_feature_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the feature columns present: 0 for numerics, unknown for categoricals."""
    return df.fillna(
        {
            name: default
            for name, default in FEATURE_DEFAULTS.items()
            if name in df.columns
        }
    )


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.filter(F.col("is_churn").isin(0, 1))


def _join_onto_labels(
    labels: DataFrame, members: DataFrame, *feature_tables: DataFrame
) -> DataFrame:
    """Left join profiles, and feature tables with one row per subscriber, onto the labels.

    Non-skewed keys reuse one partitioning across all joins. The few hot keys are joined
    separately, broadcasting their rows from each feature table.
    """
    labels = labels.select("msno", "is_churn")
    profiles = build_profile_features(members.filter(F.col("msno").isNotNull()))
    label_hot_keys, profile_hot_keys = run_concurrently(
        labels.sparkSession, lambda df: HotKeys.of(df, "msno"), [labels, profiles]
    )
    hot_keys = label_hot_keys | profile_hot_keys
    is_hot = hot_keys.is_hot() if hot_keys else F.lit(False)

    joined = labels.filter(~is_hot)
    for features in (profiles, *feature_tables):
        joined = joined.join(features.filter(~is_hot), "msno", "left")
    if hot_keys:
        hot_joined = many_to_many_left_join(
            labels.filter(is_hot),
            profiles.filter(is_hot),
            label_hot_keys,
            profile_hot_keys,
        )
        for features in feature_tables:
            hot_joined = hot_joined.join(
                F.broadcast(features.filter(is_hot)), "msno", "left"
            )
        joined = joined.unionByName(hot_joined)
    return fill_feature_defaults(joined)


def feature_snapshot(
    tables: RawTables, reference_date: date, point_in_time: bool = False
) -> DataFrame:
    """Join profile, billing and usage features onto the labels, and fill nulls with defaults.

    Nothing is deduplicated, so duplicate labels and members fan out. Billing and log rows that are
    undated or dated after the reference date are included unless ``point_in_time`` is set.
    """
    transactions = tables["billing_transactions"]
    logs = tables["user_logs"]
    if point_in_time:
        transactions = filter_through_date(
            transactions, "transaction_date", reference_date
        )
        logs = filter_through_date(logs, "date", reference_date)
    joined = _join_onto_labels(
        tables["train_label"],
        tables["members"],
        billing_features(transactions, reference_date),
        build_usage_features(logs, reference_date),
    )
    return joined.select(
        "msno",
        "is_churn",
        *PROFILE_FEATURES,
        *BILLING_FEATURES,
        *USAGE_FEATURES,
        F.lit(reference_date).alias("snapshot_date"),
    )


def build_subscriber_features(
    members: DataFrame, transactions: DataFrame, logs: DataFrame, reference_date: date
) -> DataFrame:
    """Return features for subscribers in any input table; ``members`` must have one row per id."""
    joined = (
        build_profile_features(members)
        .join(billing_features(transactions, reference_date), "msno", "full")
        .join(build_usage_features(logs, reference_date), "msno", "full")
    )
    snapshot = joined.select(
        "msno", F.lit(reference_date).alias("snapshot_date"), *FEATURES
    )
    return fill_feature_defaults(snapshot)


def deduplicate_subscribers(snapshot: DataFrame) -> DataFrame:
    """Keep each subscriber's first row by descending age, city and gender.

    The label column and rows with null ids are dropped. Spark applies the rank limit map-side, so
    a hot key shuffles only one row per task.
    """
    window = Window.partitionBy("msno").orderBy(*map(F.desc, ("age", "city", "gender")))
    subscribers = snapshot.filter(F.col("msno").isNotNull()).drop("is_churn")
    ranked = subscribers.withColumn("preference", F.row_number().over(window))
    return ranked.filter(F.col("preference") == 1).drop("preference")


def segment_churn_rates(
    labels: DataFrame, members: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the observed churn rate by every subset of city, gender and payment method."""
    # Categorical features do not depend on the reference date.
    payment_methods = billing_features(transactions, date.max).select(
        "msno", "dominant_payment_method"
    )
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.sum("churners").alias("churners"),
    ]
    segment_counts = (
        _join_onto_labels(filter_valid_labels(labels), members, payment_methods)
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(F.count("*").alias("row_count"), F.sum("is_churn").alias("churners"))
    )
    return (
        segment_counts.cube(*CATEGORICAL_FEATURES)
        .agg(*agg_exprs)
        .fillna("all", list(CATEGORICAL_FEATURES))
        .withColumn("churn_rate", F.col("churners") / F.col("row_count"))
    )
