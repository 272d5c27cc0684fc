"""Queries over the feature history, which stores one JSON document per subscriber and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import utc_date
from churnlens.functions.json_text import parse_feature_json
from churnlens.operators.ordered import as_of_join, with_previous
from churnlens.operators.skew import lookup_join
from churnlens.operators.snapshot import filter_valid_labels, fill_feature_defaults
from churnlens.schemas import CATEGORICAL_FEATURES, FEATURES, UNKNOWN
from churnlens.sources.tables import require_rows


def _get_latest_documents(history: DataFrame, *keys: str) -> DataFrame:
    """Keep the latest document per key. The rank limit is applied map-side, before the shuffle."""
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("snapshot_date"), F.desc("snapshot_id")
    )
    ranked = history.withColumn("recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("recency") == 1).select(
        "msno", "snapshot_date", "features"
    )


def deduplicate_documents_by_date(history: DataFrame) -> DataFrame:
    """Return one unparsed document per subscriber and date, so joins do not fan out."""
    return _get_latest_documents(history, "msno", "snapshot_date")


def get_latest_features(
    history: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse each subscriber's latest document. Nulls are not filled from older documents."""
    return parse_feature_json(_get_latest_documents(history, "msno"), features)


def build_scoring_rows(
    history: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one model input row per subscriber, filling missing features with defaults."""
    return fill_feature_defaults(
        get_latest_features(require_rows(history, "stored features"), features)
    )


def join_labels_to_features(labels: DataFrame, latest_features: DataFrame) -> DataFrame:
    """Join valid (0 or 1) labels to subscriber features, dropping unmatched labels."""
    valid_labels = filter_valid_labels(labels).filter(F.col("msno").isNotNull())
    return lookup_join(valid_labels, latest_features, ["msno"], "inner").select(
        "msno", "is_churn", *FEATURES
    )


def fill_missing_categoricals(df: DataFrame) -> DataFrame:
    """Fill missing categoricals, and leave missing numerics for the model to impute."""
    return df.fillna(UNKNOWN, list(CATEGORICAL_FEATURES))


def build_training_rows(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Build the training dataset. Duplicate and conflicting labels each produce a row."""
    latest_features = get_latest_features(require_rows(history, "stored features"))
    return fill_missing_categoricals(join_labels_to_features(labels, latest_features))


def build_feedback_examples(feedback: DataFrame, history: DataFrame) -> DataFrame:
    """Join the latest reported outcome per subscriber and date to that snapshot's features."""
    join_keys = ["msno", "snapshot_date"]
    latest_outcome = (
        F.max_by("actual_churn", "feedback_id").cast("int").alias("is_churn")
    )
    outcomes = filter_valid_labels(feedback.groupBy(*join_keys).agg(latest_outcome))
    return fill_missing_categoricals(
        parse_feature_json(
            outcomes.join(deduplicate_documents_by_date(history), join_keys)
        )
    )


def get_latest_examples(examples: DataFrame) -> DataFrame:
    """Keep the latest example per subscriber, so that examples are independent."""
    recency_window = Window.partitionBy("msno").orderBy(F.desc("snapshot_date"))
    ranked = examples.withColumn("recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("recency") == 1).drop("recency")


def detect_feature_changes(history: DataFrame) -> DataFrame:
    """Report feature changes between each subscriber's consecutive documents."""
    documents = parse_feature_json(history.select("msno", "snapshot_date", "features"))
    pairs = with_previous(documents, ["msno"], ["snapshot_date"], FEATURES)
    previous = F.col("previous")
    changed_features = [
        F.when(~F.col(name).eqNullSafe(previous[name]), name) for name in FEATURES
    ]
    auto_renew_stopped = (previous["latest_is_auto_renew"] > 0) & (
        F.col("latest_is_auto_renew") == 0
    )
    return pairs.filter(previous.isNotNull()).select(
        "msno",
        "snapshot_date",
        previous["snapshot_date"].alias("previous_date"),
        F.array_compact(F.array(*changed_features)).alias("changed_features"),
        (F.col("listen_days_30d") - previous["listen_days_30d"]).alias(
            "listen_days_change"
        ),
        F.coalesce(auto_renew_stopped, F.lit(False)).alias("auto_renew_stopped"),
    )


def get_documents_as_of_prediction(
    predictions: DataFrame, history: DataFrame
) -> DataFrame:
    """Find the latest document available at prediction time, and its staleness in days."""
    joined = as_of_join(
        predictions.select("prediction_id", "msno", "snapshot_date", "created_at"),
        history,
        keys=["msno"],
        time="created_at",
        value=F.struct("snapshot_date", "snapshot_id"),
        name="document",
    )
    available_date = F.col("document.snapshot_date")
    return joined.select(
        "prediction_id",
        "document.snapshot_id",
        available_date.alias("available_date"),
        F.datediff(utc_date(F.col("created_at")), available_date).alias(
            "staleness_days"
        ),
        available_date.eqNullSafe(F.col("snapshot_date")).alias("matches_logged"),
    )
