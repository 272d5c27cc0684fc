"""Queries for the online feature store, prediction responses and the prediction log."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.jobs import logs
from churnlens.jobs.features import (
    HISTORY,
    ONLINE_STORE,
    publish_external,
    publish_online,
)
from churnlens.jobs.loading import register_parquet_tables
from churnlens.jobs.logs import FEEDBACK, PREDICTIONS
from churnlens.models.registry import TREES, load_production_model
from churnlens.operators import online, predictions
from churnlens.operators.history import build_scoring_rows
from churnlens.operators.serving import (
    RESPONSE_COLUMNS,
    answer_requests,
    deduplicate_requests,
)
from churnlens.operators.snapshot import feature_snapshot
from churnlens.plans.defaults import REFERENCE_DATE, RETENTION_START
from churnlens.schemas import FEATURES, TABLES
from churnlens.session import checkpoint_frame, new_scratch_path
from churnlens.sources.key_value import FileStore, copy_store
from churnlens.sources.tables import read_for_parsing, read_table, read_tables
from churnlens.sources.warehouse import Warehouse


def online_features_encode(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Encode a new snapshot as keys and string fields for any key-value store connector."""
    return online.encode_records(feature_snapshot(read_tables(spark, data_dir), as_of))


def online_features_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REFERENCE_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert a new snapshot into the online store and return all records after the update."""
    warehouse = register_parquet_tables(
        warehouse or Warehouse(spark), data_dir, ONLINE_STORE
    )
    publish_online(warehouse, feature_snapshot(read_tables(spark, data_dir), as_of))
    return online.flatten_store(warehouse.read(ONLINE_STORE))


def external_store_publish(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = (online.KEY_PREFIX, "trial:features:"),
    store: FileStore | None = None,
) -> DataFrame:
    """Publish the latest features to an external store under each prefix and return its contents.

    If ``store`` is omitted, a new store is seeded with a copy of the online features.
    """
    subscribers = checkpoint_frame(
        build_scoring_rows(read_table(spark, data_dir, HISTORY))
    )
    if store is None:
        store = FileStore(spark, new_scratch_path(spark))
        copy_store(read_table(spark, data_dir, ONLINE_STORE), store)
    for prefix in prefixes:
        publish_external(store, subscribers, prefix)
    return online.flatten_store(store.read())


def online_features_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode online store records as the scorer does and list the fields that fail to parse."""
    store = read_for_parsing(spark, data_dir, ONLINE_STORE)
    return online.decode_records(online.get_subscriber_records(store))


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up online features for all labelled subscribers and report missing records."""
    labels = read_table(spark, data_dir, "train_label")
    return online.look_up_features(labels, read_table(spark, data_dir, ONLINE_STORE))


def online_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers whose online record is missing, stale or orphaned."""
    store = read_table(spark, data_dir, ONLINE_STORE)
    return online.audit_store(store, read_table(spark, data_dir, HISTORY))


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mismatch rate between online and offline features for the same snapshot date."""
    store = read_for_parsing(spark, data_dir, ONLINE_STORE)
    return online.compare_with_history(
        store, read_for_parsing(spark, data_dir, HISTORY)
    )


def _build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_production_model(read_table(spark, data_dir, TREES))
    requests = deduplicate_requests(
        read_for_parsing(spark, data_dir, "prediction_requests")
    )
    store = read_for_parsing(spark, data_dir, ONLINE_STORE)
    return answer_requests(checkpoint_frame(requests), store, model)


def predict_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per deduplicated request: a score with its features, or an error."""
    return _build_responses(spark, data_dir).select(*RESPONSE_COLUMNS, *FEATURES)


def prediction_log_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Log each successful response once and return the prediction log with each row's origin."""
    warehouse = register_parquet_tables(
        warehouse or Warehouse(spark), data_dir, PREDICTIONS
    )
    return logs.log_responses(warehouse, _build_responses(spark, data_dir)).select(
        F.when(F.col("request_id").isNull(), "log")
        .otherwise("request")
        .alias("origin"),
        F.coalesce("request_id", "prediction_id").alias("origin_id"),
        *TABLES[PREDICTIONS],
    )


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's latest logged prediction alongside the previous one."""
    return predictions.get_latest_predictions(read_table(spark, data_dir, PREDICTIONS))


def label_feedback_link(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match ground-truth labels to their predictions and write the repaired links."""
    warehouse = register_parquet_tables(
        warehouse or Warehouse(spark), data_dir, PREDICTIONS, FEEDBACK
    )
    return logs.repair_feedback_links(warehouse).select(
        "feedback_id",
        "msno",
        "actual_churn",
        "link_status",
        "prediction_id",
        "churn_probability",
        "model_version",
        "delay_days",
    )


def prediction_log_purge(
    spark: SparkSession,
    data_dir: str,
    before: datetime = RETENTION_START,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Purge old predictions, keep their feedback and return the remaining rows of both tables."""
    warehouse = register_parquet_tables(
        warehouse or Warehouse(spark), data_dir, PREDICTIONS, FEEDBACK
    )
    has_link = F.col("prediction_id").isNotNull()
    links_before_purge = warehouse.read(FEEDBACK).select(
        "feedback_id", has_link.alias("had_link")
    )
    logs.purge_predictions(warehouse, before)

    def select_audit_columns(
        table_name: str, df: DataFrame, id_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.col(id_column).alias("row_id"),
            "msno",
            "prediction_id",
            (F.col("had_link") & ~has_link).alias("link_cleared"),
        )

    prediction_log = warehouse.read(PREDICTIONS).withColumn("had_link", has_link)
    feedback = warehouse.read(FEEDBACK).join(links_before_purge, "feedback_id")
    prediction_rows = select_audit_columns(PREDICTIONS, prediction_log, "prediction_id")
    return prediction_rows.unionByName(
        select_audit_columns(FEEDBACK, feedback, "feedback_id")
    )


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk band transitions between each subscriber's consecutive scored snapshots."""
    return predictions.count_band_transitions(read_table(spark, data_dir, PREDICTIONS))
