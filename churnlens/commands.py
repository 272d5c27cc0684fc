"""CLI command handlers.

Each handler takes the warehouse and its own options and returns a small report to print. Its
docstring is used as the command's help text.
"""

import inspect
import json
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.jobs import daily, features, labels, loading, logs, scoring, training
from churnlens.jobs.chain import run_pipeline
from churnlens.models.boosting import BoostingSettings
from churnlens.models.registry import list_model_versions, load_published_model
from churnlens.models.scoring import with_scores
from churnlens.operators import history, online, quality, serving
from churnlens.plans.catalog import QUERIES
from churnlens.schemas import FEATURES, RAW_TABLES
from churnlens.sources.folders import Folder
from churnlens.sources.key_value import FileStore
from churnlens.sources.layout import read_subscriber_rows
from churnlens.sources.manifest import build_manifest
from churnlens.sources.tables import read_for_parsing, require_rows, stream_table
from churnlens.sources.warehouse import Warehouse
from churnlens.streaming import predictions, requests
from churnlens.streaming.deliveries import stream_deliveries
from churnlens.streaming.features import stream_billing_features, stream_usage_features


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return [json.loads(text) for (text,) in json_df.toLocalIterator()]


def _preview_rows(df: DataFrame, rows: int | None) -> dict:
    """Return the total row count and the first ``rows`` rows, or all rows if it is None."""
    preview_df = df if rows is None else df.limit(rows)
    return {"total": df.count(), "rows": _collect_as_dicts(preview_df)}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _score_subscribers(
    warehouse: Warehouse, from_history: bool, model: str
) -> DataFrame:
    if from_history:
        subscribers_df = history.build_scoring_rows(warehouse.read(features.HISTORY))
    else:
        subscribers_df = require_rows(
            warehouse.read(features.SNAPSHOT), "rows in the snapshot"
        )
    return with_scores(subscribers_df, load_published_model(warehouse, model))


def ingest(
    warehouse: Warehouse, buckets: int | None, null_words: list[str], **paths: str
) -> dict:
    """Load the four raw CSV files by header name, bucketed by subscriber."""
    return loading.ingest_csv_files(warehouse, paths, buckets, null_words)


def bulk_load(warehouse: Warehouse, folder: str) -> dict:
    """Load a folder's four raw CSV files by column position, using manifest.json if present."""
    source_dir = Folder(warehouse.spark, folder)
    if source_dir.holds("manifest.json"):
        return loading.bulk_load(
            warehouse, json.loads(source_dir.read_text("manifest.json"))
        )
    return loading.bulk_load(warehouse, build_manifest(folder))


def adopt(warehouse: Warehouse, folder: str, tables: list[str]) -> dict:
    """Register Parquet tables that are not yet in the warehouse, without copying them."""
    source_dir = Folder(warehouse.spark, folder)
    new_tables = [
        name
        for name in tables
        if source_dir.holds(f"{name}.parquet") and not warehouse.has(name)
    ]
    loading.register_parquet_tables(warehouse, folder, *new_tables)
    return {"adopted": new_tables}


def check(warehouse: Warehouse) -> dict:
    """Count the rows in each raw table and preview ten labelled subscribers with their city."""
    tables = loading.read_raw_tables(warehouse)
    preview_df = quality.label_member_preview(
        tables["train_label"], tables["members"], rows=10
    )
    return {
        "rows": dict(quality.count_table_rows(tables).collect()),
        "preview": _collect_as_dicts(preview_df),
    }


def subscriber(warehouse: Warehouse, msno: str, rows: int | None) -> dict:
    """Show one subscriber's rows in each ingested raw table."""
    return {
        name: _preview_rows(read_subscriber_rows(warehouse, name, msno), rows)
        for name in RAW_TABLES
    }


def snapshot(
    warehouse: Warehouse, reference_date: date | None, point_in_time: bool
) -> dict:
    """Overwrite the feature snapshot. The reference date defaults to the latest in the data."""
    tables = loading.read_raw_tables(warehouse)
    return features.build_snapshot(
        warehouse, tables, reference_date, point_in_time
    ).report()


def derive_labels(warehouse: Warehouse, dates: list[date], grace_days: int) -> dict:
    """Derive and store churn labels from billing history for the given past dates."""
    transactions_df = warehouse.read("billing_transactions")
    labels_df = labels.derive_labels(warehouse, transactions_df, dates, grace_days)
    return {
        "rows_written": labels_df.count(),
        "churners": labels_df.filter("is_churn = 1").count(),
    }


def backfill(warehouse: Warehouse, dates: list[date]) -> dict:
    """Backfill point-in-time billing and usage features for the given past dates."""
    features_df = features.backfill_features(
        warehouse, loading.read_raw_tables(warehouse), dates
    )
    return {"rows_written": features_df.count()}


def keep_history(warehouse: Warehouse) -> dict:
    """Upsert the snapshot into the feature history."""
    merged_df = features.upsert_history(
        warehouse, warehouse.read(features.SNAPSHOT), _utc_now()
    )
    return dict(merged_df.groupBy("action").count().collect())


def publish_online(warehouse: Warehouse, prefix: str, store: str | None) -> dict:
    """Upsert the snapshot into the warehouse's online store or an external store."""
    snapshot_df = warehouse.read(features.SNAPSHOT)
    if store:
        external_store = FileStore(warehouse.spark, store)
        return {
            "rows_written": features.publish_external(
                external_store, snapshot_df, prefix
            )
        }
    return {"rows_written": features.publish_online(warehouse, snapshot_df, prefix)}


def train(
    warehouse: Warehouse, from_history: bool, model: str, **settings: float
) -> dict:
    """Train a model, evaluate it on a holdout set, and promote it."""
    if from_history:
        labels_df = warehouse.read("train_label")
        training_df = history.build_training_rows(
            labels_df, warehouse.read(features.HISTORY)
        )
    else:
        training_df = warehouse.read(features.SNAPSHOT)
    hyperparams = BoostingSettings(**settings)
    return training.train_and_publish(
        warehouse, training_df, hyperparams, model
    ).run.report()


def retrain(warehouse: Warehouse, cut_off: date, model: str, **settings: float) -> dict:
    """Train on feedback before a cutoff date, evaluate on the rest, and promote the model."""
    feedback_df = warehouse.read(logs.FEEDBACK)
    hyperparams = BoostingSettings(**settings)
    examples_df = history.build_feedback_examples(
        feedback_df, warehouse.read(features.HISTORY)
    )
    return training.retrain_on_feedback(
        warehouse, examples_df, cut_off, hyperparams, model
    ).run.report()


def versions(warehouse: Warehouse, model: str, rows: int | None) -> dict:
    """List a model's versions, newest first, with their stage, parameters and metrics."""
    versions_df = list_model_versions(warehouse, model).drop(
        "preparation", "input_schema", "input_examples"
    )
    return _preview_rows(versions_df.orderBy(F.desc("model_version")), rows)


def run(
    warehouse: Warehouse,
    reference_date: date | None,
    model: str,
    prefix: str,
    store: str | None,
    **settings: float,
) -> dict:
    """Run the scheduled pipeline: build the snapshot, train a model, publish online features."""
    tables = loading.read_raw_tables(warehouse)
    hyperparams = BoostingSettings(**settings)
    external_store = FileStore(warehouse.spark, store) if store else None
    return run_pipeline(
        warehouse, tables, reference_date, hyperparams, model, prefix, external_store
    ).report()


def run_day(warehouse: Warehouse, folder: str, run_date: date, model: str) -> dict:
    """Load a folder's CSV deliveries table, then refresh features and score every subscriber."""
    deliveries_df = read_for_parsing(warehouse.spark, folder, "csv_deliveries")
    return {
        "rows_written": daily.run_day(warehouse, deliveries_df, run_date, model).count()
    }


def score(warehouse: Warehouse, from_history: bool, model: str) -> dict:
    """Score and rank every subscriber with the production model."""
    scores_df = scoring.publish_scores(
        warehouse, _score_subscribers(warehouse, from_history, model), name=model
    )
    return {"rows_written": scores_df.count()}


def report(warehouse: Warehouse, from_history: bool, model: str) -> dict:
    """Store and print the retention report: metrics, risk bands, flags, segments and watchlist."""
    scored_df = _score_subscribers(warehouse, from_history, model)
    return _collect_as_dicts(
        scoring.publish_report(warehouse, scored_df, _utc_now(), name=model)
    )[0]


def predict(warehouse: Warehouse, msno: list[str], model: str) -> list[dict]:
    """Score a few subscribers using their online features."""
    requests_df = warehouse.spark.createDataFrame(
        [(value,) for value in msno], "msno string"
    )
    records_df = online.prune_store(warehouse.read(features.ONLINE_STORE), requests_df)
    responses_df = serving.answer_requests(
        requests_df, records_df, load_published_model(warehouse, model)
    )
    return _collect_as_dicts(
        responses_df.withColumn("features", F.struct(*FEATURES)).drop(*FEATURES)
    )


def log_responses(warehouse: Warehouse) -> dict:
    """Append successful responses from serve to the prediction log, without duplicates."""
    return {
        "log_rows": logs.log_responses(
            warehouse, warehouse.read(requests.RESPONSES)
        ).count()
    }


def link_feedback(warehouse: Warehouse) -> dict:
    """Repair the links from ground-truth feedback to the corresponding predictions."""
    return dict(
        logs.repair_feedback_links(warehouse).groupBy("link_status").count().collect()
    )


def monitor(warehouse: Warehouse, least_auc: float, most_log_loss: float) -> dict:
    """Append each new day's AUC and log loss to the monitoring log."""
    metrics_df = logs.log_daily_quality(warehouse, _utc_now(), least_auc, most_log_loss)
    return {
        "rows_added": metrics_df.count(),
        "breaches": metrics_df.filter("drift_detected").count(),
    }


def purge(warehouse: Warehouse, before: datetime) -> dict:
    """Delete logged predictions older than a cutoff and clear the feedback links to them."""
    logs.purge_predictions(warehouse, before)
    return {"log_rows": warehouse.read(logs.PREDICTIONS).count()}


def compact(warehouse: Warehouse, tables: list[str]) -> dict:
    """Compact appended tables into large files and list unused folders."""
    for name in tables:
        warehouse.compact(name)
    return {"unused_folders": warehouse.unused_folders()}


def serve(warehouse: Warehouse, folder: str, every: str | None, model: str) -> None:
    """Stream prediction requests from a folder and respond to each exactly once."""
    stream_df = stream_table(warehouse.spark, folder, "prediction_requests")
    requests.stream_predictions(stream_df, warehouse, every, model).awaitTermination()


def follow_traffic(warehouse: Warehouse, folder: str, every: str | None) -> None:
    """Stream prediction requests from a folder and count them per hour and caller."""
    stream_df = stream_table(warehouse.spark, folder, "prediction_requests")
    requests.stream_request_traffic(stream_df, warehouse, every).awaitTermination()


def follow_deliveries(warehouse: Warehouse, folder: str, every: str | None) -> None:
    """Stream CSV deliveries from a folder, then validate and load them."""
    stream_df = stream_table(warehouse.spark, folder, "csv_deliveries")
    stream_deliveries(stream_df, warehouse, every).awaitTermination()


def follow_usage(
    warehouse: Warehouse, folder: str, as_of: date, every: str | None
) -> None:
    """Stream listening logs from a folder and update usage features."""
    stream_df = stream_table(warehouse.spark, folder, "user_logs")
    stream_usage_features(stream_df, warehouse, as_of, every).awaitTermination()


def follow_billing(
    warehouse: Warehouse, folder: str, as_of: date, every: str | None
) -> None:
    """Stream billing transactions from a folder and update billing features."""
    stream_df = stream_table(warehouse.spark, folder, "billing_transactions")
    stream_billing_features(stream_df, warehouse, as_of, every).awaitTermination()


def follow_alerts(warehouse: Warehouse, folder: str, every: str | None) -> None:
    """Stream logged predictions from a folder and raise high-risk alerts."""
    stream_df = stream_table(warehouse.spark, folder, logs.PREDICTIONS)
    predictions.stream_risk_alerts(stream_df, warehouse, every).awaitTermination()


def follow_quality(
    warehouse: Warehouse, folder: str, feedback: str, every: str | None
) -> None:
    """Stream predictions and feedback from two folders and update model quality metrics."""
    predictions_df = stream_table(warehouse.spark, folder, logs.PREDICTIONS)
    feedback_df = stream_table(warehouse.spark, feedback, logs.FEEDBACK)
    predictions.stream_feedback_quality(
        predictions_df, feedback_df, warehouse, every
    ).awaitTermination()


def query(warehouse: Warehouse, name: str, folder: str, rows: int | None) -> dict:
    """Run a predefined query on a folder of Parquet tables and save its output as <name>_result."""
    query_fn, table = QUERIES[name], f"{name}_result"
    needs_warehouse = "warehouse" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        warehouse.spark, folder, **({"warehouse": warehouse} if needs_warehouse else {})
    )
    with warehouse.release() as release:
        stored_df = release.replace(table, result_df)
    return {"table": table, **_preview_rows(stored_df, rows)}
