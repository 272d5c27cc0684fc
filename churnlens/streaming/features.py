"""Streaming updates to usage and billing features, including arbitrarily late data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnlens.errors import InvalidInputError
from churnlens.operators.billing import running_billing_features
from churnlens.operators.usage import build_usage_features
from churnlens.sources.warehouse import Release, Warehouse
from churnlens.streaming.runner import publish_batches

USAGE_TABLE = "usage_features"
BILLING_TABLE = "billing_features"


def _start_upsert_stream(
    features: DataFrame,
    warehouse: Warehouse,
    table: str,
    reference_date: date,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert each batch. State is tied to the reference date, so restarts must use the same one."""
    date_key = f"{table}_date"
    requested_date = reference_date.isoformat()
    if warehouse.entry(date_key, requested_date) != requested_date:
        raise InvalidInputError(f"{table} is kept as of {warehouse.entry(date_key)}.")

    def upsert_batch(batch: DataFrame, release: Release) -> None:
        release.upsert(table, batch, ["msno"])
        release.note(date_key, requested_date)

    return publish_batches(features, warehouse, table, upsert_batch, trigger_interval)


def stream_usage_features(
    logs: DataFrame,
    warehouse: Warehouse,
    reference_date: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the ten usage features for subscribers affected by each batch of log rows."""
    features = build_usage_features(logs, reference_date)
    return _start_upsert_stream(
        features, warehouse, USAGE_TABLE, reference_date, trigger_interval
    )


def stream_billing_features(
    transactions: DataFrame,
    warehouse: Warehouse,
    reference_date: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the five billing features for subscribers affected by each batch of transactions."""
    features = running_billing_features(transactions, reference_date)
    return _start_upsert_stream(
        features, warehouse, BILLING_TABLE, reference_date, trigger_interval
    )
