"""Streaming jobs that serve prediction requests and monitor request traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import utc_hour
from churnlens.jobs.features import ONLINE_STORE
from churnlens.models.registry import DEFAULT_MODEL, load_published_model
from churnlens.operators import serving
from churnlens.operators.online import prune_store
from churnlens.schemas import UNKNOWN
from churnlens.session import checkpoint_frame, temporary_settings
from churnlens.sources.warehouse import Release, Warehouse
from churnlens.streaming.runner import add_to_totals, publish_batches

RESPONSES = "prediction_responses"
TRAFFIC = "request_traffic"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_VISITORS = "request_traffic_visitors"
_TRAFFIC_KEY = ["hour_start", "request_source"]
_STATUS_COUNTS = {
    "served": serving.STATUS_OK,
    "not_found": serving.STATUS_UNKNOWN_SUBSCRIBER,
    "invalid": serving.STATUS_INVALID_BODY,
    "failed": serving.STATUS_UNREADABLE_RECORD,
}


def stream_predictions(
    requests: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> StreamingQuery:
    """Append one response per unique request, including rejected and late-arriving requests.

    The production model is loaded once at startup. The online store is re-read for every batch.
    """
    model = load_published_model(warehouse, model_name)
    aqe_settings = {_AQE_ENABLED_KEY: requests.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def serve_batch(batch: DataFrame, release: Release) -> None:
        batch_requests = checkpoint_frame(batch)
        # Spark disables AQE for stateful streams. The plan is stateless after the checkpoint, so
        # restore the setting to let task and file counts scale with the batch size.
        with temporary_settings(batch_requests.sparkSession, aqe_settings):
            store = prune_store(release.read(ONLINE_STORE), batch_requests)
            release.append(
                RESPONSES, serving.answer_requests(batch_requests, store, model)
            )

    return publish_batches(
        serving.deduplicate_requests(requests),
        warehouse,
        RESPONSES,
        serve_batch,
        trigger_interval,
    )


def _register_new_visitors(visits: DataFrame, release: Release) -> DataFrame:
    """Store and return the subscribers not yet seen for each hour and request source."""
    visitors = visits.filter(F.col("msno").isNotNull()).select(*_TRAFFIC_KEY, "msno")
    if release.has(_VISITORS):
        # A literal bound is pushed down to the scan, which then skips the files of earlier hours.
        (min_hour_seconds,) = visitors.agg(F.unix_seconds(F.min("hour_start"))).first()
        is_recent = F.col("hour_start") >= F.timestamp_seconds(F.lit(min_hour_seconds))
        existing_visitors = release.read(_VISITORS).filter(is_recent)
        visitors = visitors.join(existing_visitors, visitors.columns, "left_anti")
    return release.append(_VISITORS, visitors)


def _update_traffic_counts(batch: DataFrame, release: Release) -> None:
    hour = utc_hour(F.col("requested_at")).alias("hour_start")
    source = F.coalesce("request_source", F.lit(UNKNOWN)).alias("request_source")
    visits = checkpoint_frame(
        batch.groupBy(hour, source, "msno").agg(F.count("*").alias("requests"))
    )
    status_counts = [
        F.when(F.col("status") == status, F.col("requests")).alias(name)
        for name, status in _STATUS_COUNTS.items()
    ]
    status_df = serving.with_status(
        visits, prune_store(release.read(ONLINE_STORE), visits)
    )
    new_visitors = _register_new_visitors(visits, release).select(
        *_TRAFFIC_KEY, F.lit(1).alias("subscribers")
    )
    deltas = status_df.select(*_TRAFFIC_KEY, "requests", *status_counts).unionByName(
        new_visitors, allowMissingColumns=True
    )
    add_to_totals(release, TRAFFIC, deltas.fillna(0), _TRAFFIC_KEY)


def stream_request_traffic(
    requests: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain request, status and distinct subscriber counts per UTC hour and request source.

    A subscriber is counted only on their first request per hour and source. This makes the
    distinct count additive too, so a batch never rescans earlier requests.
    """
    unique_requests = serving.deduplicate_requests(requests)
    return publish_batches(
        unique_requests, warehouse, TRAFFIC, _update_traffic_counts, trigger_interval
    )
