"""Bulk serving of prediction requests from the online store."""

from collections.abc import Iterator
from http import HTTPStatus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.json_text import requested_subscriber
from churnlens.functions.risk import predicts_churn
from churnlens.models.scoring import churn_probability
from churnlens.models.trees import TreeModel
from churnlens.operators.online import (
    RECORD_FIELDS,
    decode_records,
    get_subscriber_records,
)
from churnlens.operators.skew import lookup_join

STATUS_OK = HTTPStatus.OK.value
STATUS_UNKNOWN_SUBSCRIBER = HTTPStatus.NOT_FOUND.value
STATUS_INVALID_BODY = HTTPStatus.UNPROCESSABLE_ENTITY.value
STATUS_UNREADABLE_RECORD = HTTPStatus.INTERNAL_SERVER_ERROR.value

RESPONSE_COLUMNS = (
    "request_id",
    "requested_at",
    "msno",
    "status",
    "churn_probability",
    "churn_prediction",
    "model_version",
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace each request body with its subscriber id, or null if the body is invalid."""
    return requests.withColumn("msno", requested_subscriber(F.col("body"))).drop("body")


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and deduplicate by ``request_id``; bodies are dropped before the shuffle."""
    parsed = parse_requests(requests)
    if parsed.isStreaming:
        # Deduplicate map-side: unlike a batch, a stream would shuffle every duplicate to one task.
        parsed = parsed.mapInArrow(_deduplicate_within_batches, parsed.schema)
    return parsed.dropDuplicates(["request_id"])


def _decode_requested_records(parsed: DataFrame, store: DataFrame) -> DataFrame:
    """Decode each requested record once, regardless of how many requests reference it.

    Each task hashes only its partition of the distinct ids and streams the much wider records
    through the join without sorting them.
    """
    requested_ids = parsed.select("msno").distinct().hint("shuffle_hash")
    records = decode_records(get_subscriber_records(store).join(requested_ids, "msno"))
    return records.withColumn("is_readable", F.size("bad_fields") == 0)


def _derive_status_code() -> Column:
    return (
        F.when(F.col("msno").isNull(), STATUS_INVALID_BODY)
        .when(F.col("is_readable").isNull(), STATUS_UNKNOWN_SUBSCRIBER)
        .when(F.col("is_readable"), STATUS_OK)
        .otherwise(STATUS_UNREADABLE_RECORD)
    )


def with_status(parsed: DataFrame, store: DataFrame) -> DataFrame:
    """Add the HTTP status code to each parsed request without scoring it."""
    records = _decode_requested_records(parsed, store).select("msno", "is_readable")
    joined = lookup_join(parsed, records, ["msno"])
    return joined.withColumn("status", _derive_status_code()).drop("is_readable")


def answer_requests(parsed: DataFrame, store: DataFrame, model: TreeModel) -> DataFrame:
    """Add status, probability, prediction, model version and the decoded record to each request.

    The status is 422 for an invalid body, 404 for a subscriber without a record, 500 for a record
    with an unparseable number, and otherwise 200. The three model columns are set only for 200.
    ``parsed`` is read more than once, so it should be persisted or checkpointed.
    """
    scores = _decode_requested_records(parsed, store).select(
        "msno", "is_readable", *RECORD_FIELDS, churn_probability(model).alias("score")
    )
    is_readable = F.col("is_readable")
    score = F.col("score")
    response_cols = {
        "status": _derive_status_code(),
        "churn_probability": F.when(is_readable, score),
        "churn_prediction": F.when(is_readable, predicts_churn(score).cast("int")),
        "model_version": F.when(is_readable, F.lit(model.version).cast("bigint")),
    }
    return (
        lookup_join(parsed, scores, ["msno"])
        .withColumns(response_cols)
        .drop("is_readable", "score")
    )
