"""Maintain compact daily summaries for computing rolling metrics without scanning raw rows.

Each run overwrites only the days present in its input, so it only needs the rows for new or
changed days.
"""

from pyspark.sql import DataFrame

from churnlens.operators.sketches import build_listener_sketches, score_summaries
from churnlens.sources.warehouse import Warehouse

LISTENER_SKETCHES = "listener_sketches"
SCORE_SUMMARIES = "score_summaries"


def summarise_listeners(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Upsert a sketch of each day's listeners, and return the full table."""
    with warehouse.release() as release:
        release.upsert(
            LISTENER_SKETCHES, build_listener_sketches(logs), ["activity_date"]
        )
    return warehouse.read(LISTENER_SKETCHES)


def summarise_scores(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    """Upsert score quantiles per model version and day, and return the full table."""
    merge_keys = ["model_version", "prediction_date"]
    with warehouse.release() as release:
        release.upsert(SCORE_SUMMARIES, score_summaries(predictions), merge_keys)
    return warehouse.read(SCORE_SUMMARIES)
