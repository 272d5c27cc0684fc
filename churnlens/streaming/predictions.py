"""Streaming model quality metrics and high-risk alerts from the prediction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.risk import is_high_risk, row_log_loss
from churnlens.operators.ordered import with_previous
from churnlens.operators.predictions import LOG_ORDER, filter_valid_predictions
from churnlens.operators.skew import lookup_join
from churnlens.session import checkpoint_frame
from churnlens.sources.warehouse import Release, Warehouse
from churnlens.streaming.runner import add_to_totals, publish_batches

QUALITY_TABLE = "feedback_quality"
ALERTS_TABLE = "risk_alerts"

_CONTRIBUTIONS = "feedback_quality_contributions"
_TOTALS = "feedback_quality_totals"
_SCORES = "risk_alerts_scores"
_LATEST = "risk_alerts_latest_scores"

_QUALITY_KEY = ["model_version", "snapshot_date"]
_AMOUNTS = ("predictions", "churners", "correct", "loss")
_SCORE_COLUMNS = ("prediction_id", "msno", "created_at", "churn_probability")


def _aggregate_quality_contributions(
    predictions: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Emit a prediction's contribution to the metrics whenever it or its feedback arrives.

    A stream-stream join would keep every feedback row in state indefinitely. Aggregating the union
    of both streams keeps one small state row per prediction, regardless of arrival order.
    """
    served = F.struct(*_QUALITY_KEY, "churn_probability", "churn_label").alias("served")
    linked_feedback = feedback.filter(F.col("prediction_id").isNotNull())
    latest_outcome = F.max_by("actual_churn", "feedback_id").alias("outcome")
    matched_df = (
        filter_valid_predictions(predictions)
        .select("prediction_id", served)
        .unionByName(
            linked_feedback.select("prediction_id", "feedback_id", "actual_churn"),
            allowMissingColumns=True,
        )
        .groupBy("prediction_id")
        .agg(F.max("served").alias("served"), latest_outcome)
        .filter(F.col("served").isNotNull() & F.col("outcome").isNotNull())
        .select("prediction_id", "served.*", "outcome")
    )
    outcome = F.col("outcome")
    is_valid = outcome.isin(0, 1)
    # Decimal sums are exact, so retracting a contribution leaves no rounding error in the totals.
    loss = F.when(
        is_valid, row_log_loss(F.col("churn_probability"), outcome)
    ).otherwise(0.0)
    return matched_df.select(
        "prediction_id",
        *_QUALITY_KEY,
        is_valid.cast("bigint").alias("predictions"),
        (outcome == 1).cast("bigint").alias("churners"),
        (is_valid & (outcome == F.col("churn_label"))).cast("bigint").alias("correct"),
        loss.cast("decimal(18,16)").alias("loss"),
    )


def _update_quality_metrics(changed: DataFrame, release: Release) -> None:
    existing_df = release.read(_CONTRIBUTIONS) if release.has(_CONTRIBUTIONS) else None
    changed = release.upsert(_CONTRIBUTIONS, changed, ["prediction_id"])
    deltas = changed.drop("prediction_id")
    if existing_df is not None:
        # IDs increase over time, so this lower bound lets the scan skip older predictions.
        (min_id,) = changed.agg(F.min("prediction_id")).first()
        recent_df = existing_df.filter(F.col("prediction_id") >= min_id)
        replaced_df = recent_df.join(changed, "prediction_id", "left_semi")
        retractions = [(-F.col(name)).alias(name) for name in _AMOUNTS]
        deltas = deltas.unionByName(replaced_df.select(*_QUALITY_KEY, *retractions))
    totals = add_to_totals(release, _TOTALS, deltas, _QUALITY_KEY).filter(
        F.col("predictions") > 0
    )
    mean_loss = F.col("loss").cast("double") / F.col("predictions")
    release.replace(
        QUALITY_TABLE, totals.withColumn("log_loss", mean_loss).drop("loss")
    )


def stream_feedback_quality(
    predictions: DataFrame,
    feedback: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain outcome counts, correct predictions and log loss per model version and snapshot.

    Feedback may arrive before its prediction, and a correction replaces the earlier outcome.
    """
    contributions = _aggregate_quality_contributions(predictions, feedback)
    return publish_batches(
        contributions,
        warehouse,
        QUALITY_TABLE,
        _update_quality_metrics,
        trigger_interval,
    )


def _score_struct() -> Column:
    return F.struct(*LOG_ORDER, "churn_probability")


def _read_adjacent_scores(new_scores: DataFrame, release: Release) -> DataFrame:
    """Return the stored scores that may be adjacent to the new scores in event-time order.

    A new score either follows its subscriber's latest score or falls between a later stored score
    and its recorded predecessor, so rows older than the earliest new score can be skipped.
    """
    (min_micros,) = new_scores.agg(F.unix_micros(F.min("created_at"))).first()
    recent_scores = release.read(_SCORES).filter(
        F.col("created_at") >= F.timestamp_micros(F.lit(min_micros))
    )
    subscribers = new_scores.select("msno").distinct()
    candidates = lookup_join(recent_scores, subscribers, ["msno"], "left_semi").select(
        "msno", F.inline(F.array_compact(F.array(_score_struct(), "previous")))
    )
    return candidates.unionByName(
        release.read(_LATEST).join(subscribers, "msno", "left_semi")
    ).distinct()


def _upsert_scores_with_previous(batch: DataFrame, release: Release) -> DataFrame:
    """Store and return new scores and their immediate successors, each with its ``previous``."""
    scores = checkpoint_frame(batch.withColumn("is_new", F.lit(True)))
    if release.has(_SCORES):
        stored_scores = _read_adjacent_scores(scores, release).withColumn(
            "is_new", F.lit(False)
        )
        scores = checkpoint_frame(scores.unionByName(stored_scores))
    latest_scores = scores.groupBy("msno").agg(F.max(_score_struct()).alias("score"))
    release.upsert(_LATEST, latest_scores.select("msno", "score.*"), ["msno"])

    lagged_scores = with_previous(
        scores, ["msno"], LOG_ORDER, ["churn_probability", "is_new"]
    )
    previous = F.col("previous").dropFields("is_new").alias("previous")
    updates = lagged_scores.filter("is_new OR previous.is_new").select(
        *_SCORE_COLUMNS, previous
    )
    return release.append(_SCORES, updates)


def _update_alerts(batch: DataFrame, release: Release) -> None:
    high_risk_df = _upsert_scores_with_previous(batch, release).filter(
        is_high_risk(F.col("churn_probability"))
    )
    previous_prob = F.col("previous.churn_probability")
    should_alert = previous_prob.isNull() | ~is_high_risk(previous_prob)
    alerts = high_risk_df.filter(should_alert).select(
        *_SCORE_COLUMNS, previous_prob.alias("previous_probability")
    )
    release.upsert(
        ALERTS_TABLE,
        alerts,
        ["prediction_id"],
        withdrawn=high_risk_df.filter(~should_alert),
    )


def stream_risk_alerts(
    predictions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert for each served score that moves its subscriber into the high-risk band.

    Scores are evaluated in event-time order, so a late-arriving score may add, update or retract
    an alert.
    """
    scores = filter_valid_predictions(predictions).select(*_SCORE_COLUMNS)
    return publish_batches(
        scores, warehouse, ALERTS_TABLE, _update_alerts, trigger_interval
    )
