"""Query the prediction log and link predictions to delayed outcome feedback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import utc_date
from churnlens.functions.risk import is_probability, risk_band
from churnlens.operators.ordered import as_of_join
from churnlens.operators.skew import lookup_join
from churnlens.session import checkpoint_frame

# Chronological order. The ID breaks ties, since a batch run gives many rows the same timestamp.
LOG_ORDER = ("created_at", "prediction_id")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the predictions whose score is a valid probability."""
    return predictions.filter(is_probability(F.col("churn_probability")))


def join_prediction_outcomes(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Join valid predictions to their latest feedback ``outcome``, keeping only 0 or 1."""
    outcomes = (
        feedback.filter(F.col("prediction_id").isNotNull())
        .groupBy("prediction_id")
        .agg(F.max_by("actual_churn", "feedback_id").cast("int").alias("outcome"))
        .filter(F.col("outcome").isin(0, 1))
    )
    return filter_valid_predictions(predictions).join(outcomes, "prediction_id")


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return each subscriber's latest prediction, previous probability and prediction count.

    Spark applies the rank limit map-side, so a hot key shuffles at most two rows per task.
    """
    recency_window = Window.partitionBy("msno").orderBy(*map(F.desc, LOG_ORDER))
    latest_two = predictions.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") <= 2)
    details = F.struct(
        *reversed(LOG_ORDER), "churn_probability", "churn_label", "model_version"
    )
    previous_score = F.when(F.col("recency") == 2, F.col("churn_probability"))
    summary = latest_two.groupBy("msno").agg(
        F.min_by(details, "recency").alias("newest"),
        F.max(previous_score).alias("previous_probability"),
    )
    counts = predictions.groupBy("msno").agg(F.count("*").alias("prediction_count"))
    return summary.join(counts, "msno").select(
        "msno", "newest.*", "previous_probability", "prediction_count"
    )


def link_feedback(feedback: DataFrame, predictions: DataFrame) -> DataFrame:
    """Link each feedback row to a prediction and record its ``link_status``.

    A valid ``prediction_id`` is kept (``linked``). Otherwise, use the latest prediction for the
    same subscriber and snapshot as of the feedback time (``matched``), or set the ID to null if
    there is none (``unmatched``).
    """
    details = F.struct(*LOG_ORDER, "churn_probability", "model_version")
    has_link = F.col("prediction_id").isNotNull()
    prediction = F.col("prediction")
    lookup = predictions.select("prediction_id", details.alias("prediction"))
    joined = checkpoint_frame(
        lookup_join(feedback.filter(has_link), lookup, ["prediction_id"])
    )
    linked = joined.filter(prediction.isNotNull()).withColumn(
        "link_status", F.lit("linked")
    )

    dangling = joined.filter(prediction.isNull()).drop("prediction")
    unlinked = feedback.filter(~has_link).unionByName(dangling)
    fallback_matches = as_of_join(
        unlinked,
        predictions,
        ["msno", "snapshot_date"],
        "created_at",
        details,
        "prediction",
    ).withColumn(
        "link_status", F.when(prediction.isNull(), "unmatched").otherwise("matched")
    )

    resolved_columns = {
        "prediction_id": prediction["prediction_id"],
        "churn_probability": prediction["churn_probability"],
        "model_version": prediction["model_version"],
        "delay_days": F.datediff("feedback_date", utc_date(prediction["created_at"])),
    }
    return (
        linked.unionByName(fallback_matches)
        .withColumns(resolved_columns)
        .drop("prediction")
    )


def clear_dangling_links(feedback: DataFrame, predictions: DataFrame) -> DataFrame:
    """Set ``prediction_id`` to null where it has no match in ``predictions``."""
    has_link = F.col("prediction_id").isNotNull()
    lookup = predictions.select("prediction_id", F.col("prediction_id").alias("target"))
    joined = lookup_join(feedback.filter(has_link), lookup, ["prediction_id"])
    repaired = joined.withColumn("prediction_id", F.col("target")).drop("target")
    return feedback.filter(~has_link).unionByName(repaired)


def count_band_transitions(predictions: DataFrame) -> DataFrame:
    """Count subscribers per risk band transition between their consecutive scored snapshots."""
    latest_score = F.max_by("churn_probability", F.struct(*LOG_ORDER)).alias(
        "churn_probability"
    )
    bands = (
        filter_valid_predictions(predictions)
        .groupBy("msno", "snapshot_date")
        .agg(latest_score)
        .withColumn("to_band", risk_band(F.col("churn_probability")))
    )
    date_window = Window.partitionBy("msno").orderBy("snapshot_date")
    from_band_window = Window.partitionBy("snapshot_date", "from_band")
    return (
        bands.withColumn("from_band", F.lag("to_band", default="new").over(date_window))
        .groupBy("snapshot_date", "from_band", "to_band")
        .agg(F.count("*").alias("user_count"))
        .withColumn(
            "share", F.col("user_count") / F.sum("user_count").over(from_band_window)
        )
    )
