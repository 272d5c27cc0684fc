"""Evaluation metrics for churn predictions.

Inputs are labeled predictions with a ``churn_probability`` and an ``outcome`` of 0 or 1. Metrics
are computed per group of ``keys``, without sorting a whole group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import utc_date
from churnlens.functions.json_text import parse_feature_json
from churnlens.functions.risk import row_log_loss
from churnlens.functions.segments import explode_segments
from churnlens.operators.history import deduplicate_documents_by_date
from churnlens.operators.ordered import with_running_sums
from churnlens.operators.skew import HotKeys, lookup_join
from churnlens.schemas import CATEGORICAL_FEATURES

DECILES = 10
THRESHOLD_STEPS = 100


def build_outcome_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``predictions`` and ``churners``."""
    return [
        F.count("*").alias("predictions"),
        F.count_if(F.col("outcome") == 1).alias("churners"),
    ]


def count_by_score(labeled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count predictions and churners per group and distinct probability."""
    return labeled_df.groupBy(*keys, "churn_probability").agg(
        *build_outcome_aggregates()
    )


def get_threshold_index(probability: Column, steps: int) -> Column:
    """Return the greatest ``k`` for which ``k / steps`` is at or below the probability.

    Flooring the product can be off by one due to floating-point error, e.g. for 0.29 * 100.
    """
    nearest = F.rint(probability * steps).cast("int")
    return nearest - (nearest / float(steps) > probability).cast("int")


def compute_roc_auc() -> Column:
    """Return a ROC AUC aggregate over distinct scores and their ``running_stayers`` counts.

    Each churner/non-churner pair counts as 1 if the churner scores higher and 0.5 if they tie.
    """
    negatives_below = F.col("running_stayers") - F.col("stayers") / 2
    pair_count = F.sum("churners").cast("double") * F.sum("stayers")
    return F.try_divide(F.sum(F.col("churners") * negatives_below), pair_count)


def compute_ranking_metrics(labeled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return counts, mean probability, exact AUC (null for single-class groups) and log loss."""
    score = F.col("churn_probability")
    predictions = F.col("predictions")
    positives = F.col("churners")
    negatives = F.col("stayers")
    score_counts = count_by_score(labeled_df, keys).withColumn(
        "stayers", predictions - positives
    )
    loss = positives * row_log_loss(score, F.lit(1)) + negatives * row_log_loss(
        score, F.lit(0)
    )
    return (
        with_running_sums(score_counts, keys, ["churn_probability"], ["stayers"])
        .groupBy(*keys)
        .agg(
            F.sum(predictions).alias("predictions"),
            F.sum(positives).alias("churners"),
            (F.sum(score * predictions) / F.sum(predictions)).alias("mean_probability"),
            compute_roc_auc().alias("auc"),
            (F.sum(loss) / F.sum(predictions)).alias("log_loss"),
        )
    )


def compute_metrics_by_segment(
    labeled_df: DataFrame, history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ranking metrics by gender, city and payment method as of the snapshot date."""
    features = parse_feature_json(
        deduplicate_documents_by_date(history), CATEGORICAL_FEATURES
    )
    join_keys = ["msno", "snapshot_date"]
    scores = labeled_df.select(*join_keys, "churn_probability", "outcome")
    segmented = lookup_join(scores, features, join_keys, hot=hot_keys).select(
        "churn_probability", "outcome", explode_segments()
    )
    return compute_ranking_metrics(segmented, ["dimension", "segment"])


def compute_daily_metrics(
    labeled_df: DataFrame, min_auc: float, max_log_loss: float
) -> DataFrame:
    """Return AUC and log loss per UTC prediction date, flagging threshold breaches."""
    dated_df = labeled_df.withColumn("monitor_date", utc_date(F.col("created_at")))

    def build_metric(name: str, threshold: float, is_breached: Column) -> Column:
        return F.struct(
            F.lit(name).alias("metric_name"),
            F.col(name).alias("metric_value"),
            F.lit(float(threshold)).alias("threshold"),
            F.coalesce(is_breached, F.lit(False)).alias("drift_detected"),
        )

    metrics = F.array(
        build_metric("auc", min_auc, F.col("auc") < min_auc),
        build_metric("log_loss", max_log_loss, F.col("log_loss") > max_log_loss),
    )
    return compute_ranking_metrics(dated_df, ["monitor_date"]).select(
        "monitor_date", F.inline(metrics)
    )


def compute_lift_by_decile(labeled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return lift and cumulative gain per group and decile; decile 1 has the highest scores."""
    scores = labeled_df.select(
        *keys, "prediction_id", "churn_probability", "outcome"
    ).withColumn("rows", F.lit(1))
    ranked = with_running_sums(
        scores, keys, [F.desc("churn_probability"), "prediction_id"], ["rows"]
    )
    decile = F.expr(f"{DECILES} * (running_rows - 1) div total_rows + 1").cast("int")
    decile_stats = ranked.groupBy(*keys, decile.alias("decile")).agg(
        *build_outcome_aggregates(), F.min("churn_probability").alias("min_probability")
    )
    group_window = Window.partitionBy(*keys)
    total_churners = F.sum("churners").over(group_window)
    base_rate = total_churners / F.sum("predictions").over(group_window)
    cumulative_churners = F.sum("churners").over(group_window.orderBy("decile"))
    return decile_stats.withColumns(
        {
            "lift": F.try_divide(F.col("churners") / F.col("predictions"), base_rate),
            "cumulative_gain": F.try_divide(cumulative_churners, total_churners),
        }
    )


def sweep_thresholds(labeled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the confusion matrix, precision and recall at every whole percent from 0 to 100."""
    step = get_threshold_index(F.col("churn_probability"), THRESHOLD_STEPS).alias(
        "step"
    )
    thresholds = F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS))
    predicted_positive = F.col("step") >= F.col("threshold_pct")
    positives = F.col("churners")
    negatives = F.col("predictions") - F.col("churners")

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    tp = F.col("true_positives")
    return (
        labeled_df.groupBy(*keys, step)
        .agg(*build_outcome_aggregates())
        .withColumn("threshold_pct", F.explode(thresholds))
        .groupBy(*keys, "threshold_pct")
        .agg(
            sum_if(positives, predicted_positive).alias("true_positives"),
            sum_if(negatives, predicted_positive).alias("false_positives"),
            sum_if(positives, ~predicted_positive).alias("false_negatives"),
            sum_if(negatives, ~predicted_positive).alias("true_negatives"),
        )
        .withColumn("precision", F.try_divide(tp, tp + F.col("false_positives")))
        .withColumn("recall", F.try_divide(tp, tp + F.col("false_negatives")))
    )
