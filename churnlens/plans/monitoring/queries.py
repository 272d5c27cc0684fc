"""Queries that evaluate served predictions against outcomes and detect feature and score drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.jobs.features import HISTORY
from churnlens.jobs.loading import register_parquet_tables
from churnlens.jobs.logs import (
    FEEDBACK,
    MIN_AUC,
    MONITORING,
    MAX_LOG_LOSS,
    PREDICTIONS,
    log_daily_quality,
)
from churnlens.jobs.summaries import summarise_scores
from churnlens.operators import calibration, drift, evaluation, sketches
from churnlens.operators.predictions import join_prediction_outcomes
from churnlens.operators.quantiles import compute_approx_percentiles
from churnlens.operators.skew import HotKeys
from churnlens.plans.defaults import RUN_TIME
from churnlens.sources.tables import read_for_parsing, read_table
from churnlens.sources.warehouse import Warehouse

_BY_VERSION = ["model_version"]


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = read_table(spark, data_dir, PREDICTIONS)
    return join_prediction_outcomes(
        prediction_log, read_table(spark, data_dir, FEEDBACK)
    )


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and log loss for each model version."""
    metrics = evaluation.compute_ranking_metrics(
        _read_labelled_predictions(spark, data_dir), _BY_VERSION
    )
    return metrics.drop("mean_probability")


def monitoring_log_append(
    spark: SparkSession,
    data_dir: str,
    least_auc: float = MIN_AUC,
    most_log_loss: float = MAX_LOG_LOSS,
    created_at: datetime = RUN_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append daily model metrics, flag threshold breaches and return the full monitoring log."""
    warehouse = warehouse or Warehouse(spark)
    register_parquet_tables(warehouse, data_dir, PREDICTIONS, FEEDBACK, MONITORING)
    existing_rows = warehouse.read(MONITORING).withColumn("is_new", F.lit(False))
    new_rows = log_daily_quality(warehouse, created_at, least_auc, most_log_loss)
    return existing_rows.unionByName(new_rows.withColumn("is_new", F.lit(True)))


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate scores by gender, city and payment method to detect poor performance or bias."""
    hot_keys = HotKeys.of(read_table(spark, data_dir, PREDICTIONS), "msno")
    history = read_table(spark, data_dir, HISTORY)
    return evaluation.compute_metrics_by_segment(
        _read_labelled_predictions(spark, data_dir), history, hot_keys
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn across ten probability bins per model version."""
    return calibration.build_calibration_table(
        _read_labelled_predictions(spark, data_dir), _BY_VERSION
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from scores to observed churn rates for each model version."""
    return calibration.fit_isotonic_calibration(
        _read_labelled_predictions(spark, data_dir), _BY_VERSION
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by score decile to show how many churners a campaign would reach."""
    return evaluation.compute_lift_by_decile(
        _read_labelled_predictions(spark, data_dir), _BY_VERSION
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives, precision and recall at each threshold from 0 to 100%."""
    return evaluation.sweep_thresholds(
        _read_labelled_predictions(spark, data_dir), _BY_VERSION
    )


def feature_drift(
    spark: SparkSession, data_dir: str, threshold: float = 0.2
) -> DataFrame:
    """Measure each feature's distribution drift against the earliest stored snapshot."""
    return drift.compute_feature_drift(
        read_for_parsing(spark, data_dir, HISTORY), threshold
    )


def score_drift(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Detect drift in served scores between snapshots without waiting for ground-truth labels."""
    return drift.compute_score_drift(
        read_table(spark, data_dir, PREDICTIONS), threshold
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each numeric feature in each stored snapshot."""
    return compute_approx_percentiles(read_for_parsing(spark, data_dir, HISTORY))


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write compact daily score summaries per version and estimate trailing AUC from them alone."""
    summaries = summarise_scores(
        warehouse or Warehouse(spark), _read_labelled_predictions(spark, data_dir)
    )
    return sketches.estimate_trailing_auc(summaries, days)
