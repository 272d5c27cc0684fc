"""Queries for training data preparation, model training and tuning, and model inspection."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.jobs import training
from churnlens.jobs.chain import run_pipeline
from churnlens.jobs.features import HISTORY, ONLINE_STORE
from churnlens.jobs.loading import register_parquet_tables
from churnlens.models import inspection, splits
from churnlens.models.baseline import fit_logistic_baseline
from churnlens.models.preparation import Preparation, fit_fill_values, with_fills
from churnlens.models.registry import TREES, load_production_model
from churnlens.models.scoring import churn_probability, with_scores
from churnlens.models.tuning import cross_validate
from churnlens.operators import history
from churnlens.operators.online import decode_records, get_subscriber_records
from churnlens.operators.skew import HotKeys, lookup_join
from churnlens.plans.defaults import REFERENCE_DATE
from churnlens.session import checkpoint_frame
from churnlens.sources.tables import read_table, read_tables
from churnlens.sources.warehouse import Warehouse

FEEDBACK_CUT_OFF = date(2024, 2, 29)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid label (0 or 1) to the subscriber's latest feature snapshot."""
    labels = read_table(spark, data_dir, "train_label")
    return history.build_training_rows(labels, read_table(spark, data_dir, HISTORY))


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Randomly split the labelled rows 70/15/15, stratified by churn label."""
    return splits.stratified_split(read_table(spark, data_dir, "train_label"), seed)


def _read_all_and_labelled_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the latest features once; return all rows to transform and labelled rows to fit on."""
    latest_features = history.get_latest_features(read_table(spark, data_dir, HISTORY))
    subscribers = checkpoint_frame(latest_features.drop("snapshot_date"))
    labels = read_table(spark, data_dir, "train_label")
    return subscribers, history.join_labels_to_features(labels, subscribers)


def impute_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute missing features with training-set medians and modes, and save the fill values."""
    subscribers, labelled = _read_all_and_labelled_features(spark, data_dir)
    fill_values = fit_fill_values(labelled)
    with (warehouse or Warehouse(spark)).release() as release:
        release.note("feature_fills", fill_values)
    return with_fills(subscribers, fill_values)


def feature_vector(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Encode each subscriber as imputed numerics and one-hot categories, and save the encoding."""
    subscribers, labelled = _read_all_and_labelled_features(spark, data_dir)
    preprocessor = Preparation.learn(history.fill_missing_categoricals(labelled))
    with (warehouse or Warehouse(spark)).release() as release:
        release.note("feature_preparation", asdict(preprocessor))
    return subscribers.select(
        "msno",
        preprocessor.vector().alias("vector"),
        preprocessor.unseen_count().alias("unseen_count"),
    )


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate with 3-fold cross-validation and flag the best setting."""
    return cross_validate(training_frame(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return each numeric feature's standardised coefficient."""
    return fit_logistic_baseline(training_frame(spark, data_dir))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's loss after each boosting round to show where it plateaus."""
    model = load_production_model(read_table(spark, data_dir, TREES))
    return inspection.boosting_curve(training_frame(spark, data_dir), model)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in the production model's loss when each is permuted."""
    model = load_production_model(read_table(spark, data_dir, TREES))
    return inspection.permutation_importance(training_frame(spark, data_dir), model)
