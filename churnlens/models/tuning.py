"""Hyperparameter tuning of tree depth and learning rate by stratified cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.models.boosting import (
    BoostingSettings,
    encoded,
    prepare,
    suits_histograms,
)
from churnlens.models.histograms import fit_histogram_gbt
from churnlens.models.scoring import churn_probability
from churnlens.models.splits import stratified_folds
from churnlens.operators.evaluation import compute_ranking_metrics
from churnlens.operators.stacking import union_frames
from churnlens.session import run_concurrently

TUNING_SETTINGS = BoostingSettings(trees=30)

_HYPERPARAMETER_COLUMNS = ["max_depth", "learning_rate_pct"]


def cross_validate(
    df: DataFrame,
    depths: Sequence[int] = (3, 6),
    learning_rate_pcts: Sequence[int] = (5, 20),
    folds: int = 3,
    base_settings: BoostingSettings = TUNING_SETTINGS,
    parallelism: int = 6,
) -> DataFrame:
    """Cross-validate the parameter grid and flag the combination with the lowest mean log loss.

    All combinations use the same folds. Each fold's training data is preprocessed once, excluding
    the held-out rows, and up to ``parallelism`` fits run concurrently.
    """
    spark = df.sparkSession
    fold_numbers = range(1, folds + 1)
    folds_df = stratified_folds(df, folds, base_settings.seed)
    prepared_folds = run_concurrently(
        spark,
        lambda fold: prepare(folds_df.filter(F.col("fold") != fold), base_settings),
        fold_numbers,
    )

    def fit_and_score_fold(trial: tuple[int, int, int]) -> DataFrame:
        depth, rate_pct, fold = trial
        preparation, train_matrix = prepared_folds[fold - 1]
        settings = replace(base_settings, max_depth=depth, learning_rate=rate_pct / 100)
        validation_df = folds_df.filter(F.col("fold") == fold)
        if suits_histograms(train_matrix):
            score = churn_probability(
                fit_histogram_gbt(train_matrix, preparation, settings, version=0)
            )
        else:
            validation_df = (
                settings.classifier()
                .fit(train_matrix)
                .transform(encoded(validation_df, preparation))
            )
            score = vector_to_array(F.col("probability"))[1]
        return validation_df.select(
            *(
                F.lit(value).alias(name)
                for name, value in zip([*_HYPERPARAMETER_COLUMNS, "fold"], trial)
            ),
            score.alias("churn_probability"),
            F.col("is_churn").alias("outcome"),
        )

    trials_slowest_first = product(
        sorted(depths, reverse=True), learning_rate_pcts, fold_numbers
    )
    predictions_df = union_frames(
        run_concurrently(spark, fit_and_score_fold, trials_slowest_first, parallelism)
    )
    ranking_window = Window.partitionBy("fold").orderBy(
        "mean_log_loss", *_HYPERPARAMETER_COLUMNS
    )
    return (
        compute_ranking_metrics(predictions_df, [*_HYPERPARAMETER_COLUMNS, "fold"])
        .withColumn(
            "mean_log_loss",
            F.avg("log_loss").over(Window.partitionBy(*_HYPERPARAMETER_COLUMNS)),
        )
        .select(
            *_HYPERPARAMETER_COLUMNS,
            "fold",
            F.col("predictions").alias("row_count"),
            "churners",
            "auc",
            "log_loss",
            (F.row_number().over(ranking_window) == 1).alias("is_best"),
        )
    )
