"""Train the churn model, evaluate it on holdout data, and promote it."""

import uuid
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.json_text import features_to_json
from churnlens.models.boosting import PRODUCTION_SETTINGS, BoostingSettings, fit_model
from churnlens.models.registry import (
    DEFAULT_MODEL,
    TrainingRun,
    next_version,
    load_published_model,
    get_training_run,
    register,
)
from churnlens.models.scoring import with_scores
from churnlens.models.splits import stratified_split
from churnlens.models.trees import TreeModel
from churnlens.operators.evaluation import compute_ranking_metrics
from churnlens.schemas import FEATURES
from churnlens.session import checkpoint_frame
from churnlens.sources.warehouse import Warehouse

_INPUT_EXAMPLES = 3


@dataclass(frozen=True)
class TrainingResult:
    """A promoted version's run metadata, reloaded model, and rows with their split assignment."""

    run: TrainingRun
    model: TreeModel
    rows: DataFrame


def _fit_and_promote(
    warehouse: Warehouse,
    split_df: DataFrame,
    holdout_splits: list[str],
    settings: BoostingSettings,
    name: str,
    run_id: str | None = None,
    **extra_params: object,
) -> TrainingResult:
    is_train = F.col("split") == "train"
    train_df = split_df.filter(is_train).select("is_churn", *FEATURES)
    with warehouse.release() as release:
        model, preprocessing = fit_model(
            train_df, settings, next_version(release, name)
        )
        scored_df = with_scores(split_df.filter(~is_train), model).withColumnRenamed(
            "is_churn", "outcome"
        )
        split_metrics = {
            row.split: row
            for row in compute_ranking_metrics(scored_df, ["split"]).collect()
        }
        split_counts = dict(split_df.groupBy("split").count().collect())
        examples = train_df.select(features_to_json()).take(_INPUT_EXAMPLES)
        run = TrainingRun(
            model_version=model.version,
            parameters={**asdict(settings), **extra_params},
            row_counts={
                split: split_counts.get(split, 0)
                for split in ["train", *holdout_splits]
            },
            metrics={
                f"{split}_{metric}": (
                    split_metrics[split][metric] if split in split_metrics else None
                )
                for split in holdout_splits
                for metric in ("auc", "log_loss")
            },
            input_examples=[text for (text,) in examples],
            run_id=run_id or uuid.uuid4().hex,
        )
        register(release, model, preprocessing, run, name)
    return TrainingResult(run, load_published_model(warehouse, name), split_df)


def train_and_publish(
    warehouse: Warehouse,
    df: DataFrame,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    name: str = DEFAULT_MODEL,
    run_id: str | None = None,
) -> TrainingResult:
    """Fit on 70% of the rows labelled 0 or 1, evaluate on the rest, and promote the new version.

    Promotion does not depend on the metrics and only affects the model called ``name``. A failed
    run leaves production unchanged. If ``run_id`` already published a version, training is skipped.
    """
    split_df = stratified_split(df, settings.seed)
    if run_id and (run := get_training_run(warehouse, run_id, name)):
        return TrainingResult(run, load_published_model(warehouse, name), split_df)
    return _fit_and_promote(
        warehouse, split_df, ["valid", "test"], settings, name, run_id
    )


def retrain_on_feedback(
    warehouse: Warehouse,
    examples: DataFrame,
    cut_off: date,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    name: str = DEFAULT_MODEL,
) -> TrainingResult:
    """Fit on the examples dated before ``cut_off``, test on the rest, and promote the version."""
    split = F.when(F.col("snapshot_date") < cut_off, "train").otherwise("test")
    split_df = checkpoint_frame(examples.withColumn("split", split))
    return _fit_and_promote(
        warehouse, split_df, ["test"], settings, name, cut_off=cut_off
    )
