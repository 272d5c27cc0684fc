"""Compare the scores and evaluation metrics of model versions against the production model.

Versions are loaded and scored in bounded batches, so any number of them can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.functions.risk import row_log_loss, predicts_churn, risk_band
from churnlens.models.registry import iter_model_batches, load_production_model
from churnlens.models.scoring import churn_probability
from churnlens.models.trees import TreeModel
from churnlens.operators.evaluation import count_by_score
from churnlens.operators.ordered import with_running_sums
from churnlens.operators.skew import lookup_join
from churnlens.operators.stacking import union_frames
from churnlens.session import checkpoint_frame

# An AUC gain above this many standard errors is considered statistically significant.
CRITICAL_Z_SCORE = 1.96


def _score_with_models(
    df: DataFrame, models: Sequence[TreeModel], *passthrough_cols: Column | str
) -> DataFrame:
    """Score each row with each model, returning ``model_version`` and ``churn_probability``."""
    versions = collection_literal([model.version for model in models], "array<bigint>")
    scores = F.array(*map(churn_probability, models)).alias("scores")
    return (
        df.select(*passthrough_cols, scores)
        .select("*", F.posexplode("scores").alias("model_version", "churn_probability"))
        .withColumn("model_version", F.get(versions, F.col("model_version")))
        .drop("scores")
    )


def compare_versions(df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Summarise score and risk band changes from each earlier version to the production model."""
    production_model = load_production_model(trees_df)
    df = checkpoint_frame(df.withColumn("now", churn_probability(production_model)))
    earlier_score = F.col("churn_probability")
    production_score = F.col("now")

    def aggregate_changes(models: Sequence[TreeModel]) -> DataFrame:
        return (
            _score_with_models(df, models, production_score)
            .groupBy(
                F.col("model_version").alias("earlier_version"),
                risk_band(earlier_score).alias("earlier_band"),
                risk_band(production_score).alias("production_band"),
            )
            .agg(
                F.count("*").alias("user_count"),
                F.count_if(
                    predicts_churn(earlier_score) != predicts_churn(production_score)
                ).alias("flipped"),
                F.avg(F.abs(production_score - earlier_score)).alias("mean_abs_change"),
                F.max(F.abs(production_score - earlier_score)).alias("max_abs_change"),
            )
        )

    changes_df = union_frames(
        checkpoint_frame(aggregate_changes(models))
        for models in iter_model_batches(trees_df)
    )
    return changes_df.filter(F.col("earlier_version") < production_model.version)


def _with_placements(scored_df: DataFrame) -> DataFrame:
    """Add the DeLong ``placement``: the fraction of the other class ranked correctly against a row.

    Its mean over either class is the AUC. Ties count as 0.5.
    """
    positives = F.col("churners")
    negatives = F.col("stayers")
    counts_df = count_by_score(scored_df, ["model_version"]).withColumn(
        "stayers", F.col("predictions") - positives
    )
    cumulative_df = with_running_sums(
        counts_df, ["model_version"], ["churn_probability"], ["churners", "stayers"]
    )
    score_key = F.col("churn_probability").cast("string").alias("score")
    fractions_df = cumulative_df.select(
        score_key,
        "model_version",
        F.try_divide(F.col("running_stayers") - negatives / 2, "total_stayers").alias(
            "outranks"
        ),
        F.try_divide(F.col("running_churners") - positives / 2, "total_churners").alias(
            "misleads"
        ),
    )
    placement = F.when(F.col("outcome") == 1, F.col("outranks")).otherwise(
        1 - F.col("misleads")
    )
    joined_df = lookup_join(
        scored_df.select("*", score_key), fractions_df, ["score", "model_version"]
    )
    return joined_df.select(*scored_df.columns, placement.alias("placement"))


def evaluate_promotion_candidates(
    labelled_df: DataFrame, trees_df: DataFrame
) -> DataFrame:
    """Test whether each version has a significantly higher AUC than the production model.

    ``labelled_df`` has one row per ``msno``, with ``is_churn`` and the features. The standard error
    of the AUC gain follows DeLong, DeLong and Clarke-Pearson (Biometrics, 1988), and is computed
    without materialising positive-negative pairs.
    """
    labelled_df, outcome = checkpoint_frame(labelled_df), F.col("outcome")

    def compute_placements(models: Sequence[TreeModel]) -> DataFrame:
        scored_df = _score_with_models(
            labelled_df, models, "msno", F.col("is_churn").alias("outcome")
        )
        return _with_placements(checkpoint_frame(scored_df))

    production_df = compute_placements([load_production_model(trees_df)]).select(
        "msno", "placement"
    )
    baseline_df = checkpoint_frame(
        production_df.withColumnRenamed("placement", "standard")
    )
    gain = F.col("placement") - F.col("standard")
    variances = [
        F.try_divide(
            F.var_samp(F.when(outcome == label, gain)), F.count_if(outcome == label)
        )
        for label in (0, 1)
    ]
    metrics = [
        F.count("*").alias("examples"),
        F.count_if(outcome == 1).alias("churners"),
        F.avg(F.when(outcome == 1, F.col("placement"))).alias("auc"),
        F.avg(row_log_loss(F.col("churn_probability"), outcome)).alias("log_loss"),
        F.avg(F.when(outcome == 1, gain)).alias("auc_gain"),
        F.sqrt(sum(variances)).alias("gain_stderr"),
    ]
    metrics_df = union_frames(
        checkpoint_frame(
            compute_placements(models)
            .join(baseline_df, "msno")
            .groupBy("model_version")
            .agg(*metrics)
        )
        for models in iter_model_batches(trees_df)
    )
    beats_production = F.col("auc_gain") > CRITICAL_Z_SCORE * F.col("gain_stderr")
    return (
        trees_df.select("model_version")
        .distinct()
        .join(metrics_df, "model_version", "left")
        .fillna(0, ["examples", "churners"])
        .withColumn("beats_production", F.coalesce(beats_production, F.lit(False)))
    )
