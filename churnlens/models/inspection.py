"""Model diagnostics: boosting curves and permutation feature importance.

Tasks evaluate the trees on Arrow batches; Spark pairs the rows and aggregates the results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.functions.risk import (
    DECISION_THRESHOLD,
    LOG_LOSS_EPSILON,
    row_log_loss,
    probability_from_margin,
)
from churnlens.models.scoring import model_input
from churnlens.models.splits import SEED, with_random_key
from churnlens.models.trees import TreeModel
from churnlens.schemas import FEATURES
from churnlens.session import checkpoint_frame

# Values are permuted within random groups of about this many rows.
_PERMUTATION_GROUP_ROWS = 1_000


def boosting_curve(labelled_df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the log loss and misclassification count after each tree, in one pass."""
    tables = model.tables
    tree_numbers = sorted(model.trees)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count, loss, errors = 0, 0.0, 0
        for batch in batches:
            labels = batch["is_churn"].to_numpy()[:, None] == 1
            row_count += len(labels)
            for masks in tables.reachable(batch["input"]):
                values = tables.word_values(np.bitwise_and.reduce(masks))
                probability = 1 / (
                    1 + np.exp(-values.cumsum(axis=1)[:, tables.last_word_of_tree])
                )
                chunk_labels, labels = np.split(labels, [len(values)])
                likelihood = np.where(chunk_labels, probability, 1 - probability)
                loss -= np.log(np.maximum(likelihood, LOG_LOSS_EPSILON)).sum(axis=0)
                errors += ((probability >= DECISION_THRESHOLD) != chunk_labels).sum(
                    axis=0
                )
        if row_count:
            counts = [row_count] * len(tree_numbers)
            yield pa.record_batch(
                dict(tree_no=tree_numbers, rows=counts, loss=loss, errors=errors)
            )

    # The window holds only one row per tree.
    loss_window = Window.partitionBy("rows").orderBy("log_loss", "tree_no")
    return (
        labelled_df.select("is_churn", model_input(model).alias("input"))
        .mapInArrow(
            aggregate_partition,
            "tree_no bigint, rows bigint, loss double, errors bigint",
        )
        .groupBy("tree_no")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "loss", "errors")))
        .withColumn("log_loss", F.col("loss") / F.col("rows"))
        .withColumn("is_best", F.row_number().over(loss_window) == 1)
        .select("tree_no", "log_loss", "errors", "is_best")
    )


def _with_permuted_inputs(df: DataFrame, num_permutations: int, seed: int) -> DataFrame:
    """Pair each row with one donor ``input`` per permutation by cyclic shifts in random groups."""
    keyed_df = checkpoint_frame(with_random_key(df, df.columns, seed))
    num_groups = max(1, math.floor(keyed_df.count() / _PERMUTATION_GROUP_ROWS))
    window = Window.partitionBy(F.pmod("lot", F.lit(num_groups))).orderBy("lot")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shifted_df = keyed_df.withColumn("donor_0", F.col("input"))
    for step in range(num_permutations):
        source_col = f"donor_{step}"
        next_input = F.coalesce(
            F.lead(source_col).over(window), F.first(source_col).over(full_window)
        )
        shifted_df = shifted_df.withColumn(f"donor_{step + 1}", next_input)
    donor_inputs = F.array(*(f"donor_{step + 1}" for step in range(num_permutations)))
    return shifted_df.select(*df.columns, F.explode(donor_inputs).alias("donor"))


def permutation_importance(
    labelled_df: DataFrame,
    model: TreeModel,
    num_permutations: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return the increase in log loss when each feature is permuted.

    In each permutation, every row receives the value of one random other row and every value is
    used exactly once, so feature distributions are preserved.
    """
    tables = model.tables

    @F.arrow_udf("array<double>")
    def compute_permuted_margins(inputs: pa.Array, donor_inputs: pa.Array) -> pa.Array:
        """Return the margin with each feature in turn from the donor, then the original margin."""
        chunks = []
        for input_masks, donor_masks in zip(
            tables.reachable(inputs), tables.reachable(donor_inputs)
        ):
            suffix_masks = np.bitwise_and.accumulate(input_masks[::-1])[::-1]
            donor_masks[1:] &= np.bitwise_and.accumulate(input_masks[:-1])
            donor_masks[:-1] &= suffix_masks[1:]
            margins = [
                tables.word_values(mask).sum(axis=1)
                for mask in (*donor_masks, suffix_masks[0])
            ]
            chunks.append(np.column_stack(margins))
        flat = np.concatenate(chunks).ravel()
        return pa.ListArray.from_arrays(
            range(0, len(flat) + 1, len(FEATURES) + 1), flat
        )

    inputs_df = labelled_df.select("is_churn", model_input(model).alias("input"))
    margins_df = _with_permuted_inputs(inputs_df, num_permutations, seed).select(
        "is_churn", compute_permuted_margins("input", "donor").alias("margins")
    )
    per_feature_df = margins_df.select(
        "is_churn",
        F.element_at("margins", -1).alias("unshuffled"),
        F.posexplode(F.slice("margins", 1, len(FEATURES))).alias("place", "shuffled"),
    )
    baseline_loss, permuted_loss = (
        row_log_loss(probability_from_margin(F.col(name)), F.col("is_churn"))
        for name in ("unshuffled", "shuffled")
    )
    feature = F.get(
        collection_literal(FEATURES, "array<string>"), F.col("place")
    ).alias("feature")
    # The window holds only one row per feature.
    importance_window = Window.partitionBy("rows").orderBy(
        F.desc("importance"), "feature"
    )
    return (
        per_feature_df.groupBy(feature)
        .agg(
            F.avg(baseline_loss).alias("baseline_log_loss"),
            F.avg(permuted_loss - baseline_loss).alias("importance"),
            F.count("*").alias("rows"),
        )
        .withColumn("importance_rank", F.row_number().over(importance_window))
        .drop("rows")
    )
