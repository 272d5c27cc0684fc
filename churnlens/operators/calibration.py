"""Probability calibration: reliability tables and isotonic regression."""

from collections.abc import Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.operators.evaluation import (
    count_by_score,
    build_outcome_aggregates,
    get_threshold_index,
)
from churnlens.operators.ordered import BLOCK_COLUMN, as_of_join, with_row_numbers
from churnlens.session import checkpoint_frame

CALIBRATION_BINS = 10
POOLS_PER_BLOCK = 500_000


def build_calibration_table(labelled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the mean predicted probability with the observed churn rate in ten bins."""
    bin_index = F.least(
        get_threshold_index(F.col("churn_probability"), CALIBRATION_BINS),
        F.lit(CALIBRATION_BINS - 1),
    )
    prediction_count = F.col("predictions")
    group_window = Window.partitionBy(*keys)
    abs_error = F.abs(F.col("mean_probability") - F.col("churn_rate"))
    return (
        labelled_df.groupBy(*keys, bin_index.alias("bin"))
        .agg(
            *build_outcome_aggregates(),
            F.avg("churn_probability").alias("mean_probability"),
        )
        .withColumn("churn_rate", F.col("churners") / prediction_count)
        .withColumn(
            "calibration_error",
            F.sum(abs_error * prediction_count).over(group_window)
            / F.sum(prediction_count).over(group_window),
        )
    )


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until churn rates strictly increase; each keeps its lowest score."""
    pools = pools.sort_values("churn_probability").drop(columns=BLOCK_COLUMN)
    pool_starts = np.arange(len(pools))
    counts = pools[["churners", "predictions"]].to_numpy()
    while True:
        rates = counts[:, 0] / counts[:, 1]
        boundaries = np.flatnonzero(np.diff(rates, prepend=-1.0) > 0)
        if len(boundaries) == len(pool_starts):
            return pools.iloc[pool_starts].assign(
                churners=counts[:, 0], predictions=counts[:, 1]
            )
        pool_starts = pool_starts[boundaries]
        counts = np.add.reduceat(counts, boundaries)


def _pool_within_blocks(
    pools: DataFrame, keys: Sequence[str], block_size: int, offset: int
) -> DataFrame:
    """Pool adjacent violators in blocks of ``block_size`` rows; the first is ``offset`` shorter."""
    ranked_df = with_row_numbers(pools, [*keys, "churn_probability"], "_place")
    blocks_df = ranked_df.withColumn(
        BLOCK_COLUMN, F.floor((F.col("_place") - 1 + offset) / block_size)
    ).drop("_place")
    return checkpoint_frame(
        blocks_df.groupBy(*keys, BLOCK_COLUMN).applyInPandas(
            _pool_adjacent_violators, pools.schema
        )
    )


def fit_isotonic_calibration(
    labelled_df: DataFrame, keys: Sequence[str], block_size: int = POOLS_PER_BLOCK
) -> DataFrame:
    """Fit a least-squares isotonic regression from score to churn rate for each group.

    Adjacent violators can be pooled in any order, so each iteration processes blocks of
    ``block_size`` pools, offset by half a block from the previous iteration. It stops when all
    pools fit in one block or two consecutive iterations merge nothing. The block size does not
    affect the result.
    """
    if block_size < 2:
        raise InvalidInputError("A block must hold at least two neighbours.")
    pools = score_counts_df = checkpoint_frame(count_by_score(labelled_df, keys))
    pool_count = score_counts_df.count()
    unchanged_iterations = 0
    for offset in cycle((0, block_size // 2)):
        pools = _pool_within_blocks(pools, keys, block_size, offset)
        previous_count = pool_count
        pool_count = pools.count()
        unchanged_iterations = (
            unchanged_iterations + 1 if pool_count == previous_count else 0
        )
        if previous_count + offset <= block_size or unchanged_iterations == 2:
            break
    churn_rate = F.col("churners") / F.col("predictions")
    return as_of_join(
        score_counts_df,
        pools,
        keys,
        "churn_probability",
        churn_rate,
        "calibrated_probability",
    )
