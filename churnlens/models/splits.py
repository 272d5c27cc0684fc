"""Stratified random splits and folds with exact sizes per label.

Rows are ordered by a seeded hash, so results are deterministic regardless of input order,
partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordered import with_row_numbers
from churnlens.operators.snapshot import filter_valid_labels

SEED = 42

# Cumulative upper bounds of the training and validation splits, in percent of a label's rows.
_TRAIN_END = 70
_VALID_END = 85

_DUPLICATES_PER_BATCH = 10_000


def with_random_key(df: DataFrame, key_columns: Sequence[str], seed: int) -> DataFrame:
    """Add ``lot``, a pseudo-random key hashed from ``key_columns`` and the seed.

    Duplicate rows get different keys. They are counted, then numbered in batches that are
    repartitioned across tasks to avoid skew. All batches pass through that shuffle, so ``df`` is
    computed once, even if a later sort reads the result twice to sample its range boundaries.
    """
    duplicate_count = F.col("_copies")
    batch_start = F.col("_first")
    batches_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(
                F.sequence(F.lit(1), duplicate_count, F.lit(_DUPLICATES_PER_BATCH))
            ),
        )
        .repartition(*df.columns, "_first")
    )
    duplicate_indices = F.sequence(
        batch_start, F.least(batch_start + (_DUPLICATES_PER_BATCH - 1), duplicate_count)
    )
    return batches_df.withColumn("_copy", F.explode(duplicate_indices)).select(
        *df.columns, F.xxhash64(F.lit(seed), *key_columns, "_copy").alias("lot")
    )


def _shuffle_within_label(df: DataFrame, seed: int) -> DataFrame:
    """Add a random zero-based rank per label (``place``) and the label's size (``label_rows``).

    Features only break ties, so a subscriber's rank is stable when features are refreshed.
    """
    keyed_df = with_random_key(filter_valid_labels(df), ["msno", "is_churn"], seed)
    ranked_df = with_row_numbers(keyed_df, ["is_churn", "lot", *df.columns], "place")
    is_retained = F.col("is_churn") == 0
    retained_count, churned_count = ranked_df.agg(
        F.count_if(is_retained), F.count_if(~is_retained)
    ).first()
    return ranked_df.withColumns(
        {
            "place": F.col("place")
            - 1
            - F.when(is_retained, 0).otherwise(retained_count),
            "label_rows": F.when(is_retained, retained_count)
            .otherwise(churned_count)
            .cast("bigint"),
        }
    )


def stratified_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split`` to rows labelled 0 or 1: 70% train, 15% valid and 15% test of each label."""
    split = (
        F.when(F.expr(f"place < (label_rows * {_TRAIN_END} + 50) div 100"), "train")
        .when(F.expr(f"place < (label_rows * {_VALID_END} + 50) div 100"), "valid")
        .otherwise("test")
    )
    return _shuffle_within_label(df, seed).select(*df.columns, split.alias("split"))


def stratified_folds(df: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a one-based ``fold`` to rows labelled 0 or 1; sizes per label differ by at most one."""
    fold = (F.col("place") % folds + 1).cast("int")
    return _shuffle_within_label(df, seed).select(*df.columns, fold.alias("fold"))
