"""Salted joins for tables that are skewed toward one account or the null id.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case for a join against an aggregate. These joins detect hot keys and salt only
those, falling back to plain joins when there are none.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that would overload a task, with each one's number of salt buckets."""

    column: str
    kind: str
    slices: dict[object, int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HotKeys":
        """Detect string or integer keys that each fill more than half a shuffle partition.

        There are fewer than two hot keys per partition, regardless of table size. Sampling
        affects only how rows are distributed, never which rows are returned.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        counts = (
            df.select(column)
            .sample(_SAMPLE_FRACTION, seed=1)
            .rollup(column)
            .agg(F.count("*").alias("rows"), F.grouping(column).alias("is_total"))
            .orderBy(F.desc("is_total"), F.desc("rows"))
            .take(2 * num_partitions + 1)
        )
        total = counts[0]["rows"] if counts else 0
        bucket_counts = {
            key: math.ceil(_SLICES_PER_PARTITION * num_partitions * row_count / total)
            for key, row_count, _ in counts[1:]
            if row_count >= max(_MIN_SAMPLED_ROWS, total / (2 * num_partitions))
        }
        return cls(column, dict(df.dtypes)[column], bucket_counts)

    def __bool__(self) -> bool:
        return bool(self.slices)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(self.column, self.kind, {**other.slices, **self.slices})

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        key = F.col(self.column)
        values = [value for value in self.slices if value is not None]
        if None in self.slices:
            return key.isNull() | key.isin(values)
        return key.isNotNull() & key.isin(values)

    def _slice_count(self) -> Column:
        buckets_by_key = {
            value: count for value, count in self.slices.items() if value is not None
        }
        counts = F.map_from_arrays(
            collection_literal(list(buckets_by_key), f"array<{self.kind}>"),
            collection_literal(list(buckets_by_key.values()), "array<int>"),
        )
        count = F.coalesce(
            F.try_element_at(counts, self.column), F.lit(self.slices.get(None, 1))
        )
        return F.when(self.is_hot(), count).otherwise(1)

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from row position, so even exact duplicates are spread across buckets.
        Sorting first makes positions deterministic, so a retried task assigns the same salts.
        """
        sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
        salt = F.pmod(F.hash(F.monotonically_increasing_id()), self._slice_count())
        return sorted_df.withColumn(salt_col, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._slice_count() - 1))
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    ``how`` is an inner, left, semi or anti join. If ``hot`` is omitted, hot keys are detected in
    the first join column, which evaluates that column of ``df`` one extra time.
    """
    hot = HotKeys.of(df, on[0]) if hot is None else hot
    if not hot:
        return df.join(lookup, list(on), how)
    salted = hot.scatter(df, "_slice")
    replicated = hot.replicate(lookup, "_slice")
    return salted.join(replicated, [*on, "_slice"], how).drop("_slice")


def many_to_many_left_join(
    left: DataFrame, right: DataFrame, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """Left join on a single column when either or both sides may be skewed.

    Each hot key is joined on a grid of its left salt buckets by its right salt buckets.
    ``right_hot`` must be computed from the non-null keys of ``right``.
    """
    join_key = left_hot.column
    if not right_hot:
        return lookup_join(left, right, [join_key], hot=left_hot)
    replicated = right_hot.replicate(left, "_right_slice")
    salted = right_hot.scatter(right, "_right_slice").withColumn(
        "_matched", F.lit(True)
    )
    joined = lookup_join(replicated, salted, [join_key, "_right_slice"], hot=left_hot)
    # A right-side hot key always has matches, so drop unmatched replicas from empty salt buckets.
    is_valid = F.col("_matched").isNotNull() | ~right_hot.is_hot()
    return joined.filter(is_valid).drop("_right_slice", "_matched")
