"""Row numbers, running sums and lagged values over groups that are too large for one task.

A window function processes a whole group in one task. These operators instead range-partition rows
into consecutive *blocks* and process each independently. Aggregates from earlier blocks are joined
in from a carry table, which has at most two rows per block and can therefore be broadcast.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.operators.skew import HotKeys
from churnlens.session import checkpoint_frame

BLOCK_COLUMN = "_block"

SortOrder = Sequence[Column | str]

# monotonically_increasing_id keeps the position within a partition in its lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1


def assign_range_blocks(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``BLOCK_COLUMN``, which is non-decreasing in ``order``; tied rows share a block.

    Range boundaries are sampled, so the result is checkpointed to keep blocks stable across reads.
    """
    return checkpoint_frame(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Put each block in its own partition, avoiding the collisions of hash partitioning."""
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.repartitionById(
        max(blocks.rdd.getNumPartitions(), parallelism), BLOCK_COLUMN
    )


def with_row_numbers(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add consecutive, 1-based global row numbers sorted by ``order``, in one shuffle."""
    indexed = checkpoint_frame(
        df.orderBy(*order).withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )
    block_sizes = dict(indexed.groupBy(BLOCK_COLUMN).count().collect())
    ordered_sizes = (
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))
    )
    offsets = collection_literal(
        list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )
    return indexed.withColumn(
        name, F.col(name) + F.get(offsets, F.col(BLOCK_COLUMN))
    ).drop(BLOCK_COLUMN)


def _join_block_carry(
    blocks: DataFrame, carry: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join ``carry`` on block and group keys, using a struct for null-safe matching."""
    join_key = F.struct(BLOCK_COLUMN, *keys)
    broadcast_carry = F.broadcast(
        carry.withColumn("_place", join_key).drop(BLOCK_COLUMN, *keys)
    )
    keyed_blocks = repartition_by_block(blocks).withColumn("_place", join_key)
    return keyed_blocks.join(broadcast_carry, "_place", "left").drop("_place")


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` per group."""
    blocks = assign_range_blocks(df, [*keys, *order])

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            BLOCK_COLUMN,
            F.count("*").over(group_window).alias("_blocks"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ),
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(f"_other_{name}")
                for name in columns
            ),
        )
        .filter(F.col("_blocks") > 1)
    )

    block_window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = []
    for name in columns:
        preceding_sum = F.zeroifnull(f"_before_{name}")
        other_blocks_sum = F.zeroifnull(f"_other_{name}")
        sums.append(
            (F.sum(name).over(running_window) + preceding_sum).alias(f"running_{name}")
        )
        sums.append(
            (F.sum(name).over(total_window) + other_blocks_sum).alias(f"total_{name}")
        )
    return _join_block_carry(blocks, carry, keys).select(*df.columns, *sums)


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the maximum non-null ``value`` over the preceding rows in each group.

    This acts as a lag when ``value`` is a struct starting with the order columns, and as an as-of
    join over the union of two tables. Only groups with hot keys are split into blocks; all others
    use a regular window.
    """

    def build_preceding_max(*partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    hot_keys = HotKeys.of(df, keys[0])
    if not hot_keys:
        return df.withColumn(name, build_preceding_max(*keys))

    # The hash breaks ties so that tied rows, such as a batch with one timestamp, can span blocks.
    blocks = assign_range_blocks(
        df.filter(hot_keys.is_hot()), [*keys, *order, F.xxhash64(*df.columns)]
    )
    carry_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    carry = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.max(value).alias("_carry"))
        .withColumn(
            "_carry",
            F.max("_carry").over(
                carry_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(F.col("_carry").isNotNull())
    )
    hot_rows = _join_block_carry(blocks, carry, keys).select(
        *df.columns,
        F.greatest(build_preceding_max(BLOCK_COLUMN, *keys), "_carry").alias(name),
    )
    cold_rows = df.filter(~hot_keys.is_hot()).withColumn(
        name, build_preceding_max(*keys)
    )
    return cold_rows.unionByName(hot_rows)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order`` and ``columns``, or null."""
    return with_preceding_max(df, keys, order, F.struct(*order, *columns), "previous")


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` among matching history rows at or before each event's time.

    The tables are unioned and sorted, which avoids generating every event/history pair per key.
    """
    candidates = history.select(
        *keys, time, value.alias("_offer"), F.lit(False).alias("_is_event")
    )
    combined = events.withColumn("_is_event", F.lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    matched = with_preceding_max(
        combined, keys, [time, "_is_event"], F.col("_offer"), name
    )
    return matched.filter("_is_event").select(*events.columns, name)
