"""A uniform random shuffle into shards of exact sizes, with one exchange and no Python workers.

The number of rows each partition sends to each shard is sampled from the hypergeometric
distribution implied by a uniform permutation. Permuting before and after the exchange then makes
every row order equally likely, regardless of keys, sources or duplicates.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.functions.literals import create_literal_df
from churnlens.session import checkpoint_frame, get_shuffle_partitions

# The communication matrix is broadcast, so partitions are coalesced to keep it within this limit.
MAX_MATRIX_ENTRIES = 1 << 21

# monotonically_increasing_id stores the row position in the low 33 bits and the partition id above.
_POSITION_BITS = 33


def sample_hypergeometric(
    rng: np.random.Generator, successes: int, total: int, draws: int
) -> int:
    """Sample the number of successes in ``draws`` items taken from ``total`` without replacement.

    Unlike NumPy's sampler, this is not limited to a billion items. It uses inverse transform
    sampling over all outcomes whose probability is not negligible in double precision.
    """
    lower = max(0, draws + successes - total)
    upper = min(successes, draws)
    if lower == upper:
        return lower
    mean = draws * successes // total
    half_width = 10 * math.isqrt(mean) + 50
    outcomes = np.arange(
        max(lower, mean - half_width), min(upper, mean + half_width) + 1
    )
    k = outcomes[:-1].astype(float)
    log_ratios = np.log(
        (successes - k) * (draws - k) / ((k + 1) * (total - successes - draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(outcomes[np.searchsorted(cum_weights, rng.random() * cum_weights[-1])])


def sample_communication_matrix(
    partition_sizes: list[int], num_shards: int, seed: int
) -> list[list[int]]:
    """Sample the row count each partition sends to each shard; earlier shards get the remainder."""
    rng, matrix = np.random.default_rng(seed), []
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    for remaining_rows in partition_sizes:
        counts, remaining_slots = [], sum(capacities)
        for capacity in capacities:
            counts.append(
                sample_hypergeometric(rng, capacity, remaining_slots, remaining_rows)
            )
            remaining_rows = remaining_rows - counts[-1]
            remaining_slots = remaining_slots - capacity
        capacities = [capacity - count for capacity, count in zip(capacities, counts)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot``. Shard sizes differ by at most one row.

    Assignment ignores column values, so nulls and duplicates are treated like any other rows.
    Empty input returns no rows, and existing ``shard`` and ``slot`` columns are overwritten. The
    order is reproducible for the same seed and input partitions. Each output partition holds
    consecutive slots of one shard, in order.
    """
    if not 1 <= num_shards <= MAX_MATRIX_ENTRIES:
        raise InvalidInputError(f"There must be 1 to {MAX_MATRIX_ENTRIES:,} shards.")
    spark = df.sparkSession
    row_id = F.monotonically_increasing_id()

    # Checkpoint to make row ids stable, so that a retried task sends the same rows.
    permuted = checkpoint_frame(
        df.coalesce(MAX_MATRIX_ENTRIES // num_shards)
        .select(
            F.struct("*").alias("row"), F.xxhash64(F.lit(seed), row_id).alias("key")
        )
        .sortWithinPartitions("key")
        .select("row", row_id.alias("place"), F.spark_partition_id().alias("source"))
    )
    partition_sizes = dict(sorted(permuted.groupBy("source").count().collect()))
    matrix = sample_communication_matrix(
        list(partition_sizes.values()), num_shards, seed
    )
    routes = [
        (source, list(accumulate(counts)))
        for source, counts in zip(partition_sizes, matrix)
    ]
    route_table = create_literal_df(
        spark, routes, {"source": "int", "ends": "array<bigint>"}
    )

    position = F.col("place").bitwiseAND((1 << _POSITION_BITS) - 1)
    shard = F.size(F.filter("ends", lambda end: end <= position))
    shuffle_key = F.xxhash64("place", F.lit(seed))
    buckets_per_shard = math.ceil(get_shuffle_partitions(spark) / num_shards)
    routed = (
        permuted.join(F.broadcast(route_table), "source")
        .select("row", "place", shard.alias("shard"))
        .withColumn(
            "bucket",
            (
                F.col("shard") * buckets_per_shard
                + F.pmod(shuffle_key, buckets_per_shard)
            ).cast("int"),
        )
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    bucket_sizes = routed.groupBy("shard", "bucket").count()
    bucket_offsets = bucket_sizes.select(
        "bucket", (running_count - F.col("count")).alias("first")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("bucket").orderBy(shuffle_key, "place")
    )
    sharded = (
        routed.repartitionById(num_shards * buckets_per_shard, "bucket")
        .join(F.broadcast(bucket_offsets), "bucket")
        .select("row", "shard", (F.col("first") + rank_in_bucket - 1).alias("slot"))
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded.select(row.alias("row")).select("row.*")
