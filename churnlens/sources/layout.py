"""Read and write tables bucketed by subscriber ID and sorted by ID and date within each file.

Bucketed reads enable bucket pruning for lookups and avoid a shuffle in aggregations and joins by
subscriber. Plain Parquet reads split even the largest account across many tasks.
``read_subscriber_table`` uses a bucketed read unless a hot key has skewed a bucket.
"""

import math
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from churnlens.errors import MissingDataError
from churnlens.operators.skew import HotKeys
from churnlens.schemas import to_ddl
from churnlens.sources.warehouse import Release, Warehouse

BUCKET_BYTES = 256 << 20
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 4

# A bucket that exceeds this multiple of the mean row count would cause a straggler task.
_BUCKET_SKEW_FACTOR = 2
_DATE_ORDER = {"billing_transactions": ["transaction_date"], "user_logs": ["date"]}


def estimate_bucket_count(sources: Iterable[DataFrame]) -> int:
    """Estimate a common bucket count for joined tables from the largest one's size in bytes."""
    plans = (source._jdf.queryExecution().optimizedPlan() for source in sources)
    max_bytes = max(int(str(plan.stats().sizeInBytes())) for plan in plans)
    return max(math.ceil(max_bytes / BUCKET_BYTES), MIN_BUCKETS)


def estimate_table_bucket_count(tables: Collection[DataFrame]) -> int:
    """Estimate a bucket count for typed tables from both row counts and file sizes.

    A task sorts a bucket's rows in memory, where they are many times larger than in Parquet.
    """
    max_rows = max(table.count() for table in tables)
    return max(math.ceil(max_rows / BUCKET_ROWS), estimate_bucket_count(tables))


def _get_catalog_name(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]


def _count_largest_bucket_rows(buckets: int) -> Column:
    """Count the largest bucket's rows. The sketch tracks every bucket, so the count is exact."""
    bucket_id = F.pmod(F.hash("msno"), buckets)
    largest_bucket = F.call_function(
        "approx_top_k", bucket_id, F.lit(1), F.lit(buckets)
    )
    return F.coalesce(F.get(largest_bucket, 0)["count"], F.lit(0))


def write_bucketed_table(
    release: Release, name: str, df: DataFrame, buckets: int, hot: HotKeys | None = None
) -> int:
    """Overwrite a table with ``df`` in ``buckets`` buckets and return the row count.

    Rows with ``hot`` keys are salted across all write tasks. If no hot keys are known, a rebalance
    hint still splits heavily skewed partitions.
    """
    folder = release.new_folder(name)
    sort_columns = ["msno", *_DATE_ORDER.get(name, [])]
    if hot:
        salt = F.hash(F.spark_partition_id(), *df.columns).cast("string")
        partitioned_df = df.repartition(
            buckets, F.when(hot.is_hot(), salt).otherwise(F.col("msno"))
        )
    else:
        partitioned_df = df.hint("rebalance", buckets, "msno")
    # Count rows after the shuffle so that task retries are not double-counted.
    observation = Observation()
    observed_df = partitioned_df.observe(
        observation,
        F.count("*").alias("rows"),
        _count_largest_bucket_rows(buckets).alias("largest"),
    )
    writer = observed_df.write.bucketBy(buckets, "msno").sortBy(*sort_columns)
    writer.saveAsTable(_get_catalog_name(folder), format="parquet", path=folder)

    metrics = observation.get
    is_balanced = metrics["largest"] * buckets <= _BUCKET_SKEW_FACTOR * metrics["rows"]
    release.link(
        name,
        dict(df.dtypes),
        [folder],
        buckets=buckets,
        order=sort_columns,
        is_even=is_balanced,
    )
    return metrics["rows"]


def read_bucketed_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a bucketed table, registering it in the session catalog if needed."""
    metadata = warehouse.entry(name, {})
    if "buckets" not in metadata:
        raise MissingDataError(f"{name} is not stored by subscriber.")
    (folder,) = metadata["folders"]
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_get_catalog_name(folder)} ({to_ddl(metadata['columns'])})"
        f" USING parquet CLUSTERED BY (msno) SORTED BY ({', '.join(metadata['order'])})"
        f" INTO {metadata['buckets']} BUCKETS LOCATION :folder",
        {"folder": folder},
    )
    return warehouse.spark.table(_get_catalog_name(folder))


def read_subscriber_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table as bucketed if it has balanced buckets, and otherwise as plain Parquet."""
    is_balanced = warehouse.entry(name, {}).get("is_even")
    return read_bucketed_table(warehouse, name) if is_balanced else warehouse.read(name)


def read_subscriber_rows(warehouse: Warehouse, name: str, msno: str) -> DataFrame:
    """Read one subscriber's rows, scanning only the matching Parquet pages of a single bucket."""
    return read_bucketed_table(warehouse, name).filter(F.col("msno") == msno)
