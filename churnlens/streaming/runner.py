"""Stream runner that commits each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.errors import PublicationError
from churnlens.operators.online import PUSHED_KEYS
from churnlens.session import temporary_settings, get_unset_settings
from churnlens.sources.warehouse import Release, Warehouse

_STREAM_SETTINGS = {
    # Late rows are never dropped, so state is never evicted and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # For IN lists above this threshold, Parquet checks only the min and max key against its pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(PUSHED_KEYS),
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults for settings not already configured on the session."""
    sc = spark.sparkContext
    settings = dict(_STREAM_SETTINGS)
    if sc.master.startswith("local"):
        # Each partition has its own state store, and the default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return get_unset_settings(spark, settings)


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Release], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` on each micro-batch of new or updated rows.

    Changes are committed atomically with the batch ID, so a committed batch that Spark replays
    after a restart is not applied twice. ``trigger_interval`` is a duration such as
    ``"1 minute"``; without it the stream processes all available data and stops.
    """
    spark = stream.sparkSession
    progress_key = f"{name}_last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.release() as release:
            last_batch_id = release.entry(progress_key, -1)
            if batch_id < last_batch_id:
                raise PublicationError(
                    f"The checkpoint of {name} is older than its tables."
                )
            if batch_id > last_batch_id:
                process_batch(batch, release)
                release.note(progress_key, batch_id)
            else:
                # Stateful operators save a batch's state only when its rows are consumed.
                batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with temporary_settings(spark, _get_stream_settings(spark)):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/streams/{name}"
        ).start()


def add_to_totals(
    release: Release, name: str, deltas: DataFrame, key: list[str]
) -> DataFrame:
    """Add a batch's deltas to a small table of running totals per key, and return the result."""
    combined_df = (
        deltas.unionByName(release.read(name)) if release.has(name) else deltas
    )
    sums = [
        F.sum(column).alias(column) for column in deltas.columns if column not in key
    ]
    return release.replace(name, combined_df.groupBy(*key).agg(*sums))
