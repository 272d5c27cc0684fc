"""Streaming ingestion of delivered CSV files into the four typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.numbers import sum_or_zero
from churnlens.jobs.deliveries import append_deliveries, delivered_table
from churnlens.operators.quality import summarize_load
from churnlens.schemas import RAW_TABLES
from churnlens.session import checkpoint_frame
from churnlens.sources.deliveries import ACCEPTED
from churnlens.sources.warehouse import Release, Warehouse
from churnlens.streaming.runner import publish_batches


def stream_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate each file once, append valid files, and quarantine the rest with a reason."""

    def load_batch(batch: DataFrame, release: Release) -> None:
        append_deliveries(
            release, checkpoint_frame(batch.dropDuplicates(["delivery_id"]))
        )

    return publish_batches(
        deliveries, warehouse, "deliveries", load_batch, trigger_interval
    )


def summarize_deliveries(warehouse: Warehouse) -> DataFrame:
    """Count loaded files, rejected files, stored rows and null fields per target table."""
    is_loaded = F.col("status") == ACCEPTED
    tables = {
        table: warehouse.read(delivered_table(table)).select(*columns)
        for table, columns in RAW_TABLES.items()
    }
    load_stats = summarize_load(tables).withColumnRenamed("table_name", "target_table")
    return (
        warehouse.read("delivery_verdicts")
        .unionByName(load_stats, allowMissingColumns=True)
        .groupBy("target_table")
        .agg(
            F.count_if(is_loaded).alias("files_loaded"),
            F.count_if(~is_loaded).alias("files_refused"),
            sum_or_zero("rows_copied").alias("rows_loaded"),
            sum_or_zero("null_fields").alias("null_fields"),
        )
        .filter(F.col("files_loaded") + F.col("files_refused") > 0)
    )
