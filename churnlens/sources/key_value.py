"""Write online records to an external key-value store directly from the executors."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.numbers import sum_or_zero
from churnlens.schemas import TABLES, to_ddl
from churnlens.sources.folders import Folder

Records = Mapping[str, Mapping[str, str]]
Connect = Callable[[], AbstractContextManager[Callable[[Records], object]]]


class KeyValueStore(Protocol):
    """An external store that maps keys to records of string fields."""

    def publisher(self) -> Connect:
        """Start a publication and return the connection factory for its tasks."""


def push_records(records: DataFrame, connect: Connect) -> int:
    """Write every ``store_key`` with its ``field_values`` and return the number of records sent.

    Each task calls ``connect`` once and gets a function that upserts the fields of a batch of keys.
    A retried task resends its records, which is safe as long as the function only sets fields and
    is therefore idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as write_batch:
            for batch in batches:
                keys, fields = (column.to_pylist() for column in batch.columns)
                write_batch(dict(zip(keys, map(dict, fields))))
                yield pa.record_batch({"sent": [len(keys)]})

    batch_counts = records.select("store_key", "field_values").mapInArrow(
        write_partition, "sent bigint"
    )
    return batch_counts.agg(sum_or_zero("sent")).first()[0]


def copy_store(records: DataFrame, store: KeyValueStore) -> int:
    """Copy non-empty records to an external store, writing unsupported nulls as empty strings."""
    filled_values = F.transform_values(
        "field_values", lambda _, value: F.coalesce(value, F.lit(""))
    )
    non_empty_records = records.filter(F.size("field_values") > 0).withColumn(
        "field_values", filled_values
    )
    return push_records(non_empty_records, store.publisher())


def _write_file_atomically(folder: str, records: Records) -> None:
    """Write records to a Parquet file atomically, via a hidden temp file that Spark ignores."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    fields = [list(record.items()) for record in records.values()]
    columns = [list(records), pa.array(fields, pa.map_(pa.string(), pa.string()))]
    name = f"{uuid.uuid4().hex}.parquet"
    with fs.open_output_stream(f"{path}/_{name}") as temp_file:
        pq.write_table(
            pa.table(columns, names=["store_key", "field_values"]), temp_file
        )
    fs.move(f"{path}/_{name}", f"{path}/{name}")


def _merge_field_maps(new: Column, old: Column) -> Column:
    return F.map_concat(
        new, F.map_filter(old, lambda name, _: ~F.map_contains_key(new, name))
    )


def _merge_record_versions(versions: DataFrame) -> DataFrame:
    """Merge each key's versions, keeping each field's latest value and sorting records only once.

    A version is dropped before merging if the next one overwrites all its fields, so repeatedly
    publishing the same fields leaves only one version to merge.
    """
    fields = F.col("field_values")
    recency_window = Window.partitionBy("store_key").orderBy(F.desc("publication"))
    retained_fields = F.array_except(
        F.map_keys(fields), F.map_keys(F.lag(fields).over(recency_window))
    )
    older_versions = F.collect_list(fields).over(
        recency_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        versions.filter(F.size(fields) > 0)
        .withColumn("is_overwritten", F.array_size(retained_fields).eqNullSafe(0))
        .filter(~F.col("is_overwritten"))
        .withColumns(
            {"recency": F.row_number().over(recency_window), "older": older_versions}
        )
        .filter(F.col("recency") == 1)
        .select(
            "store_key",
            F.reduce("older", fields, _merge_field_maps).alias("field_values"),
        )
    )


@dataclass(frozen=True)
class FileStore:
    """A key-value store backed by a shared directory, for environments that cannot run a server.

    Each publication adds a numbered partition, and reads return the latest value of each field.
    """

    spark: SparkSession
    folder: str

    def publisher(self) -> Connect:
        """Start a publication and return the connection factory for its tasks."""
        root = Folder(self.spark, self.folder)
        partition_path = f"{root.absolute_path()}/publication={len(root.names())}"
        return lambda: nullcontext(
            lambda records: _write_file_atomically(partition_path, records)
        )

    def read(self) -> DataFrame:
        """Return every ``store_key`` that has any field, with its current ``field_values``."""
        columns = TABLES["online_features"] | {"publication": "int"}
        return _merge_record_versions(
            self.spark.read.schema(to_ddl(columns)).parquet(self.folder)
        )
