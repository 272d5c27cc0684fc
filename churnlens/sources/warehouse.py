"""Atomic publication of Parquet tables.

Overwriting a folder in place exposes partial results and loses the old table if the job fails.
Instead, Spark writes each result to a new folder, and the job then commits a small versioned
*release* manifest that lists the folders of each table. Nothing is overwritten or deleted.
"""

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError, MissingDataError, PublicationError
from churnlens.schemas import to_ddl
from churnlens.session import new_scratch_path
from churnlens.sources.folders import Folder

# Compact an upserted table into one folder once it has this many, to keep reads cheap.
MAX_UPSERT_FOLDERS = 16

# Tiered compaction fan-in: this many folders of one tier are merged into one of the next. Folder
# count and write amplification then grow only logarithmically with the number of appends.
MERGED_FOLDERS = 16

_MAX_PUBLISH_ATTEMPTS = 50
_LAYER_COLUMN = "_layer"
_TOMBSTONE_COLUMN = "_withdrawn"
_PUBLISH_LOCK = threading.Lock()
_LOG = logging.getLogger(__name__)


class Warehouse:
    """A versioned store of named tables and small metadata values under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``, or a new one in the session's shared scratch folder."""
        self.spark = spark
        self.root = (
            Folder(spark, str(root or new_scratch_path(spark)))
            .absolute_path()
            .rstrip("/")
        )
        self._releases = Folder(spark, f"{self.root}/releases")
        self._newest_seen: tuple[int, dict[str, Any]] = (0, {})

    def _newest(self) -> tuple[int, dict[str, Any]]:
        """Find the latest release. Versions have no gaps, so galloping search needs no listing."""
        cached_version, entries = self._newest_seen
        version, step = cached_version, 1
        while step:
            if self._releases.holds(_format_release_filename(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != cached_version:
            entries = json.loads(
                self._releases.read_text(_format_release_filename(version))
            )
            self._newest_seen = (version, entries)
        return version, entries

    def entry(self, name: str, default: Any = None) -> Any:
        """Return a published manifest entry: a metadata value, or a table's schema and folders."""
        return self._newest()[1].get(name, default)

    def has(self, name: str) -> bool:
        """Return whether the latest release has an entry for ``name``."""
        return self.entry(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later releases don't affect the DataFrame."""
        return _read_layered_table(self.spark, name, self.entry(name))

    def unused_folders(self) -> list[str]:
        """List the folders that the latest release does not reference, for a retention policy."""
        tables = [entry for entry in self._newest()[1].values() if _is_table(entry)]
        used = {
            part
            for table in tables
            for path in table["folders"]
            for part in path.split("/")
        }
        data_dir = Folder(self.spark, f"{self.root}/data")
        return [
            f"{data_dir.path}/{name}" for name in data_dir.names() if name not in used
        ]

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage changes and publish them atomically if the block exits without an error."""
        base_entries = self._newest()[1]
        release = Release(self, base_entries)
        yield release
        if release.changes:
            self._publish(release.changes, base_entries)

    def _publish(self, changes: dict[str, Any], base_entries: dict[str, Any]) -> None:
        """Commit the next version, retrying if a non-conflicting job commits it first."""
        for _ in range(_MAX_PUBLISH_ATTEMPTS):
            with _PUBLISH_LOCK:
                version, current_entries = self._newest()
                for name in changes:
                    if current_entries.get(name) != base_entries.get(name):
                        raise PublicationError(
                            f"Another job has changed {name} meanwhile."
                        )
                manifest = json.dumps({**current_entries, **changes}, indent=1)
                if self._releases.create_text(
                    _format_release_filename(version + 1), manifest
                ):
                    _LOG.info(
                        "Release %d publishes %s.", version + 1, ", ".join(changes)
                    )
                    return
        raise PublicationError("Other jobs keep publishing at the same moment.")

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many appends into one folder of large files."""
        with self.release() as release:
            df = release.read(name)
            if release.entry(name).keys() - {"columns", "folders", "appends"}:
                raise InvalidInputError(
                    f"{name} has a layout of its own and needs no compacting."
                )
            release.replace(name, df.hint("rebalance"))


class Release:
    """Staged changes, written but not yet visible. Write methods return the rows as stored."""

    def __init__(self, warehouse: Warehouse, base_entries: dict[str, Any]) -> None:
        self.spark = warehouse.spark
        self.changes: dict[str, Any] = {}
        self._root = warehouse.root
        self._published = base_entries

    def entry(self, name: str, default: Any = None) -> Any:
        """Return the manifest entry for ``name``, including staged changes."""
        return self.changes.get(name, self._published.get(name, default))

    def has(self, name: str) -> bool:
        """Return whether ``name`` is already published or staged in this release."""
        return self.entry(name) is not None

    def read(self, name: str, columns: dict[str, str] | None = None) -> DataFrame:
        """Read a table, including staged changes.

        If given, ``columns`` is the read schema: columns that are not stored yet are null, and a
        table that does not exist yet is empty.
        """
        table = self.entry(name)
        if columns:
            table = {"folders": [], **(table or {}), "columns": columns}
        return _read_layered_table(self.spark, name, table)

    def note(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value to be published with the tables."""
        self.changes[name] = value

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data folder of a table."""
        return f"{self._root}/data/{name}_{uuid.uuid4().hex}"

    def link(
        self, name: str, columns: dict[str, str], folders: Sequence[str], **metadata
    ) -> None:
        """Register existing Parquet folders as the contents of a table."""
        self.changes[name] = {"columns": columns, "folders": list(folders), **metadata}

    def _earlier_folders(self, name: str, df: DataFrame) -> list[str]:
        table = self.entry(name)
        if table and not table["columns"].items() <= set(df.dtypes):
            raise InvalidInputError(
                f"Rows for {name} need the columns {to_ddl(table['columns'])}."
            )
        return table["folders"] if table else []

    def _write(
        self, name: str, df: DataFrame, kept: Sequence[str], **metadata
    ) -> DataFrame:
        folder = self.new_folder(name)
        columns = dict(df.dtypes)
        df.write.parquet(folder)
        self.link(name, columns, [*kept, folder], **metadata)
        return self.spark.read.schema(to_ddl(columns)).parquet(folder)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a table with ``df``."""
        return self._write(name, df, kept=[])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed. New columns are null for existing rows."""
        appends = tier_count = self.entry(name, {}).get("appends", 0) + 1
        stored_df = self._write(
            name, df, self._earlier_folders(name, df), appends=appends
        )
        while tier_count % MERGED_FOLDERS == 0:
            folders = self.entry(name)["folders"]
            tier_count = tier_count // MERGED_FOLDERS
            compacted_df = self._read_folders(name, folders[-MERGED_FOLDERS:]).hint(
                "rebalance"
            )
            self._write(name, compacted_df, folders[:-MERGED_FOLDERS], appends=appends)
        return stored_df

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        return _read_layered_table(
            self.spark, name, {**self.entry(name), "folders": folders}
        )

    def _write_by_date(self, name: str, df: DataFrame, day: Column) -> list[str]:
        folder = self.new_folder(name)
        dated_df = df.withColumn("day", day)
        dated_df.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
        entries = Folder(self.spark, folder).names()
        return [f"{folder}/{entry}" for entry in entries if entry.startswith("day=")]

    def dates(self, name: str) -> set[date] | None:
        """Return a table's partition dates, or None if it is not partitioned by date."""
        table = self.entry(name, {"folders": [], "by_date": True})
        return (
            set(map(_parse_partition_date, table["folders"]))
            if "by_date" in table
            else None
        )

    def read_dates(self, name: str, dates: Container[date]) -> DataFrame:
        """Read only the given partitions of a date-partitioned table."""
        folders = self.entry(name)["folders"]
        return self._read_folders(
            name, [path for path in folders if _parse_partition_date(path) in dates]
        )

    def replace_by_date(self, name: str, df: DataFrame, day: Column) -> None:
        """Replace the contents of a table with ``df``, partitioned by ``day``."""
        self.link(
            name, dict(df.dtypes), self._write_by_date(name, df, day), by_date=True
        )

    def replace_dates(
        self, name: str, df: DataFrame, day: Column, dates: Iterable[date] = ()
    ) -> DataFrame:
        """Replace only the partitions whose date occurs in ``day`` or in ``dates``.

        An unpartitioned table is first migrated to date partitions with a one-time rewrite.
        """
        if self.dates(name) is None:
            self.replace_by_date(name, self.read(name), day)
        existing = self._earlier_folders(name, df)
        written = self._write_by_date(name, df, day)
        replaced_dates = {*map(_parse_partition_date, written), *dates}
        retained = [
            path
            for path in existing
            if _parse_partition_date(path) not in replaced_dates
        ]
        self.link(name, dict(df.dtypes), retained + written, by_date=True)
        return self._read_folders(name, written)

    def append_by_date(self, name: str, df: DataFrame, day: Column) -> None:
        """Append rows to their date partitions, compacting partitions with too many folders.

        Falls back to a plain append if the existing table is not partitioned by date.
        """
        if self.dates(name) is None:
            self.append(name, df)
            return
        folders = [
            *self._earlier_folders(name, df),
            *self._write_by_date(name, df, day),
        ]
        self.link(name, dict(df.dtypes), folders, by_date=True)
        folder_counts = Counter(map(_parse_partition_date, folders))
        if fragmented := {
            dt for dt, count in folder_counts.items() if count >= MERGED_FOLDERS
        }:
            self.replace_dates(name, self.read_dates(name, fragmented), day)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and delete the keys in ``withdrawn``.

        Only the changes are written, as a merge-on-read layer, so the write cost scales with
        the size of the micro-batch rather than the table.
        """
        if self.has(name) and len(self.entry(name)["folders"]) >= MAX_UPSERT_FOLDERS:
            self._write(
                name, _with_layer_metadata(self.read(name), 0), kept=[], key=list(key)
            )
        layer_id = len(self.entry(name)["folders"]) if self.has(name) else 0
        layer_df = _with_layer_metadata(rows, layer_id)
        if withdrawn is not None:
            tombstones = _with_layer_metadata(
                withdrawn.select(*key), layer_id, withdrawn=True
            )
            layer_df = layer_df.unionByName(tombstones, allowMissingColumns=True)
        stored_df = self._write(
            name, layer_df, self._earlier_folders(name, layer_df), key=list(key)
        )
        return _drop_tombstones(stored_df)


def _format_release_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("day=")[2])


def _is_table(entry: Any) -> bool:
    return isinstance(entry, dict) and "folders" in entry


def _with_layer_metadata(
    rows: DataFrame, layer_id: int, withdrawn: bool = False
) -> DataFrame:
    return rows.withColumns(
        {_LAYER_COLUMN: F.lit(layer_id), _TOMBSTONE_COLUMN: F.lit(withdrawn)}
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_LAYER_COLUMN, _TOMBSTONE_COLUMN)


def _read_layered_table(spark: SparkSession, name: str, table: Any) -> DataFrame:
    if not _is_table(table):
        raise MissingDataError(f"No table {name} has been published.")
    df = spark.read.schema(to_ddl(table["columns"])).parquet(*table["folders"])
    if "key" not in table:
        return df
    if len(table["folders"]) > 1:
        latest_first = Window.partitionBy(*table["key"]).orderBy(F.desc(_LAYER_COLUMN))
        df = df.withColumn(_LAYER_COLUMN, F.row_number().over(latest_first)).filter(
            F.col(_LAYER_COLUMN) == 1
        )
    return _drop_tombstones(df)
