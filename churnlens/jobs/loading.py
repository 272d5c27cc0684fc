"""Load the four raw tables from CSV files, overwriting all of them atomically."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from churnlens.errors import InvalidInputError
from churnlens.functions.csv_text import NULL_VALUES
from churnlens.functions.dates import parse_date_columns
from churnlens.operators.skew import HotKeys
from churnlens.schemas import RAW_TABLES, TABLES
from churnlens.session import run_concurrently
from churnlens.sources.csv_files import read_by_name, read_by_position
from churnlens.sources.csv_records import list_csv_files, load_with_multiline_fallback
from churnlens.sources.folders import Folder
from churnlens.sources.layout import (
    estimate_bucket_count,
    write_bucketed_table,
    read_subscriber_table,
    estimate_table_bucket_count,
)
from churnlens.sources.manifest import TableSpec, table_specs
from churnlens.sources.tables import get_table_path
from churnlens.sources.warehouse import Warehouse


def register_parquet_tables(
    warehouse: Warehouse, data_dir: str, *names: str
) -> Warehouse:
    """Register Parquet tables from a directory, skipping those already in the warehouse.

    No data is copied. Jobs write their changes elsewhere, so the source files are never modified.
    """
    base_path = Folder(warehouse.spark, str(data_dir)).absolute_path()
    with warehouse.release() as release:
        for name in names:
            if not release.has(name):
                release.link(name, TABLES[name], [get_table_path(base_path, name)])
    return warehouse


def read_raw_tables(
    warehouse: Warehouse, names: Iterable[str] = tuple(RAW_TABLES)
) -> dict[str, DataFrame]:
    """Read the latest load of each raw table, using bucketed reads where that avoids a shuffle."""
    return {name: read_subscriber_table(warehouse, name) for name in names}


def ingest_csv_files(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    buckets: int | None = None,
    null_values: Sequence[str] = NULL_VALUES,
) -> dict[str, int]:
    """Read each raw table by header name, write it bucketed by subscriber, and return row counts.

    By default, the bucket count is estimated from the file sizes. Hot keys are detected in the
    table being overwritten, so that the files are parsed only once.
    """
    if set(paths) != set(RAW_TABLES):
        raise InvalidInputError(
            f"Ingesting needs one path for each of {', '.join(RAW_TABLES)}."
        )
    spark = warehouse.spark
    sources = [spark.read.text(list_csv_files(spark, path)) for path in paths.values()]
    buckets = buckets or estimate_bucket_count(sources)
    with warehouse.release() as release:

        def ingest_table(table: str) -> int:
            hot_keys = (
                HotKeys.of(release.read(table), "msno") if release.has(table) else None
            )

            def write_table(multiline: bool) -> int:
                df = read_by_name(spark, paths[table], table, multiline, null_values)
                return write_bucketed_table(release, table, df, buckets, hot_keys)

            return load_with_multiline_fallback(spark, paths[table], write_table)

        return dict(zip(paths, run_concurrently(spark, ingest_table, paths)))


def bucket_by_subscriber(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], buckets: int | None = None
) -> None:
    """Parse date columns and overwrite the given raw tables, clustered by subscriber and date."""
    buckets = buckets or estimate_table_bucket_count(tables.values())
    with warehouse.release() as release:

        def write_table(name: str) -> None:
            df = parse_date_columns(tables[name])
            write_bucketed_table(release, name, df, buckets, HotKeys.of(df, "msno"))

        run_concurrently(warehouse.spark, write_table, tables)


def bulk_load(warehouse: Warehouse, manifest: Mapping | None) -> dict[str, int]:
    """Load each raw table as is, using the manifest's column order, and return row counts."""
    spark = warehouse.spark
    specs = table_specs(manifest)
    if not all(spec.file for spec in specs):
        raise InvalidInputError("Every spec of the manifest needs a file.")
    with warehouse.release() as release:

        def load_table(spec: TableSpec) -> tuple[str, int]:
            def write_table(multiline: bool) -> int:
                df = read_by_position(
                    spark, spec.file, spec.table, spec.columns, multiline, spec.rules
                )
                return release.replace(spec.table, df).count()

            return spec.table, load_with_multiline_fallback(
                spark, spec.file, write_table
            )

        return dict(run_concurrently(spark, load_table, specs))
