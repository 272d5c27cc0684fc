"""Read input tables with their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from churnlens.errors import MissingDataError
from churnlens.schemas import RAW_TABLES, TABLES, to_ddl


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        get_table_path(data_dir, name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of files, documents or records whose text costs more to parse than to shuffle.

    Text compresses so well that one Parquet row group can take minutes to parse, so a table with
    too few partitions to keep all cores busy is repartitioned by its ID column.
    """
    df = read_table(spark, data_dir, name)
    if df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(df.columns[0])


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(RAW_TABLES)
) -> dict[str, DataFrame]:
    """Read several input tables, defaulting to the four raw tables."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return the DataFrame, raising ``MissingDataError`` if it is empty."""
    if df.isEmpty():
        raise MissingDataError(f"There are no {description}.")
    return df
