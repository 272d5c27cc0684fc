"""Helpers for unioning results from multiple tables or checks."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_table_metrics(
    df: DataFrame, table_name: str, metrics: Iterable[Column]
) -> DataFrame:
    """Compute structs of aggregates in one pass over a table, and return each as a row."""
    aggregated = df.agg(F.array(*metrics).alias("rows"))
    return aggregated.select(F.lit(table_name).alias("table_name"), F.inline("rows"))
