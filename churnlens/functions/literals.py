"""Literal arrays, maps and rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.schemas import to_ddl


def collection_literal(value: object, dtype: str) -> Column:
    """Return a list or dictionary as a single literal of type ``dtype``.

    Spark constant-folds the expression, so a long list takes one call instead of one per item.
    """
    return F.from_json(F.lit(json.dumps(value, default=str)), dtype)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame without starting Python workers, unlike ``createDataFrame``."""
    structs = collection_literal(
        [dict(zip(schema, row)) for row in rows], f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(structs))
