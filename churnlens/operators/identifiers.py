"""Surrogate ID generation for tables without a database sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordered import SortOrder, with_row_numbers

# The ID space is split into pages, each larger than the number of rows one run can add.
_PAGE_BITS = 40
_LAST_PAGE = (1 << (63 - _PAGE_BITS)) - 1


def _find_id_offset(existing_df: DataFrame, id_column: str) -> int:
    """Return an offset followed by a full page of unused IDs, normally the current maximum ID."""
    max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    if max_id >> _PAGE_BITS < _LAST_PAGE:
        return max_id
    used_pages = existing_df.select(
        F.shiftright(id_column, _PAGE_BITS).alias("page")
    ).distinct()
    free_pages = used_pages.select((F.col("page") - 1).alias("page")).subtract(
        used_pages
    )
    return free_pages.agg(F.max("page")).first()[0] << _PAGE_BITS


def assign_surrogate_ids(
    df: DataFrame, existing_df: DataFrame, id_column: str, order: SortOrder
) -> DataFrame:
    """Assign deterministic, consecutive IDs that do not collide with those in ``existing_df``."""
    offset = _find_id_offset(existing_df, id_column)
    return with_row_numbers(df, order, id_column).withColumn(
        id_column, F.col(id_column) + offset
    )
