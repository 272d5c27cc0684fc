"""Read raw tables from CSV files, mapping columns by header name or by position.

Each path is a file or a directory. A malformed record or value fails the action that consumes the
DataFrame, reporting the table and the offending text, so rows are never silently dropped or fixed.
``multiline=False`` assumes that no record spans lines, which avoids checkpointing the lines; a
file with multiline records is then rejected.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.functions.csv_text import (
    UNVALIDATED_TYPES,
    NULL_VALUES,
    NullRules,
    quoted_fields_of,
    parse_field,
)
from churnlens.operators.stacking import union_frames
from churnlens.schemas import get_bulk_columns, get_typed_columns
from churnlens.session import run_concurrently
from churnlens.sources.csv_records import list_csv_files, read_records
from churnlens.sources.folders import Folder

# Columns that must be non-null when a file is read by header name.
REQUIRED_COLUMNS = ("is_churn",)

_HEADER_READ_PARALLELISM = 32


def _split_and_validate_fields(
    records: DataFrame, table: str, min_fields: int, max_fields: int
) -> DataFrame:
    """Split records into ``fields``, failing on malformed quoting or an invalid field count."""
    malformed_error = F.raise_error(
        F.concat(F.lit(f"Malformed record in {table}: "), "record")
    )
    is_valid = F.array_size("fields").between(min_fields, max_fields)
    return records.withColumn("fields", quoted_fields_of(F.col("record"))).select(
        F.when(is_valid, F.col("fields")).otherwise(malformed_error).alias("fields")
    )


def _cast_or_fail(table: str, name: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``, failing on invalid non-null numeric values."""
    raw_value = F.col(name)
    if data_type in UNVALIDATED_TYPES:
        return parse_field(raw_value, data_type)
    message = F.concat(F.lit(f"Bad number in {table}.{name}: "), raw_value)
    return F.coalesce(
        parse_field(raw_value, data_type),
        F.when(raw_value.isNotNull(), F.raise_error(message)),
    )


def _select_text_columns(
    fields_df: DataFrame,
    target_columns: Sequence[str],
    source_columns: Sequence[str],
    rules: NullRules,
) -> DataFrame:
    def extract_field(name: str) -> Column:
        index = (
            source_columns.index(name)
            if name in source_columns
            else len(source_columns)
        )
        return rules.text_of(F.get("fields", index), name).alias(name)

    return fields_df.select(*map(extract_field, target_columns))


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    files = list_csv_files(spark, path)
    files_by_header = defaultdict(list)
    header_lines = run_concurrently(
        spark, Folder(spark, path).first_line, files, _HEADER_READ_PARALLELISM
    )
    for file, line in zip(files, header_lines):
        if line:
            files_by_header[tuple(next(csv.reader([line])))].append(file)
    return files_by_header or {(): files}


def read_by_name(
    spark: SparkSession,
    path: str,
    table: str,
    multiline: bool = True,
    null_words: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read a raw table with its ingestion schema, mapping columns by each file's header.

    Extra columns are ignored. Missing trailing fields, empty fields, ``null_words`` and invalid
    dates become null. A missing column, too many fields, malformed quoting, an invalid number or
    an empty label is an error.
    """
    columns, dfs = get_typed_columns(table), []
    rules = NullRules(tuple(columns), tuple(null_words))
    for header, files in _group_files_by_header(spark, path).items():
        if invalid_columns := ", ".join(
            name for name in columns if header.count(name) != 1
        ):
            raise InvalidInputError(
                f"{files[0]} must name each of these once: {invalid_columns}."
            )
        fields_df = _split_and_validate_fields(
            read_records(spark, files, multiline), table, 1, len(header)
        )
        dfs.append(_select_text_columns(fields_df, list(columns), header, rules))

    def parse_column(name: str, data_type: str) -> Column:
        parsed = _cast_or_fail(table, name, data_type)
        if name in REQUIRED_COLUMNS:
            parsed = F.coalesce(parsed, F.raise_error(f"Empty {name} in {table}."))
        return parsed.alias(name)

    return union_frames(dfs).select(
        *(parse_column(name, data_type) for name, data_type in columns.items())
    )


def read_by_position(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str],
    multiline: bool = True,
    rules: NullRules | None = None,
) -> DataFrame:
    """Read a raw table with its bulk-load schema, mapping fields to ``columns`` by position.

    Headers are skipped without validation. Without ``rules`` an empty field is null, quoted or not,
    except that a quoted empty ``msno`` stays an empty string. A wrong field count, malformed
    quoting or an invalid number is an error. Table columns missing from the files are null.
    """
    column_types = get_bulk_columns(table)
    rules = rules or NullRules.for_all_but_the_id(columns)
    records = read_records(spark, list_csv_files(spark, path), multiline)
    fields_df = _split_and_validate_fields(records, table, len(columns), len(columns))
    return _select_text_columns(fields_df, list(column_types), columns, rules).select(
        *(
            _cast_or_fail(table, name, data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )
