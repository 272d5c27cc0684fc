"""Validate and parse delivered CSV files, stored one per row, each with its own header.

Each file is validated within its row, so validation needs no shuffle and a rejected file never
blocks the others. Only accepted files are exploded into records.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.csv_text import (
    NullRules,
    fields_of,
    is_invalid_number,
    lines_of,
    quoted_fields_of,
    parse_field,
    normalize_nulls,
)
from churnlens.functions.literals import collection_literal
from churnlens.schemas import RAW_TABLES, get_typed_columns
from churnlens.sources.csv_files import REQUIRED_COLUMNS

ACCEPTED = "ok"

_POSITIONAL_ERRORS = ("broken_quoting", "wrong_field_count", "bad_number")


def filter_deliveries_by_table(deliveries: DataFrame, table: str) -> DataFrame:
    """Return the deliveries whose ``target_table`` exactly matches ``table``."""
    return deliveries.filter(F.col("target_table") == table)


def _split_files(deliveries: DataFrame) -> DataFrame:
    """Split each file's content into ``header`` fields and the remaining lines as ``records``."""
    new_columns = {
        "header": fields_of(F.get("lines", 0)),
        "records": F.slice("lines", 2, F.size("lines")),
    }
    return deliveries.withColumn("lines", lines_of(F.col("content"))).withColumns(
        new_columns
    )


def _check_each_record(
    check: Callable[[Column], Column], split: Callable[[Column], Column] = fields_of
) -> Column:
    """Apply ``check`` to each record's fields, materializing one record's fields at a time."""
    return F.transform(
        "records", lambda line: F.transform(F.array(split(line)), check)[0]
    )


def _get_column_rules() -> Column:
    """Return the data type and required flag for each column of the delivery's target table."""
    rules = {
        table: {
            name: {"kind": data_type, "required": name in REQUIRED_COLUMNS}
            for name, data_type in get_typed_columns(table).items()
        }
        for table in RAW_TABLES
    }
    rules_by_table = collection_literal(
        rules, "map<string,map<string,struct<kind:string,required:boolean>>>"
    )
    return F.try_element_at(rules_by_table, "target_table")


def _violates_rule(field: Column, rule: Column) -> Column:
    must_be_number = rule["required"] | normalize_nulls(field).isNotNull()
    return is_invalid_number(field, rule["kind"]) & must_be_number


def judge_by_name(deliveries: DataFrame) -> DataFrame:
    """Validate files by header name, adding ``status``, ``record_count`` and ``bad_records``.

    ``status`` is the first match among ``unknown_table``, ``bad_header`` (absent, malformed, or a
    missing or duplicate column), ``bad_records`` (malformed quoting, too many fields, an invalid
    number or an empty label) and ``ok``. The ``bad_records`` count is null for the first two.
    """
    column_rules = _get_column_rules()
    rules = F.col("rules")
    known_columns = F.filter(
        "header", lambda name: F.map_contains_key(column_rules, name)
    )
    is_header_valid = F.sort_array(known_columns) == F.sort_array(
        F.map_keys(column_rules)
    )
    header_rules = F.transform(
        "header", lambda name: F.try_element_at(column_rules, name)
    )

    def is_invalid_record(fields: Column) -> Column:
        is_malformed = fields.isNull() | (F.size(fields) > F.size(rules))
        return is_malformed | F.array_contains(
            F.zip_with(fields, rules, _violates_rule), True
        )

    bad_record_count = F.size(
        F.array_remove(_check_each_record(is_invalid_record), False)
    )
    status = (
        F.when(column_rules.isNull(), "unknown_table")
        .when(rules.isNull(), "bad_header")
        .when(F.col("bad_records") > 0, "bad_records")
        .otherwise(ACCEPTED)
    )
    return (
        _split_files(deliveries)
        .withColumn("rules", F.when(is_header_valid, header_rules))
        .withColumn("bad_records", F.when(rules.isNotNull(), bad_record_count))
        .select(
            *deliveries.columns,
            *_build_validation_columns(status, F.col("bad_records"))
        )
    )


def validate_by_position(
    deliveries: DataFrame, columns: Mapping[str, str], rules: NullRules
) -> DataFrame:
    """Validate files by position, adding ``status``, ``record_count`` and ``bad_records``.

    Headers are skipped without validation. ``status`` is the first match among ``broken_quoting``,
    ``wrong_field_count``, ``bad_number`` and ``ok``.
    """
    column_specs = [
        {"name": name, "kind": data_type} for name, data_type in columns.items()
    ]
    specs_array = collection_literal(
        column_specs, "array<struct<name:string,kind:string>>"
    )

    def is_invalid_field(field: Column, spec: Column) -> Column:
        text = rules.text_of(field, spec["name"])
        return text.isNotNull() & is_invalid_number(text, spec["kind"])

    def get_error_code(fields: Column) -> Column:
        return (
            F.when(fields.isNull(), 0)
            .when(F.size(fields) != len(columns), 1)
            .when(
                F.array_contains(
                    F.zip_with(fields, specs_array, is_invalid_field), True
                ),
                2,
            )
        )

    error_status = F.get(
        collection_literal(_POSITIONAL_ERRORS, "array<string>"), F.array_min("faults")
    )
    validation_columns = _build_validation_columns(
        F.coalesce(error_status, F.lit(ACCEPTED)), F.size(F.array_compact("faults"))
    )
    files = _split_files(deliveries).withColumn(
        "faults", _check_each_record(get_error_code, quoted_fields_of)
    )
    return files.select(*deliveries.columns, *validation_columns)


def _build_validation_columns(status: Column, bad_record_count: Column) -> list[Column]:
    return [
        status.alias("status"),
        F.size("records").cast("bigint").alias("record_count"),
        bad_record_count.cast("bigint").alias("bad_records"),
    ]


def _explode_records(files: DataFrame) -> DataFrame:
    # A non-outer explode makes Spark split each file again just to filter out those with no records.
    lines = files.select("*", F.posexplode_outer("records").alias("record_no", "line"))
    return lines.filter(F.col("line").isNotNull()).withColumn(
        "fields", fields_of(F.col("line"))
    )


def parse_rows_by_name(
    accepted: DataFrame, table: str, *lineage_columns: str
) -> DataFrame:
    """Parse one table's accepted files into rows with its ingestion schema.

    Rows keep their ``delivery_id``; ``lineage_columns`` may add ``received_at`` and ``record_no``.
    """
    columns = get_typed_columns(table)
    field_indexes = F.transform(
        collection_literal(list(columns), "array<string>"),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    raw_values = F.transform(
        "places", lambda index: normalize_nulls(F.get("fields", index))
    )
    files = _split_files(filter_deliveries_by_table(accepted, table)).withColumn(
        "places", field_indexes
    )
    records = _explode_records(files).withColumn("texts", raw_values)
    return records.select("delivery_id", *lineage_columns, *_cast_text_fields(columns))


def parse_rows_by_position(
    accepted: DataFrame, columns: Mapping[str, str], rules: NullRules
) -> DataFrame:
    """Parse accepted files into ``columns`` by position, keeping each row's ``delivery_id``."""
    raw_values = [
        rules.text_of(F.get("fields", index), name)
        for index, name in enumerate(columns)
    ]
    return (
        _explode_records(_split_files(accepted))
        .withColumn("fields", quoted_fields_of(F.col("line")))
        .withColumn("texts", F.array(*raw_values))
        .select("delivery_id", *_cast_text_fields(columns))
    )


def _cast_text_fields(columns: Mapping[str, str]) -> list[Column]:
    return [
        parse_field(F.get("texts", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(columns.items())
    ]
