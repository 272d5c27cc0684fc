"""Data quality checks: row counts, control totals, invalid rows and subscriber coverage."""

import operator
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_columns
from churnlens.functions.numbers import ratio_or_zero, sum_or_zero
from churnlens.operators.profile import GENDERS, VALID_AGE_RANGE
from churnlens.operators.snapshot import RawTables
from churnlens.operators.stacking import aggregate_table_metrics, union_frames
from churnlens.schemas import COMPACT_DATE_COLUMNS, RAW_TABLES

SECONDS_PER_DAY = 86_400

_COVERAGE_FLAGS = {
    "train_label": "has_label",
    "members": "has_profile",
    "billing_transactions": "has_billing",
    "user_logs": "has_logs",
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table."""
    return union_frames(
        table.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def count_null_fields(columns: Iterable[str]) -> Column:
    """Return an aggregate expression for the total null count across ``columns``."""
    return sum(F.count("*") - F.count(name) for name in columns)


def summarize_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's number of columns, rows and null fields."""
    return union_frames(
        table.select(
            F.lit(name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("rows_copied"),
            count_null_fields(table.columns).alias("null_fields"),
        )
        for name, table in tables.items()
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-column row counts, null counts and sums of values, epoch days or text lengths."""

    def build_column_totals(name: str, dtype: str) -> Column:
        to_numeric = {"string": F.length, "date": F.unix_date}.get(dtype, F.col)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_null_fields([name]).alias("null_count"),
            sum_or_zero(to_numeric(name).cast("double")).alias("control_total"),
        )

    return union_frames(
        aggregate_table_metrics(
            table, name, (build_column_totals(*column) for column in table.dtypes)
        )
        for name, table in tables.items()
    )


def _build_row_checks(table_name: str, as_of: date) -> dict[str, Column]:
    """Map each row-level issue name to the condition that detects it."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    issues = {"null_msno": F.col("msno").isNull()}
    null_date_checks = [
        F.isnull(name)
        for name in RAW_TABLES[table_name]
        if name in COMPACT_DATE_COLUMNS
    ]
    if null_date_checks:
        issues["bad_date"] = reduce(operator.or_, null_date_checks)
    if table_name == "train_label":
        issues["bad_label"] = is_false_or_null(F.col("is_churn").isin(0, 1))
    elif table_name == "members":
        issues["bad_age"] = is_false_or_null(F.col("bd").between(*VALID_AGE_RANGE))
        issues["bad_gender"] = is_false_or_null(F.lower("gender").isin(*GENDERS))
    elif table_name == "billing_transactions":
        issues["expiry_before_transaction"] = F.expr(
            "membership_expire_date < transaction_date"
        )
    else:
        issues["future_date"] = F.col("date") > as_of
        issues["bad_seconds"] = ~F.col("total_secs").between(0, SECONDS_PER_DAY)
    return issues


def _build_issue_struct(name: str, affected_count: Column) -> Column:
    return F.struct(
        F.lit(name).alias("issue"),
        sum_or_zero(affected_count).alias("row_count"),
        ratio_or_zero(sum_or_zero(affected_count), F.sum("copies")).alias("share"),
    )


def _count_table_issues(name: str, table: DataFrame, as_of: date) -> DataFrame:
    row_count = F.col("copies")
    distinct_rows = table.groupBy(*RAW_TABLES[name]).agg(F.count("*").alias("copies"))
    issues = [
        _build_issue_struct(issue, F.when(condition, row_count))
        for issue, condition in _build_row_checks(name, as_of).items()
    ]
    return aggregate_table_metrics(
        parse_date_columns(distinct_rows),
        name,
        [_build_issue_struct("repeated_row", row_count - 1), *issues],
    )


def _count_conflicting_labels(labels: DataFrame) -> DataFrame:
    label = F.col("is_churn")
    subscribers = labels.groupBy("msno").agg(
        F.count("*").alias("copies"),
        (F.bool_or(label == 0) & F.bool_or(label == 1)).alias("both"),
    )
    conflict_count = F.when(F.col("msno").isNotNull() & F.col("both"), F.col("copies"))
    return aggregate_table_metrics(
        subscribers,
        "train_label",
        [_build_issue_struct("conflicting_label", conflict_count)],
    )


def count_raw_issues(tables: RawTables, as_of: date) -> DataFrame:
    """Count the raw rows that the feature job would silently repair, ignore or double-count."""
    table_issues = [
        _count_table_issues(name, tables[name], as_of) for name in RAW_TABLES
    ]
    return union_frames(
        [*table_issues, _count_conflicting_labels(tables["train_label"])]
    )


def subscriber_coverage(tables: RawTables) -> DataFrame:
    """Count the distinct subscribers by the combination of raw tables in which they occur."""
    subscriber_sources = union_frames(
        tables[name].select("msno", F.lit(index).alias("place"))
        for index, name in enumerate(_COVERAGE_FLAGS)
    )
    flags = list(_COVERAGE_FLAGS.values())
    return (
        subscriber_sources.filter(F.col("msno").isNotNull())
        .groupBy("msno")
        .agg(
            *(
                F.bool_or(F.col("place") == index).alias(flag)
                for index, flag in enumerate(flags)
            )
        )
        .groupBy(*flags)
        .agg(F.count("*").alias("subscribers"))
    )


def summarize_subscriber_history(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each subscriber's number of billing and log rows, with their first and last dates."""

    def summarize_table(table: DataFrame, date_column: str, source: str) -> DataFrame:
        valid_rows = parse_date_columns(table).filter(F.col("msno").isNotNull())
        return valid_rows.groupBy("msno").agg(
            F.count("*").alias(f"{source}_rows"),
            F.min(date_column).alias(f"first_{source}_date"),
            F.max(date_column).alias(f"last_{source}_date"),
        )

    billing_summary = summarize_table(transactions, "transaction_date", "transaction")
    joined = billing_summary.join(summarize_table(logs, "date", "log"), "msno", "full")
    return joined.fillna(0, ["transaction_rows", "log_rows"])


def label_member_preview(labels: DataFrame, members: DataFrame, rows: int) -> DataFrame:
    """Return the first rows of labels left joined to members, ordered by ID, label and city.

    The result depends only on the first labels and their first matching members, so neither table
    is shuffled and both broadcasts hold at most ``rows`` rows.
    """

    def sort_and_limit(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns).orderBy(*map(F.asc_nulls_last, columns)).limit(rows)

    first_labels = sort_and_limit(labels, "msno", "is_churn")
    matched_members = sort_and_limit(
        members.join(F.broadcast(first_labels), "msno", "left_semi"), "msno", "city"
    )
    joined = first_labels.join(F.broadcast(matched_members), "msno", "left")
    return sort_and_limit(joined, "msno", "is_churn", "city")
