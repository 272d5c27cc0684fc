"""Queries for file ingestion, table migration and raw data quality checks."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_columns
from churnlens.jobs import deliveries
from churnlens.jobs.loading import bucket_by_subscriber, read_raw_tables
from churnlens.operators import constraints, quality
from churnlens.operators.sketches import find_heavy_hitters
from churnlens.plans.defaults import REFERENCE_DATE
from churnlens.schemas import RAW_TABLES
from churnlens.sources.tables import read_for_parsing, read_table, read_tables
from churnlens.sources.warehouse import Warehouse

BILLING_FEATURE_INPUT = """
    SELECT "msno", "payment_method_id", "is_auto_renew", "transaction_date",
           "membership_expire_date", "is_cancel"
    FROM {table}
"""

# How upstream producers encode nulls in each table's delivered files.
_NULL_TOKENS = ["NA", "N/A", "None", "null"]
_NULL_RULES = {
    "train_label": {"force_null": ["msno", "is_churn"]},
    "members": {
        "force_null": ["city", "bd", "registered_via", "registration_init_time"]
    },
    "billing_transactions": {"null_words": _NULL_TOKENS},
    "user_logs": {
        "force_null": list(RAW_TABLES["user_logs"])[1:],
        "null_words": _NULL_TOKENS,
    },
}
DELIVERY_MANIFEST = {
    "table_specs": [
        {"table": table, "columns": list(RAW_TABLES[table]), **rules}
        for table, rules in _NULL_RULES.items()
    ]
}


def check_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four raw tables to verify a load."""
    return quality.count_table_rows(read_tables(spark, data_dir))


def delivery_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each delivered file against its table's schema and quarantine invalid files."""
    files = read_for_parsing(spark, data_dir, "csv_deliveries")
    return deliveries.validate_deliveries(warehouse or Warehouse(spark), files).drop(
        "target_table"
    )


def csv_typed_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append valid listening log files to a typed table, mapping columns by each file's header."""
    warehouse = warehouse or Warehouse(spark)
    files = read_for_parsing(spark, data_dir, "csv_deliveries")
    deliveries.load_deliveries(warehouse, files, "user_logs")
    return warehouse.read(deliveries.delivered_table("user_logs"))


def csv_force_null_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load billing files by column position with decimal amounts; quarantine malformed files."""
    files = read_for_parsing(spark, data_dir, "csv_deliveries")
    warehouse = warehouse or Warehouse(spark)
    return deliveries.bulk_load_deliveries(warehouse, files, "billing_transactions")


def manifest_null_rules(
    spark: SparkSession,
    data_dir: str,
    manifest: Mapping = DELIVERY_MANIFEST,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load delivered files using per-table null rules and return control totals."""
    warehouse = warehouse or Warehouse(spark)
    files = read_for_parsing(spark, data_dir, "csv_deliveries")
    deliveries.overwrite_from_deliveries(warehouse, files, manifest)
    rejected_counts = (
        warehouse.read(deliveries.MANIFEST_QUARANTINE)
        .groupBy(F.col("target_table").alias("table_name"))
        .agg(F.count("*").alias("files_refused"))
    )
    totals = quality.compute_control_totals(read_raw_tables(warehouse))
    joined = totals.join(rejected_counts, "table_name", "left").fillna(
        0, ["files_refused"]
    )
    return joined.select(*totals.columns[:2], "files_refused", *totals.columns[2:])


def member_delivery_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert delivered profile files into a member table with one row per subscriber."""
    merged = deliveries.upsert_members(
        warehouse or Warehouse(spark),
        read_table(spark, data_dir, "members"),
        read_for_parsing(spark, data_dir, "csv_deliveries"),
    )
    return merged.select(*RAW_TABLES["members"], "delivery_id", "action")


def keyed_layout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bucket billing and usage by subscriber, sorted by date, and return per-subscriber stats."""
    warehouse = warehouse or Warehouse(spark)
    table_names = ("billing_transactions", "user_logs")
    bucket_by_subscriber(warehouse, read_tables(spark, data_dir, table_names))
    return quality.summarize_subscriber_history(
        *read_raw_tables(warehouse, table_names).values()
    )


def label_member_preview(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Preview the first labelled subscribers with their city to check the label-member join."""
    tables = read_tables(spark, data_dir, ("train_label", "members"))
    return quality.label_member_preview(tables["train_label"], tables["members"], rows)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared key, not-null, length and foreign-key constraint."""
    tables = read_tables(spark, data_dir, constraints.WAREHOUSE_CONSTRAINTS)
    return constraints.count_constraint_violations(tables)


def raw_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Count the raw rows that the feature job would silently repair, ignore or double-count."""
    return quality.count_raw_issues(read_tables(spark, data_dir), as_of)


def subscriber_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscriber overlap across the raw tables to show who gets default feature values."""
    return quality.subscriber_coverage(read_tables(spark, data_dir))


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters by share of table rows to detect shared or automated accounts."""
    table_names = ("user_logs", "billing_transactions", "prediction_log")
    return find_heavy_hitters(read_tables(spark, data_dir, table_names))
