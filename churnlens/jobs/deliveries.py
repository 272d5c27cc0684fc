"""Exactly-once ingestion of delivered CSV files.

Each job stores its validation results in ``<job>_verdicts`` and its rejected files, with the
reason, in ``<job>_quarantine``. Both are committed atomically with the job's rows, so the
validation results also track which deliveries have been processed.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.functions.csv_text import NullRules
from churnlens.functions.dates import parse_date_columns
from churnlens.operators.stacking import union_frames
from churnlens.operators.usage import (
    derive_features_from_rows,
    compact_usage,
    clean_usage_logs,
)
from churnlens.schemas import RAW_TABLES, get_bulk_columns
from churnlens.session import broadcast_if_small, checkpoint_frame, run_concurrently
from churnlens.sources.deliveries import (
    ACCEPTED,
    filter_deliveries_by_table,
    judge_by_name,
    validate_by_position,
    parse_rows_by_name,
    parse_rows_by_position,
)
from churnlens.sources.manifest import TableSpec, table_specs
from churnlens.sources.warehouse import Release, Warehouse

CURRENT_MEMBERS = "current_members"
MANIFEST_QUARANTINE = "manifest_quarantine"
USAGE_STATE = "usage_state"
USAGE_STATE_DATE = "usage_state_date"

_PROFILE_COLUMNS = [name for name in RAW_TABLES["members"] if name != "msno"]
_ARRIVAL_ORDER = ("received_at", "delivery_id", "record_no")


def delivered_table(table: str) -> str:
    """Return the name of the typed table that stores a raw table's delivered rows."""
    return f"delivered_{table}"


def _get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(F.col("status") != ACCEPTED).drop(
        "record_count", "bad_records"
    )
    return rejected.withColumnRenamed("status", "reason")


def _validate_and_quarantine(
    release: Release,
    job: str,
    deliveries: DataFrame,
    validate: Callable[[DataFrame], DataFrame] = judge_by_name,
) -> DataFrame:
    """Validate the job's unprocessed files, quarantine invalid ones, and return the valid ones."""
    if release.has(f"{job}_verdicts"):
        # Join only the ids against the growing verdicts table to avoid shuffling file contents.
        ids = deliveries.select("delivery_id")
        verdicts = release.read(f"{job}_verdicts")
        new_ids = broadcast_if_small(ids.join(verdicts, "delivery_id", "left_anti"))
        deliveries = deliveries.join(new_ids, "delivery_id", "left_semi")
    validated = checkpoint_frame(validate(deliveries))
    release.append(f"{job}_verdicts", validated.drop("received_at", "content"))
    release.append(f"{job}_quarantine", _get_rejected_deliveries(validated))
    return validated.filter(F.col("status") == ACCEPTED).select(*deliveries.columns)


def validate_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Validate files by header name without loading them, and return all results to date."""
    with warehouse.release() as release:
        _validate_and_quarantine(release, "validation", deliveries)
    return warehouse.read("validation_verdicts")


def append_deliveries(
    release: Release, deliveries: DataFrame, tables: Sequence[str] = tuple(RAW_TABLES)
) -> dict[str, DataFrame]:
    """Append records from new, valid files to their typed tables, and return the appended rows."""
    accepted = _validate_and_quarantine(release, "delivery", deliveries)

    def append(table: str) -> DataFrame:
        return release.append(
            delivered_table(table), parse_rows_by_name(accepted, table)
        )

    return dict(zip(tables, run_concurrently(release.spark, append, tables)))


def load_deliveries(warehouse: Warehouse, deliveries: DataFrame, table: str) -> int:
    """Load one table's new files by header name, and return the number of rows added."""
    with warehouse.release() as release:
        return append_deliveries(
            release, filter_deliveries_by_table(deliveries, table), [table]
        )[table].count()


def bulk_load_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, table: str
) -> DataFrame:
    """Load one table's new files by column position into ``bulk_<table>``, and return it."""
    target_table = f"bulk_{table}"
    columns = get_bulk_columns(table)
    rules = NullRules.for_all_but_the_id(columns)
    with warehouse.release() as release:
        files = filter_deliveries_by_table(deliveries, table)
        accepted = _validate_and_quarantine(
            release,
            target_table,
            files,
            lambda df: validate_by_position(df, columns, rules),
        )
        release.append(target_table, parse_rows_by_position(accepted, columns, rules))
    return warehouse.read(target_table)


def overwrite_from_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, manifest: Mapping
) -> None:
    """Atomically overwrite the four raw tables from files parsed using the manifest's specs.

    A file with any malformed record is rejected in full and quarantined with the reason.
    """
    specs = table_specs(manifest)
    with warehouse.release() as release:

        def load_table(spec: TableSpec) -> DataFrame:
            schema = RAW_TABLES[spec.table]
            columns = {name: schema[name] for name in spec.columns}
            files = filter_deliveries_by_table(deliveries, spec.table)
            validated = checkpoint_frame(
                validate_by_position(files, columns, spec.rules)
            )
            df = parse_rows_by_position(
                validated.filter(F.col("status") == ACCEPTED), columns, spec.rules
            )
            missing_columns = {
                name: F.lit(None).cast(schema[name])
                for name in schema.keys() - columns.keys()
            }
            release.replace(spec.table, df.withColumns(missing_columns).select(*schema))
            return _get_rejected_deliveries(validated)

        release.replace(
            MANIFEST_QUARANTINE,
            union_frames(run_concurrently(warehouse.spark, load_table, specs)),
        )


def _build_initial_members(members: DataFrame) -> DataFrame:
    sort_key = F.struct(
        "registration_init_time", "bd", "city", "registered_via", "gender"
    )
    members_with_id = members.filter(F.col("msno").isNotNull())
    deduplicated = (
        members_with_id.groupBy("msno")
        .agg(F.max(sort_key).alias("row"))
        .select("msno", "row.*")
    )
    return parse_date_columns(deduplicated).withColumn("action", F.lit("kept"))


def upsert_members(
    warehouse: Warehouse, members: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert delivered profiles into a table with one row per subscriber, and return it.

    The first run seeds the table from ``members``. A record overwrites the whole row, including
    with nulls. Each row stores when its record was received, so a file processed out of order
    never overwrites newer data.
    """
    with warehouse.release() as release:
        table_exists = release.has(CURRENT_MEMBERS)
        existing = (
            release.read(CURRENT_MEMBERS)
            if table_exists
            else _build_initial_members(members)
        )
        accepted = _validate_and_quarantine(
            release, CURRENT_MEMBERS, filter_deliveries_by_table(deliveries, "members")
        )
        updates = parse_rows_by_name(accepted, "members", "received_at", "record_no")
        merged = (
            existing.unionByName(updates, allowMissingColumns=True)
            .groupBy("msno")
            .agg(
                F.max(F.struct(*_ARRIVAL_ORDER, *_PROFILE_COLUMNS)).alias("row"),
                F.bool_or(F.col("action") != "inserted").alias("was_member"),
            )
            .filter(F.col("msno").isNotNull())
        )
        action = (
            F.when(F.col("row.delivery_id").isNull(), "kept")
            .when(F.col("was_member"), "updated")
            .otherwise("inserted")
        )
        current = merged.select("msno", "row.*", action.alias("action"))
        return release.replace(CURRENT_MEMBERS, current)


def initialize_usage_state(
    warehouse: Warehouse, logs: DataFrame, reference_date: date
) -> None:
    """Create the usage state if missing, compacting logs to at most ~31 rows per subscriber."""
    with warehouse.release() as release:
        if not release.has(USAGE_STATE):
            release.replace(
                USAGE_STATE, compact_usage(clean_usage_logs(logs), reference_date)
            )
            release.note(USAGE_STATE_DATE, reference_date.isoformat())


def refresh_usage(
    warehouse: Warehouse, deliveries: DataFrame, reference_date: date
) -> DataFrame:
    """Merge new usage log files into the usage state, and return every subscriber's features.

    State rows are additive, so a run only appends its new rows, even for late-arriving data. When
    the reference date advances, the state is recompacted to keep it bounded per subscriber.
    """
    with warehouse.release() as release:
        state = release.read(USAGE_STATE)
        state_date = release.entry(USAGE_STATE_DATE)
        if reference_date.isoformat() < state_date:
            raise InvalidInputError(
                f"The usage state only serves dates from {state_date} on."
            )
        accepted = _validate_and_quarantine(
            release, USAGE_STATE, filter_deliveries_by_table(deliveries, "user_logs")
        )
        new_logs = clean_usage_logs(parse_rows_by_name(accepted, "user_logs"))
        if reference_date.isoformat() == state_date:
            release.append(USAGE_STATE, compact_usage(new_logs, reference_date))
        else:
            release.replace(
                USAGE_STATE, compact_usage(state.unionByName(new_logs), reference_date)
            )
            release.note(USAGE_STATE_DATE, reference_date.isoformat())
    return derive_features_from_rows(warehouse.read(USAGE_STATE), reference_date)
