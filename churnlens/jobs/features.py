"""Build the feature snapshot and publish it to the history table and the online store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import timestamp_literal
from churnlens.functions.json_text import features_to_json
from churnlens.operators.backfill import build_point_in_time_features
from churnlens.operators.identifiers import assign_surrogate_ids
from churnlens.operators.online import KEY_PREFIX, encode_records, upsert_records
from churnlens.operators.snapshot import (
    RawTables,
    get_default_reference_date,
    feature_snapshot,
    deduplicate_subscribers,
)
from churnlens.operators.stacking import union_frames
from churnlens.schemas import TABLES
from churnlens.session import checkpoint_frame
from churnlens.sources.key_value import KeyValueStore, push_records
from churnlens.sources.tables import require_rows
from churnlens.sources.warehouse import Warehouse

SNAPSHOT = "feature_snapshot"
BACKFILL = "feature_backfill"
HISTORY = "feature_snapshots"
ONLINE_STORE = "online_features"


@dataclass(frozen=True)
class StoredSnapshot:
    """A published snapshot."""

    rows: DataFrame
    rows_written: int
    snapshot_date: date

    def report(self) -> dict[str, object]:
        """Return the summary that the job prints."""
        return {"rows_written": self.rows_written, "snapshot_date": self.snapshot_date}


def build_snapshot(
    warehouse: Warehouse,
    tables: RawTables,
    reference_date: date | None = None,
    point_in_time: bool = False,
) -> StoredSnapshot:
    """Overwrite the stored snapshot. ``reference_date`` defaults to the latest date in the data.

    With ``point_in_time``, billing and usage rows with a null or later date are excluded.
    """
    snapshot_date = reference_date or get_default_reference_date(tables)
    with warehouse.release() as release:
        snapshot = release.replace(
            SNAPSHOT, feature_snapshot(tables, snapshot_date, point_in_time)
        )
    return StoredSnapshot(snapshot, snapshot.count(), snapshot_date)


def backfill_features(
    warehouse: Warehouse, tables: RawTables, dates: Sequence[date]
) -> DataFrame:
    """Write and return point-in-time features, overwriting only the given dates."""
    features = build_point_in_time_features(
        tables["train_label"],
        tables["billing_transactions"],
        tables["user_logs"],
        dates,
    )
    with warehouse.release() as release:
        return release.replace_dates(BACKFILL, features, F.col("snapshot_date"), dates)


def publish_online(
    warehouse: Warehouse, snapshot: DataFrame, prefix: str = KEY_PREFIX
) -> int:
    """Upsert a snapshot into the online store, and return the number of records written.

    Nothing is deleted. The store is sorted by key so that point lookups read only matching pages.
    """
    records = encode_records(require_rows(snapshot, "rows in the snapshot"), prefix)
    with warehouse.release() as release:
        merged = upsert_records(
            release.read(ONLINE_STORE, TABLES[ONLINE_STORE]), records
        )
        return (
            release.replace(ONLINE_STORE, merged.orderBy("store_key"))
            .filter("written")
            .count()
        )


def publish_external(
    store: KeyValueStore, snapshot: DataFrame, prefix: str = KEY_PREFIX
) -> int:
    """Write each subscriber's fields to an external store, and return the record count.

    Nothing is deleted, so an interrupted publish can be completed by rerunning it.
    """
    records = encode_records(require_rows(snapshot, "rows in the snapshot"), prefix)
    return push_records(records, store.publisher())


def upsert_history(
    warehouse: Warehouse,
    snapshot: DataFrame,
    created_at: datetime,
    source_pipeline: str = "build_feature_snapshot",
) -> DataFrame:
    """Upsert a snapshot into the history as one JSON document per subscriber and date.

    Matched documents are fully replaced but keep their ids. Only the snapshot's dates are
    rewritten. Returns the full history, with ``action`` recording this run's effect on each row.
    """
    merge_keys = ["msno", "snapshot_date"]
    columns = list(TABLES[HISTORY])
    incoming = checkpoint_frame(
        deduplicate_subscribers(snapshot).select(
            *merge_keys,
            features_to_json().alias("features"),
            F.lit(source_pipeline).alias("source_pipeline"),
            timestamp_literal(created_at).alias("created_at"),
        )
    )
    dates = [day for (day,) in incoming.select("snapshot_date").distinct().collect()]
    is_affected_date = F.col("snapshot_date").isin(dates)

    with warehouse.release() as release:
        history = release.read(HISTORY, TABLES[HISTORY])
        existing = history.filter(is_affected_date)
        inserts = incoming.join(existing, merge_keys, "left_anti")
        rows_by_action = {
            "kept": existing.join(incoming, merge_keys, "left_anti"),
            "updated": incoming.join(
                existing.select(*merge_keys, "snapshot_id"), merge_keys
            ),
            "inserted": assign_surrogate_ids(
                inserts, history, "snapshot_id", merge_keys
            ),
        }
        merged = checkpoint_frame(
            union_frames(
                rows_by_action[action].select(*columns, F.lit(action).alias("action"))
                for action in rows_by_action
            )
        )
        rewritten = release.replace_dates(
            HISTORY, merged.drop("action"), F.col("snapshot_date")
        )

    unaffected = (
        warehouse.read(HISTORY)
        .filter(~is_affected_date)
        .withColumn("action", F.lit("kept"))
    )
    actions = merged.select("snapshot_id", "action")
    return unaffected.unionByName(rewritten.join(actions, "snapshot_id"))
