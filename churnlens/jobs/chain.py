"""Scheduled pipeline: build the snapshot, train a model and publish online features."""

import hashlib
import uuid
from dataclasses import dataclass
from datetime import date

from churnlens.jobs.features import (
    StoredSnapshot,
    build_snapshot,
    publish_external,
    publish_online,
)
from churnlens.jobs.training import TrainingResult, train_and_publish
from churnlens.models.boosting import PRODUCTION_SETTINGS, BoostingSettings
from churnlens.models.registry import DEFAULT_MODEL
from churnlens.operators.online import KEY_PREFIX
from churnlens.operators.snapshot import RawTables, get_default_reference_date
from churnlens.sources.key_value import KeyValueStore
from churnlens.sources.warehouse import Warehouse

_UNFINISHED_RUN = "unfinished_chain"


@dataclass(frozen=True)
class PipelineResult:
    """Outputs of the three pipeline stages."""

    snapshot: StoredSnapshot
    trained: TrainingResult
    online_records: int

    def report(self) -> dict[str, object]:
        """Return the summary printed by the job."""
        return {
            **self.snapshot.report(),
            **self.trained.run.report(),
            "online_records": self.online_records,
        }


def _start_or_resume_run(
    warehouse: Warehouse, tables: RawTables, *parameters: object
) -> str:
    """Return the ID of the unfinished run with these files and parameters, or record a new run."""
    input_files = sorted(file for df in tables.values() for file in df.inputFiles())
    input_hash = hashlib.sha256(repr((input_files, parameters)).encode()).hexdigest()
    with warehouse.release() as release:
        if (release.entry(_UNFINISHED_RUN) or {}).get("inputs") != input_hash:
            release.note(
                _UNFINISHED_RUN, {"inputs": input_hash, "run_id": uuid.uuid4().hex}
            )
        return release.entry(_UNFINISHED_RUN)["run_id"]


def run_pipeline(
    warehouse: Warehouse,
    tables: RawTables,
    reference_date: date | None = None,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    model_name: str = DEFAULT_MODEL,
    prefix: str = KEY_PREFIX,
    store: KeyValueStore | None = None,
) -> PipelineResult:
    """Overwrite the snapshot, train and promote a model on it, then publish online features.

    Features are written under ``prefix`` to the external ``store``, or by default to the
    warehouse's online store. A failure skips the remaining stages, and retrying with the same
    input does not register a duplicate model.
    """
    snapshot_date = reference_date or get_default_reference_date(tables)
    run_id = _start_or_resume_run(
        warehouse, tables, snapshot_date, settings, model_name
    )
    snapshot = build_snapshot(warehouse, tables, snapshot_date)
    training_result = train_and_publish(
        warehouse, snapshot.rows, settings, model_name, run_id
    )
    if store:
        record_count = publish_external(store, snapshot.rows, prefix)
    else:
        record_count = publish_online(warehouse, snapshot.rows, prefix)
    with warehouse.release() as release:
        release.note(_UNFINISHED_RUN, None)
    return PipelineResult(snapshot, training_result, record_count)
