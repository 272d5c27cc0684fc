"""Model registry that stores each named model in two tables: versioned trees and training runs.

Every saved version is promoted, so a model's latest version is in production and the rest are
archived.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.errors import MissingDataError
from churnlens.models.preparation import Preparation
from churnlens.models.trees import Node, TreeModel
from churnlens.schemas import FEATURE_TYPES, FEATURES, TABLES, to_ddl
from churnlens.sources.tables import require_rows
from churnlens.sources.warehouse import Release, Warehouse

TREES = "model_trees"
RUNS = "model_runs"
DEFAULT_MODEL = "churn"

# Versions are loaded in batches of about this many trees, each with at most 127 nodes.
TREES_AT_ONCE = 2_000

_RUN_COLUMNS = {
    "model_version": "bigint",
    "run_id": "string",
    "trained_at": "timestamp",
    "parameters": "map<string,string>",
    "row_counts": "map<string,bigint>",
    "feature_count": "int",
    "metrics": "map<string,double>",
    "preparation": "string",
    "input_schema": "string",
    "input_examples": "array<string>",
}


@dataclass(frozen=True)
class TrainingRun:
    """Metadata for the training run that produced a model version."""

    model_version: int
    parameters: Mapping[str, object]
    row_counts: Mapping[str, int]
    metrics: Mapping[str, float | None]
    input_examples: list[str]
    run_id: str

    def report(self) -> dict[str, object]:
        """Return the summary that a job prints after publishing the version."""
        return {
            "run_id": self.run_id,
            "model_version": self.model_version,
            **self.metrics,
        }


def model_table_name(table: str, name: str) -> str:
    """Return a filesystem-safe table name for the given model."""
    if name == DEFAULT_MODEL:
        return table
    is_path_safe = re.fullmatch("[a-z0-9_]+", name)
    return f"{table}.{name}" if is_path_safe else f"{table}-{name.encode().hex()}"


def _load_models(trees: DataFrame) -> list[TreeModel]:
    json_df = trees.select("model_version", "tree_no", F.to_json("nodes"))
    trees_by_version: dict[int, dict] = defaultdict(dict)
    for version, tree_no, nodes_json in json_df.collect():
        trees_by_version[version][tree_no] = json.loads(
            nodes_json, object_hook=_parse_node
        )
    if not trees_by_version:
        raise MissingDataError("There is no production model.")
    return [
        TreeModel(version, trees_by_version[version])
        for version in sorted(trees_by_version)
    ]


def _parse_node(members: dict) -> Node:
    """Parse a node from a JSON object, where non-finite numbers are encoded as strings."""
    numeric_fields = members.keys() & {"threshold", "leaf_value"}
    return Node(**(members | {name: float(members[name]) for name in numeric_fields}))


def load_production_model(trees: DataFrame) -> TreeModel:
    """Load the latest version from a trees table. Raise ``MissingDataError`` if there is none."""
    latest_version = trees.select(F.max("model_version")).scalar()
    return _load_models(trees.filter(F.col("model_version") == latest_version))[-1]


def iter_model_batches(trees: DataFrame) -> Iterator[list[TreeModel]]:
    """Yield all model versions from a trees table in bounded batches, oldest first."""
    batches, total_trees = defaultdict(list), 0
    for version, tree_count in sorted(trees.groupBy("model_version").count().collect()):
        batches[total_trees // TREES_AT_ONCE].append(version)
        total_trees += tree_count
    for versions in batches.values():
        yield _load_models(trees.filter(F.col("model_version").isin(versions)))


def load_published_model(warehouse: Warehouse, name: str = DEFAULT_MODEL) -> TreeModel:
    """Load the named model's production version, with the fill values used in training."""
    if not warehouse.has(model_table_name(TREES, name)):
        raise MissingDataError(f"There is no production model named {name!r}.")
    model = load_production_model(warehouse.read(model_table_name(TREES, name)))
    if warehouse.has(model_table_name(RUNS, name)):
        runs_df = warehouse.read(model_table_name(RUNS, name)).filter(
            F.col("model_version") == model.version
        )
        if run := runs_df.select("preparation").first():
            return replace(model, fills=json.loads(run["preparation"])["fills"])
    return model


def get_training_run(
    warehouse: Warehouse, run_id: str, name: str
) -> TrainingRun | None:
    """Return a run's metadata, or None if it has not published a version of the named model."""
    if not warehouse.has(model_table_name(RUNS, name)):
        return None
    runs_df = warehouse.read(model_table_name(RUNS, name)).filter(
        F.col("run_id") == run_id
    )
    record = runs_df.select(*(field.name for field in fields(TrainingRun))).first()
    return record and TrainingRun(**record.asDict())


def next_version(release: Release, name: str = DEFAULT_MODEL) -> int:
    """Return the version number that this release would assign to the named model."""
    trees = release.read(model_table_name(TREES, name), TABLES[TREES])
    (latest_version,) = trees.agg(F.max("model_version")).first()
    return (latest_version or 0) + 1


def publish_trees(warehouse: Warehouse, trees: DataFrame, name: str) -> int:
    """Publish one trained model's trees as the next version of ``name`` and return its number."""
    with warehouse.release() as release:
        version = next_version(release, name)
        versioned_df = require_rows(trees, "trees to publish").withColumn(
            "model_version", F.lit(version).cast("bigint")
        )
        release.append(
            model_table_name(TREES, name), versioned_df.select(*TABLES[TREES])
        )
    return version


def register(
    release: Release,
    model: TreeModel,
    preparation: Preparation,
    run: TrainingRun,
    name: str = DEFAULT_MODEL,
) -> None:
    """Register a version. Its trees and run metadata are published atomically with the release."""
    tree_rows = [
        (model.version, tree_no, nodes) for tree_no, nodes in model.trees.items()
    ]
    record = {
        **asdict(run),
        "trained_at": datetime.now(timezone.utc),
        "parameters": {
            parameter: str(value) for parameter, value in run.parameters.items()
        },
        "feature_count": len(FEATURES),
        "preparation": json.dumps(asdict(preparation)),
        "input_schema": to_ddl(FEATURE_TYPES),
    }
    for table, rows, schema in (
        (TREES, tree_rows, TABLES[TREES]),
        (RUNS, [record], _RUN_COLUMNS),
    ):
        df = release.spark.createDataFrame(rows, to_ddl(schema))
        release.append(model_table_name(table, name), df.hint("rebalance"))


def list_model_versions(warehouse: Warehouse, name: str = DEFAULT_MODEL) -> DataFrame:
    """List a model's versions with their stage, tree count and, where available, run metadata."""
    trees = warehouse.read(model_table_name(TREES, name))
    is_latest = F.col("model_version") == trees.select(F.max("model_version")).scalar()
    versions_df = (
        trees.groupBy("model_version")
        .agg(F.count("*").alias("trees"))
        .withColumn("stage", F.when(is_latest, "production").otherwise("archived"))
    )
    if not warehouse.has(model_table_name(RUNS, name)):
        return versions_df
    return versions_df.join(
        warehouse.read(model_table_name(RUNS, name)), "model_version", "left"
    )
