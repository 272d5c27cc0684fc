"""Test helpers for building small tables, injecting job failures and verifying results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from churnlens.schemas import FEATURE_TYPES, TABLES, to_ddl
from churnlens.sources.folders import Folder
from churnlens.sources.warehouse import Warehouse

AS_OF = date(2024, 3, 31)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries; missing columns are null."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def table(
    spark: SparkSession, name: str, rows: Iterable[tuple | Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, to_ddl(TABLES[name]), rows)


def make_features_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with a subscriber ID, a label and the 18 features."""
    return make_df(spark, to_ddl(TABLES["train_label"] | FEATURE_TYPES), rows)


def make_feature_history_df(
    spark: SparkSession, *snapshots: tuple[str, date, Mapping | str]
) -> DataFrame:
    """Create a feature history DataFrame from (subscriber ID, date, features) tuples."""
    rows = [
        (
            snapshot_id,
            msno,
            day,
            features if isinstance(features, str) else json.dumps(features),
        )
        for snapshot_id, (msno, day, features) in enumerate(snapshots, start=1)
    ]
    return table(spark, "feature_snapshots", rows)


def publish_tables(warehouse: Warehouse, **tables: Iterable[tuple | Mapping]) -> None:
    """Overwrite input tables in the warehouse with the given rows."""
    with warehouse.release() as release:
        for name, rows in tables.items():
            folder = release.new_folder(name)
            write_input_file(Path(folder), name, rows)
            release.link(name, TABLES[name], [folder])


def write_input_file(folder: Path, name: str, rows: Iterable[tuple | Mapping]) -> str:
    """Write input table rows to a new Parquet file in a folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(to_ddl(TABLES[name]), rows),
        folder / f"{uuid.uuid4().hex}.parquet",
    )
    return str(folder)


@contextmanager
def stopped(just_after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after the enclosed job first publishes."""
    create_text = Folder.create_text

    def inject_failure(folder: Folder, name: str, text: str) -> None:
        if just_after_publishing:
            create_text(folder, name, text)
        raise RuntimeError("stopped on purpose")

    with patch.object(Folder, "create_text", inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def pairwise_auc(predictions: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC by comparing the scores of every positive and negative pair."""
    predictions = list(predictions)
    positives, negatives = (
        [score for score, outcome in predictions if outcome == label]
        for label in (1, 0)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


def mean_log_loss(predictions: Iterable[tuple[float, int]]) -> float:
    losses = [
        -math.log(max(score if outcome else 1 - score, 1e-15))
        for score, outcome in predictions
    ]
    return sum(losses) / len(losses)


def _sort_key(row: tuple) -> list:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_keys + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as tuples in a deterministic order."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly these rows, in any order, within float tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, _to_sorted_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def iter_plans_after(execution_id: int) -> Iterator[tuple[int, str]]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() > execution_id
        ):
            yield execution.executionId(), execution.physicalPlanDescription()

    plans, (last_execution_id, _) = [], next(iter_plans_after(-1), (-1, ""))
    yield plans
    plans.extend(plan for _, plan in iter_plans_after(last_execution_id))
