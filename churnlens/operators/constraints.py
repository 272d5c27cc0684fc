"""Validation of the warehouse's declared constraints, which file storage does not enforce."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numbers import sum_or_zero
from churnlens.operators.stacking import aggregate_table_metrics, union_frames


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table. A foreign key column has the same name in its parent table."""

    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


WAREHOUSE_CONSTRAINTS = {
    "train_label": TableConstraints(max_length={"msno": 255}),
    "members": TableConstraints(
        not_null=("msno",), unique=(("msno",),), max_length={"msno": 255, "gender": 20}
    ),
    "billing_transactions": TableConstraints(max_length={"msno": 255}),
    "user_logs": TableConstraints(max_length={"msno": 255}),
    "feature_snapshots": TableConstraints(
        not_null=("snapshot_id", "msno", "snapshot_date", "features", "created_at"),
        unique=(("snapshot_id",), ("msno", "snapshot_date")),
        max_length={"msno": 255, "source_pipeline": 128},
    ),
    "prediction_log": TableConstraints(
        not_null=(
            "prediction_id",
            "msno",
            "snapshot_date",
            "churn_probability",
            "churn_label",
            "model_version",
            "created_at",
        ),
        unique=(("prediction_id",),),
        max_length={"msno": 255, "model_version": 128, "request_source": 128},
    ),
    "label_feedback": TableConstraints(
        not_null=(
            "feedback_id",
            "msno",
            "snapshot_date",
            "actual_churn",
            "feedback_date",
            "created_at",
        ),
        unique=(("feedback_id",),),
        max_length={"msno": 255},
        foreign_keys={"prediction_id": "prediction_log"},
    ),
    "monitoring_log": TableConstraints(
        not_null=(
            "monitor_id",
            "monitor_date",
            "metric_name",
            "drift_detected",
            "created_at",
        ),
        unique=(("monitor_id",),),
        max_length={"metric_name": 128},
    ),
}


def _build_violation_struct(rule: str, column: str, count: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        count.alias("violations"),
    )


def _check_table_constraints(
    name: str, constraints: TableConstraints, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    df = tables[name]
    row_checks = [
        _build_violation_struct("not_null", c, F.count_if(F.isnull(c)))
        for c in constraints.not_null
    ]
    for column, limit in constraints.max_length.items():
        row_checks.append(
            _build_violation_struct(
                "max_length", column, F.count_if(F.length(column) > limit)
            )
        )
    if row_checks:
        yield aggregate_table_metrics(df, name, row_checks)

    def count_by_key(*key: str) -> DataFrame:
        return df.select(*key).dropna().groupBy(*key).agg(F.count("*").alias("copies"))

    for key in constraints.unique:
        duplicate_count = sum_or_zero(F.col("copies") - 1)
        yield aggregate_table_metrics(
            count_by_key(*key),
            name,
            [_build_violation_struct("unique", ",".join(key), duplicate_count)],
        )
    for column, parent in constraints.foreign_keys.items():
        parent_keys_df = tables[parent].select(column).distinct()
        orphans_df = count_by_key(column).join(parent_keys_df, column, "left_anti")
        yield aggregate_table_metrics(
            orphans_df,
            name,
            [_build_violation_struct("foreign_key", column, sum_or_zero("copies"))],
        )


def count_constraint_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints] = WAREHOUSE_CONSTRAINTS,
) -> DataFrame:
    """Return the violation count for every constraint, including zero counts."""
    return union_frames(
        check
        for name in constraints
        for check in _check_table_constraints(name, constraints[name], tables)
    )
