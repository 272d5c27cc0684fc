"""Build and parse manifests, which define each raw table's file path, columns and null handling.

A manifest is a mapping, as read from JSON, whose ``table_specs`` each have ``table``, ``columns``
and optionally ``file``, ``force_null`` and ``null_words``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from churnlens.errors import InvalidInputError
from churnlens.functions.csv_text import NullRules
from churnlens.schemas import RAW_TABLES


@dataclass(frozen=True)
class TableSpec:
    """A validated manifest entry for one table."""

    table: str
    file: str | None
    columns: tuple[str, ...]
    rules: NullRules


def build_manifest(folder: str, file_names: Mapping[str, str] | None = None) -> dict:
    """Build a manifest with standard columns and null rules; files default to ``<table>.csv``."""
    file_by_table = {
        **{table: f"{table}.csv" for table in RAW_TABLES},
        **(file_names or {}),
    }
    specs = [
        {
            "table": table,
            "file": f"{str(folder).rstrip('/')}/{file_by_table[table]}",
            "columns": list(columns),
            "force_null": list(NullRules.for_all_but_the_id(columns).force_null),
        }
        for table, columns in RAW_TABLES.items()
    ]
    return {"table_specs": specs}


def _parse_table_spec(spec: Mapping) -> TableSpec:
    table = spec["table"]
    columns = tuple(spec.get("columns") or ())
    rules = NullRules(
        tuple(spec.get("force_null") or ()), tuple(spec.get("null_words") or ())
    )
    if not columns or len(set(columns) & set(RAW_TABLES[table])) != len(columns):
        raise InvalidInputError(
            f"The spec of {table} has no, unknown or repeated columns."
        )
    if not set(rules.force_null) <= set(columns):
        raise InvalidInputError(
            f"The spec of {table} forces a column that it does not list."
        )
    return TableSpec(table, spec.get("file"), columns, rules)


def table_specs(manifest: Mapping | None) -> list[TableSpec]:
    """Parse a manifest's table specs, requiring exactly one valid spec per raw table."""
    specs = (manifest or {}).get("table_specs")
    if not specs:
        raise InvalidInputError("The manifest has no table specs.")
    if sorted(str(spec.get("table")) for spec in specs) != sorted(RAW_TABLES):
        raise InvalidInputError(
            f"The manifest must list each of {', '.join(RAW_TABLES)} once."
        )
    return [_parse_table_spec(spec) for spec in specs]
