"""Load the reference DuckDB SQL stored alongside each query and used to test its results.

A statement can include another as a subquery with a ``{{name}}`` placeholder.
"""

import re
from pathlib import Path


def expand_statement_refs(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with all placeholders expanded."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand_statement_refs(path.read_text(encoding="utf-8"))


def list_statement_names() -> set[str]:
    """Return the names of all statements."""
    return {path.stem for path in Path(__file__).parent.glob("*/*.sql")}
