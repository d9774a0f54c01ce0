"""Reference implementations of the named queries, in plain DuckDB SQL over the input tables.

The statements favor clarity over scalability, and the tests validate the Spark jobs against them.
Each may reference the shared views in sources/sql.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).parent
VIEWS = {
    path.stem: path for path in sorted((PACKAGE / "sources" / "sql").glob("*.sql"))
}


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views a statement transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for name, path in VIEWS.items():
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", sql):
            dependencies |= _resolve_view_dependencies(path.read_text()) | {
                name: path.read_text()
            }
    return dependencies


def _inline_views(sql: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def read_definitions(sql_dir: Path) -> dict[str, str]:
    """Read the SQL statements in a directory, keyed by file stem, with shared views inlined as CTEs."""
    return {
        path.stem: _inline_views(path.read_text())
        for path in sorted(sql_dir.glob("*.sql"))
    }


def library_definitions() -> dict[str, str]:
    """Return the reference SQL for all batch and streaming queries."""
    return read_definitions(PACKAGE / "plans" / "sql") | read_definitions(
        PACKAGE / "streaming" / "sql"
    )
