"""Reference SQL definitions of the queries, written for DuckDB.

Each `NAME.sql` sits next to the query's implementation. The SQL favors readability over scalability,
and tests compare the Spark output against it. A `-- Builds on: a, b` line declares dependencies on
other definitions and makes them available as tables.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- Builds on: (.+)$", re.MULTILINE)


def list_definition_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by definition name."""
    return {file.stem: file for file in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Load the named definition as a single SQL statement over the input tables."""
    return with_dependencies(list_definition_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the declared dependencies to `sql` as common table expressions."""
    match = _DEPENDENCY_PATTERN.search(sql)
    if not match:
        return sql
    ctes = (
        f"{name} AS (\n{load_sql_definition(name)})" for name in match[1].split(", ")
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n"
