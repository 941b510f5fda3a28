"""Reference implementations of the queries, written in plain DuckDB SQL over the input tables.

The statements live in each package's `sql` directory, and the tests compare query results against them.
A statement declares its dependencies with a `-- uses: a, b` line. DuckDB has no XML or HTML parser,
so those formats are read with regular expressions that assume the typical document structure.
"""

from __future__ import annotations

import re
from pathlib import Path

from tallyhouse.sources.schemas import SOURCE_SCHEMAS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _build_declared_fields_sql() -> str:
    rows = (
        f"('{table}', {position}, '{field.name}', '{field.dataType.simpleString()}', {not field.nullable})"
        for table, schema in SOURCE_SCHEMAS.items()
        for position, field in enumerate(schema, start=1)
    )
    return f"SELECT * FROM (VALUES {', '.join(rows)}) AS fields(source_table, place, name, type, required)"


def _text(name: str) -> str:
    return (
        _build_declared_fields_sql()
        if name == "declared_fields"
        else _SQL_FILES[name].read_text(encoding="utf-8")
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", _text(name), re.M)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
