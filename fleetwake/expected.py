"""Reference SQL queries for validating job results with DuckDB on small datasets.

Each package stores its queries in its ``sql`` folder. They are written for clarity rather than scalability.
A ``-- uses: a, b as c`` directive includes ``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``c``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def _resolve_sql_dependencies(query_ref: str) -> dict[str, str]:
    name, _, alias = query_ref.partition(" as ")
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    return ctes | {alias or name: sql}


def expected_sql(name: str) -> str:
    """Build the self-contained reference query for ``name`` over the seven input tables."""
    ctes_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
