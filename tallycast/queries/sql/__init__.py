"""DuckDB SQL reference implementations of the queries, written independently of the Spark plans.

The tests compare each query with the SQL file of the same name. Each file reads the input tables as
views and declares its dependencies on other SQL files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ] + [name]
