"""Unoptimised DuckDB SQL reference definitions of the datasets, used to verify Spark's results in tests.

Each definition is a file in the ``sql`` directory of the package that computes the dataset. It
references input tables and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def build_standalone_sql(name: str) -> str:
    """Build a definition as a single query over the input tables, with its dependencies as CTEs."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the definitions that a query depends on as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in _resolve_dependencies(query)
    ]
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _resolve_dependencies(query: str) -> dict[str, None]:
    """Return a query's transitive dependencies in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if name in _load_definitions():
            dependencies |= _resolve_dependencies(_load_definitions()[name]) | {
                name: None
            }
    return dependencies


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
