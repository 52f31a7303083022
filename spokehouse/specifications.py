"""Reference SQL that specifies the expected output of the jobs, written for DuckDB.

Each package stores its statements in its ``sql`` folder, one file per relation. They are
deliberately naive and share no code with the jobs, so tests can compare the two implementations.
A statement references the feeds as tables, and other statements by their file names.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_0-9]+)")


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_specification_names() -> list[str]:
    """List the jobs and upstream relations that have a SQL specification."""
    return list(_load_statements())


def build_specification_query(
    name: str, overrides: Mapping[str, str] | None = None
) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs.

    ``overrides`` replaces the SQL of selected relations, e.g. to build gold on other silver tables.
    """
    statements = _load_statements() | dict(overrides or {})
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in _RELATION_PATTERN.findall(statements[relation]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = statements[relation]

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
