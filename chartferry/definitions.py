"""Reference DuckDB SQL defining each job's output under its default options.

Each query is stored as ``<job>.sql`` in the ``sql`` directory next to the job's module. The queries
favour clarity over speed, and the tests compare job output against them. A ``${name}`` placeholder
expands to the contents of ``name.sql`` in parentheses.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_sql_names() -> set[str]:
    """Return the names of all SQL definitions, including subqueries shared between jobs."""
    return set(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load a query over the warehouse tables, recursively expanding its placeholders."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
