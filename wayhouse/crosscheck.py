"""Independent DuckDB reference queries that the tests compare job output against.

Each query is a file in the ``sql`` directory of the package that contains the job. Queries read
the source tables by name, and a ``${name}`` placeholder includes the query called ``name``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_includes(sql: str, sql_files: Mapping[str, Path] | None = None) -> str:
    """Recursively replace each ``${name}`` placeholder in ``sql`` with the named query."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{statement(match[1], sql_files)}\n", sql
    ).strip()


def statement(name: str, sql_files: Mapping[str, Path] | None = None) -> str:
    """Load the query ``name`` with its includes expanded. ``sql_files`` defaults to ``find_sql_files()``."""
    sql_files = sql_files or find_sql_files()
    return expand_includes(sql_files[name].read_text(encoding="utf-8"), sql_files)
