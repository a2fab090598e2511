"""Equivalent SQL queries for validating job results on another engine.

Each query is stored in its job's package as ``sql/<job>.sql``, uses the DuckDB dialect and
references the source tables by name. ``${name}`` includes a shared fragment from ``sources/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the job's equivalent query, or None if its result cannot be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_sql_includes(SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )
