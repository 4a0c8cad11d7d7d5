"""Reference SQL for the queries, in the DuckDB dialect.

Each statement concisely specifies a Spark job's expected output without regard to scale, and the
tests compare the job against it. Statements live in the ``sql`` directory of the job's package and
reference tables by name. Files prefixed with an underscore are shared CTEs, declared as
dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return [name for name in _texts() if not name.startswith("_")]


def load_query_sql(query_name: str) -> str:
    """Return a query's reference SQL, including the CTEs it depends on."""
    return with_ctes(_texts()[query_name])


def with_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on."""
    ctes = [
        f"{name} AS (\n{_texts()['_' + name]})"
        for name in dict.fromkeys(_resolve_cte_dependencies(sql))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_cte_dependencies(sql: str) -> list[str]:
    """Return the transitive CTE dependencies of ``sql`` in topological order."""
    direct_deps = [
        name
        for line in re.findall(r"(?m)^-- uses: (.*)$", sql)
        for name in line.split(", ")
    ]
    return [
        cte
        for name in direct_deps
        for cte in [*_resolve_cte_dependencies(_texts()[f"_{name}"]), name]
    ]
