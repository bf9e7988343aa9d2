"""Reference implementations of the queries, in plain DuckDB SQL over the source tables.

The statements favour readability over speed; the tests compare the Spark queries with them.
A file may declare dependencies on other files in a `-- uses:` line, and then reads them as
tables. `a as b` substitutes file a for file b.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _collect_sql_dependencies(
    name: str, cte_name: str, ctes: dict[str, str]
) -> dict[str, str]:
    if cte_name not in ctes:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                dependency_name, _, alias = dependency.partition(" as ")
                _collect_sql_dependencies(
                    dependency_name, alias or dependency_name, ctes
                )
        ctes[cte_name] = sql
    return ctes


def statement(name: str) -> str:
    """Return the named query as one self-contained statement, with its dependencies inlined as CTEs."""
    ctes_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_sql_dependencies(name, name, {}).items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
