"""Reference implementations of the queries in DuckDB SQL.

They favor clarity over scalability, and the tests compare the Spark queries against them.
Each ``<name>.sql`` file references the input tables, and other files in this package, by name.
"""

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_paths = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_paths
    }


def names() -> list[str]:
    """Return the names of all statements, including helpers that are not standalone queries."""
    return sorted(_load_sql_files())


def build_statement(name: str, given: Collection[str] = ()) -> str:
    """Build the statement ``name`` with its dependencies as CTEs, ready to run against the input tables.

    Dependencies listed in ``given`` are omitted and read as existing tables instead.
    """
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[current])
        dependencies[current] = [
            source
            for source in sources
            if source in _load_sql_files() and source not in given
        ]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
