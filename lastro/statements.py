"""Reference implementations of the jobs in plain DuckDB SQL.

The statements use windows over entire keys and range joins that would not scale. They are meant to be easy to verify:
the tests compare each job's output with that of its statement. Each `.sql` file in the package is named after its
result and may select from the raw tables or reference other `.sql` files by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from lastro.jobs import JOBS


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return {name: deps} | {
        key: value for dep in deps for key, value in _resolve_dependencies(dep).items()
    }


def build_statement(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )


def build_all_statements() -> dict[str, str]:
    """Build the reference statement for every job that has one."""
    return {name: build_statement(name) for name in JOBS if name in _load_sql_files()}
