"""Reference SQL definitions of the jobs, stored next to them in the ``sql`` directories.

A definition is a DuckDB query that specifies a job's output for the raw feeds and is not optimised for scale.
It serves as documentation and as the expected result in tests. A definition may reference other
definitions by name. Surrogate keys are arbitrary, so definitions omit them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _find_dependencies(sql: str) -> list[str]:
    return sorted(set(_RELATION.findall(sql)) & _load_sql_sources().keys())


def has_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates and trained models cannot have one."""
    return name in _load_sql_sources()


def build_definition_sql(name: str) -> str:
    """Build a single query over the feeds for the named definition, with its dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _find_dependencies(_load_sql_sources()[current])
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_sources()[cte]})"
        for cte in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
