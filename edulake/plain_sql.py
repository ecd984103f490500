"""Reference DuckDB queries that the jobs are tested against.

Each is a ``.sql`` file next to the job's code and reads the input tables by name. A first line
such as ``-- builds on: attendance_fact`` declares dependencies, which become available as CTEs.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- builds on:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    resolved = [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency.strip())
    ]
    return list(dict.fromkeys([*resolved, name]))


def has_statement(name: str) -> bool:
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Build a self-contained query from the named statement and all its dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
