"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each ``sql/<name>.sql`` file next to the jobs defines one expected result, written for clarity
rather than scale, and the tests compare the job's output against it. A query may reference another
by name. Recursive filters cannot be expressed in plain SQL, so some queries require
``activity_magnitude`` as an additional input table.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("glycotrace.plans", "glycotrace.streaming")


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statement_bodies()[cte_name]})"
        for cte_name in _steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    return sorted(_load_statement_bodies())


@cache
def _load_statement_bodies() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def _steps(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statement_bodies()[name])
    dependencies = [
        step
        for source in sources
        if source in _load_statement_bodies()
        for step in _steps(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
