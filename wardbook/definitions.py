"""Reference SQL definitions (DuckDB dialect) of what each job computes from the raw tables.

The statements are in the ``sql`` folder of each job's package. They favor readability over
performance, and the tests compare every job's output against its definition. A ``-- uses: a, b``
line declares a statement's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the statement in ``NAME.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name.strip()
            for line in _DEPENDENCY_PATTERN.findall(sql)
            for name in line.split(",")
        ):
            if name not in dependencies:
                collect_dependencies(_read_sql(name))
                dependencies[name] = _read_sql(name)

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _read_sql(name: str) -> str:
    if not has_definition(name):
        raise LookupError(f"no SQL statement named {name!r}")
    return _SQL_FILES[name].read_text(encoding="utf-8")
