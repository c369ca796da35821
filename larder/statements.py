"""DuckDB SQL reference implementations of the queries, used as an independent check on the Spark jobs.

Each ``sql/<name>.sql`` file in this package is one SELECT over the raw tables and other statements.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_files())


def build_standalone_sql(name: str) -> str:
    """Build a self-contained version of the named statement that depends only on the raw tables."""
    return prepend_dependency_ctes(f"SELECT * FROM {_files()[name].stem}")


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _files() and name not in dependencies:
                body = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if dependencies else query


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
