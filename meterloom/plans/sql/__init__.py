"""Reference implementations of the named queries in plain DuckDB SQL, used by the tests to verify results.

``<query>.sql`` reads views named after the input tables and the CTEs in ``shared/``. The statements
favour readability over performance. Those with a linear fit assume that the solution is unique.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _read_sql_scripts(directory: Traversable) -> dict[str, str]:
    scripts = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
        key=lambda e: e.name,
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> dict[str, str]:
    """Return the shared CTEs that ``sql`` depends on, directly or transitively, in dependency order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            dependencies |= _resolve_dependencies(shared_ctes[name], shared_ctes) | {
                name: shared_ctes[name]
            }
    return dependencies


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has one, keyed by query name."""
    shared_ctes = _read_sql_scripts(files(__name__) / "shared")
    statements = {}
    for query_name, sql in _read_sql_scripts(files(__name__)).items():
        ctes = ",\n".join(
            f"{name} AS (\n{body})"
            for name, body in _resolve_dependencies(sql, shared_ctes).items()
        )
        statements[query_name] = (
            f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
        )
    return statements
