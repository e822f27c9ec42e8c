"""Reference SQL of the queries whose result plain SQL can state.

Each `<query>.sql` file lies beside the operator module that implements the
query and runs on DuckDB or any SQL engine with the tables registered as
views under their names; the tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources

# Packages whose folders hold reference SQL files.
_SQL_PACKAGES = ("typewise.operators",)


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    found: dict[str, str] = {}
    for package in _SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
