"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each ``sql/<query>.sql`` file, beside the module of its query (batch
queries in ``plans/sql``, streaming and incremental ones in
``streaming/sql``), computes one query's rows from the line tables,
registered as views under their own names.  The test-suite compares every
query with its SQL; queries whose result is an estimate or a stored state
have none.
"""

from __future__ import annotations

from importlib import resources


# Packages whose ``sql`` folder holds the SQL of their queries.
PACKAGES = ("linetally.plans", "linetally.streaming")


def oracle_queries() -> dict[str, str]:
    queries = {}
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                queries[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return queries
