"""End-to-end queries, each a function of ``(spark, tables_dir)`` returning a DataFrame.

Some queries have reference SQL beside their code (``<query>.sql`` in this
folder), written for DuckDB over the same tables registered as views under
their names. The tests compare each such query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, keyed by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
