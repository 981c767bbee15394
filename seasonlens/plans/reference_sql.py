"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name, written independently in standard SQL (DuckDB dialect) over the tables
registered as views under their names.  The test suite compares both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("seasonlens.plans") / "sql"
    return {p.name[: -len(".sql")]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
