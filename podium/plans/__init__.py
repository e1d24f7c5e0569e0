"""Report plans and the reference SQL that states what some of them return.

A ``<name>.sql`` file beside the plans is a DuckDB statement over the same
tables (registered as views under their table names) that computes the
report ``<name>`` independently; the tests compare the Spark plan with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
