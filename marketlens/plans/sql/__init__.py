"""DuckDB statements of what the queries return, used to test the Spark plans.

Each ``<query>.sql`` is appended to ``star_schema.sql``, which types and
key-checks the staging tables (registered as DuckDB views under their own
names) in plain SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "star_schema")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    prefix = (_HERE / "star_schema.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return prefix + "\n" + body
