"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<query>.sql`` file reads the raw tables as views named after them and
computes the same rows as the Spark job of that name, in plain SQL.  Tests
run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
