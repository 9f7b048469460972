"""Reference SQL for the jobs: plain SQL (DuckDB dialect) over the raw extracts as views.

Each ``<job>.sql`` file beside the plan modules states what its job returns,
as a brute-force query; the tests compare every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
