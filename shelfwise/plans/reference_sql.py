"""Reference SQL: DuckDB statements that state what a query returns.

Each ``sql/<query>.sql`` file is an independent formulation of one query
over views named after the tables (``products``, ``reviews``, ...). The
tests run it in DuckDB and compare the result with the Spark job's.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The DuckDB statement stating what the named job returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
