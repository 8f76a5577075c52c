"""Reference SQL of the jobs whose result SQL can state, for DuckDB.

The SQL reads the raw tables registered as views under their own names.
Each statement is kept beside the job it checks, in ``swellgrid/plans/sql``,
named for the job; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
