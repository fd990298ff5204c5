"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named after the tables.

The files in ``sql/`` are written independently of the Spark jobs and are used to check
them; each is named after the job whose result it states.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()
