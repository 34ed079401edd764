"""Reference SQL for the batch jobs, run by DuckDB over the same tables.

Each ``sql/<name>.sql`` file states, in plain SQL over views named after the
tables (``order_log``, ``payment_log``, ...), what one job returns. The tests
compare the Spark jobs with them; they are a second, independent statement of
the semantics, not part of the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql(name: str) -> str:
    """The reference SQL named ``name`` (a file stem in ``sql/``)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
