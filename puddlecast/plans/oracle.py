"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes one query's result from the tables
registered as views under their own names; tests compare the Spark query
with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every SQL file shipped."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
