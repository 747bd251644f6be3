"""DuckDB SQL that states the expected result of queries plain SQL can express.

Each ``sql/<query>.sql`` file reads the monitoring tables as views named after them. Tests run
the SQL and the Spark query over the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
