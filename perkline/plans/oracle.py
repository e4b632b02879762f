"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file reads the input tables as views named after
them and computes the query's exact result independently of Spark; the
tests compare the two.  Queries whose result is approximate, free-form or
needs Unicode normalisation have no file here.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
