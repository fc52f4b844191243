"""Plain-SQL statements of what some jobs return, for DuckDB.

Each ``sql/<job>.sql`` file holds the final SELECT of one job (optionally
preceded by extra common table expressions, starting with a comma). It is
appended to ``sql/catalog_views.sql``, which defines the catalogue over
views named after the input tables. Tests run both sides and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "catalog_views"


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if not body.startswith(","):
        body = "\n" + body
    return prelude.rstrip() + body + "\n"
