"""Independent SQL statements of what some queries return.

Each statement lives in ``sql/<query name>.sql`` beside the query code.  It is
plain SQL over the input tables registered as views under their names
(``page_dump``, ``revision_feed``), written for DuckDB, and derives its result
from the raw tables alone, so tests can check a query against it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def query_sql(name: str) -> str:
    """The SQL statement of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
