"""Batch jobs, one function per query.

Each job takes a SparkSession and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that maintain tables also
write them.  Jobs whose result can be stated in SQL keep that SQL in a ``.sql`` file
beside their module, named for what it computes; ``reference_sql`` loads it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement (DuckDB dialect, tables as views by name) for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
