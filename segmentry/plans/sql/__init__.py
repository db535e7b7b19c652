"""DuckDB reference queries for the plans, written against views named after the export's tables.

Tests compare plan output with these queries, which favour clarity over speed and share no logic with the plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
SHARED_CTES_PATH = SQL_DIR / "_shared_terms.sql"


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load the query in ``<name>.sql`` and prepend the shared CTEs."""
    query = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return f"{SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def names(sql_dir: Path = SQL_DIR) -> list[str]:
    """Return the sorted names of the available reference queries."""
    return sorted(
        file.stem for file in sql_dir.glob("*.sql") if file != SHARED_CTES_PATH
    )
