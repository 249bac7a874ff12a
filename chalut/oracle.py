"""Reference SQL for DuckDB that states what some jobs return, used to test them.

Each ``chalut/plans/sql/<job>.sql`` file reads the source tables registered as
views under their dataset names and returns the job's rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def oracle_queries() -> dict[str, str]:
    """Job name → SQL text, for every SQL file present."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
