"""Expected-result SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each file in ``sql/`` is named after the job it checks and reads the landed
tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """{job name: SQL text} for every expected-result query shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
