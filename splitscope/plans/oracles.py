"""DuckDB SQL that states what a query returns, kept as .sql files beside the query code.

Each file under ``splitscope/plans/sql`` is named for the query it checks and reads
the stored tables as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
