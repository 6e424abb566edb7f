"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` reads the raw tables as views named after them and
returns the query's columns.  The tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
