"""DuckDB SQL stating what each query returns, used to check the Spark jobs.

One file per query, named after it. The SQL runs over the raw tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
