"""Plain-SQL statements of what the queries return, one ``<query>.sql`` file
each, written for DuckDB over views named after the source tables."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
