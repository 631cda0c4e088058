"""Reference SQL for the reports, written for DuckDB over the landed tables.

Each ``sql/<name>.sql`` file states in plain SQL what the report of the same
name returns; the test suite runs it over the same Parquet tables (as views
named after the tables) and compares it with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("orderlake.plans") / "sql"
    return {entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name)
            if entry.name.endswith(".sql")}


def oracle_query(name: str) -> str:
    return oracle_queries()[name]
