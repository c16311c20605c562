"""Brute-force DuckDB SQL reference implementations of some corpus jobs, for tests on small tables."""

from __future__ import annotations

from importlib import resources


def load_statement(job: str) -> str:
    """Read the SQL statement from ``<job>.sql``."""
    return (resources.files(__name__) / f"{job}.sql").read_text(encoding="utf-8")
