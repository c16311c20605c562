"""Reference implementations of the jobs in DuckDB SQL over the input tables.

The statements use naive algorithms, such as all-pairs distances, and only suit small tables. They
document the method and let the tests check the Spark jobs against a second engine. Each file is
named after its job, and ``shared`` contains the subqueries used by several statements.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def has_sql_statement(name: str) -> bool:
    """Return whether a job has a SQL statement. Estimation, routing and model jobs have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``{{ other }}`` placeholder with that subquery."""
    folder = _SQL_DIR if has_sql_statement(name) else _SQL_DIR / "shared"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: f"(\n{load_sql_statement(match[1])})",
        template,
    )
