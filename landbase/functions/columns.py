"""Small helpers for building and naming columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct

# A Column or a Spark SQL string, such as a column name. A string takes one JVM call, whereas each
# Column method takes about twenty, so calculations and conditions are mostly written as SQL strings.
Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert an expression to a Column."""
    return expr(value) if isinstance(value, str) else value


def named(**columns: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` or ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def to_column_map(**columns: Expression) -> dict[str, Column]:
    """Map each keyword name to its Column, for use in ``withColumns``."""
    return {name: as_column(value) for name, value in columns.items()}


def make_struct(**fields: Expression) -> Column:
    """Build a struct column with the given field names."""
    return struct(*named(**fields))


def inline_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with one column per field."""
    return inline(array(*structs))


def quoted(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
