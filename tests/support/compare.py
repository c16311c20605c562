"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from landbase.plans.sql import load_sql_statement
from tests.support.tables import TABLE_SCHEMAS


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the table's rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_records(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect the DataFrame's rows as dictionaries, keyed by a unique column."""
    records = df.toArrow().to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records), f"{key} is not unique"
    return records_by_key


def query(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result."""
    return query(data_dir, load_sql_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, within a floating-point tolerance."""
    actual_rows = rows(actual)
    expected_rows = (
        rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_records(expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not _values_match(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        exact_values = [
            None if isinstance(value, float) else str(value) for value in record
        ]
        return str(exact_values), [
            round(value, 6) for value in record if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
