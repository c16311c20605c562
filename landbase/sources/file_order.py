"""Track row order in source files, used as the tiebreaker for duplicate keys when a layer has no row ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from landbase.functions.columns import make_struct
from landbase.operators.ordering import OrderedGroups

FILE_POSITION_COL = "_place"


def build_file_position(file: str, block: str, row: str = "0L") -> Column:
    """Build a sort key that orders rows by file path, then by position within the file."""
    return make_struct(file=file, block=block, row=row).alias(FILE_POSITION_COL)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the file position column to a DataFrame read from a file source."""
    position = build_file_position(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    return df.select("*", position).drop("_metadata")


def add_file_order_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the file position column with a 1-based row number. Requires one sort."""
    return (
        OrderedGroups.of(df, keys=[], order=[FILE_POSITION_COL])
        .numbered(output_col)
        .rows()
        .drop(FILE_POSITION_COL)
    )
