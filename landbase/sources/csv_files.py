"""Read and write holdings as CSV, with a UTF-8 byte-order mark so that spreadsheets preserve accents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from landbase.config import PUBLISHED_COLUMN_NAMES
from landbase.operators.export import BASELINE_TYPES, select_export_columns
from landbase.sources.folders import join_path

CSV_FOLDER = "holdings_csv"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark's defaults would trim values and escape quotes with a backslash.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}


def write_csv(baseline: DataFrame, output_dir: str) -> DataFrame:
    """Write or overwrite ``holdings_csv`` in ``output_dir`` and read the records back.

    Each file starts with a byte-order mark and the header, and is sorted by holding ID.
    """
    export_df = select_export_columns(baseline.sortWithinPartitions("holding_id"))
    first_col, *other_cols = export_df.columns
    formatted_df = export_df.withColumns(
        {
            name: _format_without_exponent(name)
            for name, dtype in export_df.dtypes
            if dtype == "double"
        }
    )
    writer = formatted_df.toDF(_BYTE_ORDER_MARK + first_col, *other_cols).write.options(
        **CSV_DIALECT
    )
    writer.csv(
        join_path(output_dir, CSV_FOLDER), mode="overwrite", emptyValue="", lineSep="\n"
    )
    return read_csv(
        baseline.sparkSession, output_dir, dict(baseline.dtypes)["holding_id"]
    )


def read_csv(
    spark: SparkSession, output_dir: str, key_type: str = "bigint"
) -> DataFrame:
    """Read the published CSV using the baseline's column names and types. Empty strings are read as null."""
    types = BASELINE_TYPES | {"holding_id": key_type}
    schema = ", ".join(
        f"{PUBLISHED_COLUMN_NAMES[name]} {dtype}" for name, dtype in types.items()
    )
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    return reader.csv(join_path(output_dir, CSV_FOLDER), lineSep="\n").toDF(
        *BASELINE_TYPES
    )


def _format_without_exponent(column: str) -> Column:
    """Format a double without scientific notation. Spark would otherwise write one square metre as 1.0E-4."""
    in_plain_range = f"{column} = 0 OR abs({column}) BETWEEN 0.001 AND 9999999"
    return expr(
        f"if({in_plain_range}, string({column}), format_number({column}, '0.0{'#' * 20}'))"
    )
