"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, spark_partition_id, struct, xxhash64

from landbase.functions.columns import Expression, named
from landbase.operators.skew import broadcast_if_small
from landbase.workspace import materialize_as_table

# Treat null text as empty, and replace invalid UTF-8 bytes with the Unicode replacement character.
SANITIZED_TEXT = "coalesce(make_valid_utf8(text), '')"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` column."""
    return docs.select(*named(doc_id="bigint(doc_id)", text=SANITIZED_TEXT))


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Expression) -> DataFrame:
    """Expand the ``row`` struct and append the result columns, replacing any field with the same name."""
    result_cols = dict(zip(results, named(**results), strict=True))
    row_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *result_cols.values())


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index in write order, or in partition order if the DataFrame is not file-backed.

    Spark reads files in order of size rather than name. Per-split row counts restore the order without sorting the rows.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        split_cols = [
            length(file_metadata.file_path),
            file_metadata.file_path,
            file_metadata.file_block_start,
        ]
    except AnalysisException:
        split_cols = []
    position_cols = named(
        split=struct(*split_cols, spark_partition_id()),
        row_no="monotonically_increasing_id()",
    )
    rows_df = df.select(pack_row(), *position_cols).withColumn(
        "split_id", xxhash64("split")
    )
    splits_df = rows_df.groupBy("split", "split_id").agg(
        *named(n_rows="count(*)", first_row_no="min(row_no)")
    )
    offsets_df = splits_df.select(
        "split_id",
        *named(shift="sum(n_rows) OVER (ORDER BY split) - n_rows - first_row_no"),
    )
    joined_df = rows_df.join(
        broadcast_if_small(materialize_as_table(offsets_df), 32), "split_id", "left"
    )
    return unpack_row(joined_df, **{name: "row_no + shift"})


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in the SQL ``body``. Spark would otherwise re-evaluate it at each use inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"
