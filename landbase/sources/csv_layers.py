"""Read CSV layers with multiple tasks per file, even when values contain line breaks."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, from_csv

from landbase.functions.columns import to_column_map, quoted
from landbase.sources.code_pages import RAW_READ_ENCODING, CodePage, TextEncodingError
from landbase.sources.csv_files import CSV_READ_OPTIONS
from landbase.sources.file_order import (
    FILE_POSITION_COL,
    build_file_position,
    with_file_position,
)
from landbase.sources.split_text import (
    QUOTE,
    compute_block_states,
    assemble_records,
    scan_fragments,
)

log = logging.getLogger(__name__)

_SEPARATORS = ",;\t|"


def scan_csv(
    spark: SparkSession,
    path: str,
    may_span_lines: bool = True,
    code_page: CodePage | None = None,
) -> DataFrame:
    """Read a CSV file or folder into string columns named by its header, plus a file position column.

    The separator is whichever of comma, semicolon, tab or pipe occurs most often outside quotes in the header, with
    ties broken in that order. Without a ``code_page``, invalid UTF-8 raises ``TextEncodingError``, because a
    land-cover label with corrupted accents would no longer be classified as farmed.

    An initial scan validates the encoding and checks whether every line is a complete record, in which case Spark's
    built-in reader can split the files. Both checks are skipped if ``may_span_lines`` is false. Multiline records end
    at unquoted line breaks. Only a leading quote opens a quoted value; one inside an unquoted value, as in
    ``5" pipe``, is literal. If a value continues after its closing quote, the reader logs a warning and falls back to
    one task per file. All three read paths return the same rows.
    """
    lines = scan_fragments(spark, path, "\n")
    if code_page:
        lines = lines.withColumns(
            to_column_map(text=f"decode(binary(text), '{RAW_READ_ENCODING}')")
        )
    separator = _detect_separator(lines)
    reader = spark.read.options(
        **CSV_READ_OPTIONS,
        sep=separator,
        encoding=RAW_READ_ENCODING if code_page else "UTF-8",
    )
    is_record = _is_record_expr("text", separator, never_quoted=r"\r")
    if (
        not may_span_lines
        or lines.where(f"NOT (is_valid_utf8(text) AND {is_record})").isEmpty()
    ):
        df = with_file_position(reader.csv(path, multiLine=False))
    else:
        _require_utf8(lines)
        df = _read_multiline_csv(reader, path, lines, separator)
    return _decode_code_page(df, code_page) if code_page else df


def _detect_separator(lines: DataFrame) -> str:
    header = (
        lines.where(r"block = 0 AND text RLIKE r'\S'")
        .selectExpr("make_valid_utf8(text)")
        .first()
    )
    unquoted = re.sub(r'"[^"]*"?', "", header[0] if header else "")
    return max(_SEPARATORS, key=unquoted.count)


def _require_utf8(lines: DataFrame) -> None:
    if invalid_row := lines.where("NOT is_valid_utf8(text)").select("file").first():
        raise TextEncodingError(
            f"{invalid_row.file} is not UTF-8; name its code page, such as 1252, in a .cpg file"
        )


def _read_multiline_csv(
    reader: DataFrameReader, path: str, lines: DataFrame, separator: str
) -> DataFrame:
    whole_file_df = reader.csv(path, multiLine=True)
    if (records := _assemble_records(lines, separator)) is None:
        log.warning(
            "%s has broken quoting, bare carriage returns or odd headers; one task reads each file",
            path,
        )
        return with_file_position(whole_file_df)
    names = whole_file_df.columns
    schema = ", ".join(f"_{index} string" for index in range(len(names)))
    options = {name: str(value) for name, value in CSV_READ_OPTIONS.items()} | {
        "sep": separator
    }
    parsed_df = records.withColumn("values", from_csv("text", schema, options))
    value_cols = (
        col(f"values._{index}").alias(name) for index, name in enumerate(names)
    )
    return parsed_df.select(*value_cols, build_file_position("file", "place"))


def _decode_code_page(df: DataFrame, code_page: CodePage) -> DataFrame:
    # Reference columns by position, since source names may contain dots or differ only in case.
    names = {
        f"_{index}": code_page.text(name) for index, name in enumerate(df.columns[:-1])
    }
    decoded_cols = (
        code_page.column(col(position)).alias(name) for position, name in names.items()
    )
    return df.toDF(*names, FILE_POSITION_COL).select(*decoded_cols, FILE_POSITION_COL)


def _assemble_records(lines: DataFrame, separator: str) -> DataFrame | None:
    """Assemble lines into data records. Return None unless all files have valid quoting and the same header."""
    from_outside, from_inside = (
        _quote_state_expr(text, separator) for text in ("text", f"{QUOTE} || text")
    )
    fragments = lines.withColumns(
        to_column_map(from_outside=from_outside, from_inside=from_inside)
    ).withColumns(
        to_column_map(
            n_quotes="coalesce(from_outside, 0)",
            ends_as="if(from_outside != from_inside, NULL, coalesce(from_outside, from_inside))",
            if_unquoted="int(from_outside IS NULL)",
            if_quoted="int(from_inside IS NULL)",
            text=r"text || '\n'",
        )
    )
    states = compute_block_states(fragments)
    if not states.where("ends_quoted OR file_total > 0").isEmpty():
        return None
    assembled = assemble_records(fragments, states)
    records = assembled.withColumns(
        to_column_map(
            text=r"left(text, length(text) - if(endswith(text, '\r\n'), 2, 1))"
        )
    )
    headers = records.where("place = 1").select("text").distinct().take(2)
    return (
        records.where("place > 1 AND trim(text) != ''")
        if len(headers) == 1 and headers[0].text.strip()
        else None
    )


def _quote_state_expr(text: str, separator: str) -> str:
    """Build a SQL expression that is 0 for a complete record, 1 for one ending inside quotes, and null otherwise."""
    is_complete, ends_in_quotes = (
        _is_record_expr(candidate, separator)
        for candidate in (text, f"{text} || {QUOTE}")
    )
    return f"CASE WHEN {is_complete} THEN 0 WHEN {ends_in_quotes} THEN 1 END"


def _is_record_expr(text: str, separator: str, never_quoted: str = "") -> str:
    field_pattern = rf'(?:"(?:[^"{never_quoted}]++|"")*+"|(?!")[^{separator}\r]*+)'
    record_pattern = quoted(rf"^{field_pattern}(?:[{separator}]{field_pattern})*+\r?\z")
    return f"(({text}) RLIKE {record_pattern})"
