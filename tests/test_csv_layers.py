"""Tests that CSV parsing matches Python's csv module across block boundaries. The edge-case values are synthetic."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest

from landbase.sources.csv_layers import scan_csv
from landbase.sources.file_order import FILE_POSITION_COL
from tests.support.settings import spark_settings

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": "0",
}
COLUMN_NAMES = ["id", "name, in full", "a.b"]


def write_csv_fixture(
    path: Path, tokens: list[str], line_end: str = "\r\n"
) -> list[list[str]]:
    rng = random.Random(1)
    records = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(9))) for _ in "ab")]
        for n in range(900)
    ]
    records[300][1] = "".join(rng.choices(tokens, k=9_000))
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [COLUMN_NAMES, *records[:500], [], *records[500:]]
        )
    return records


def read(spark, path: Path, **options) -> tuple[list[list[str]], int]:
    """Return the CSV records in file order and the number of blocks they were read from."""
    with spark_settings(spark, SMALL_PARTITION_CONF):
        df = scan_csv(spark, str(path), **options)
        rows = df.orderBy(FILE_POSITION_COL).collect()
    assert df.columns == [*COLUMN_NAMES, FILE_POSITION_COL]
    return [[value or "" for value in row[:-1]] for row in rows], len(
        {row[FILE_POSITION_COL].block // 4096 for row in rows}
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_preserves_multiline_values(spark, tmp_path, caplog, line_end):
    tokens = ['"', ",", "\n", "\r\n", "\n\n", "\n\r", '7,"x"\n', "\\", " ", "é", "#"]
    records = write_csv_fixture(tmp_path / "a.csv", tokens, line_end)
    actual, n_blocks = read(spark, tmp_path / "a.csv")
    assert actual == records and n_blocks > 3 and not caplog.text


@pytest.mark.parametrize("may_span_lines", [True, False])
def test_single_line_records_are_read_in_parallel_regardless_of_multiline_option(
    spark, tmp_path, may_span_lines
):
    records = write_csv_fixture(tmp_path / "a.csv", ['"', ",", "\\", " ", "word"])
    actual, n_blocks = read(spark, tmp_path / "a.csv", may_span_lines=may_span_lines)
    assert actual == records and n_blocks > 3


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(
        'id,"name, in full",a.b\n1,a 5" pipe,x\n2,"two\nlines",y\n3,a 6" pipe,z\n'
    )
    records, _ = read(spark, tmp_path / "a.csv")
    assert records == [
        ["1", 'a 5" pipe', "x"],
        ["2", "two\nlines", "y"],
        ["3", 'a 6" pipe', "z"],
    ]
    assert not caplog.text


@pytest.mark.parametrize("line_break", ["", "\n"])
def test_files_with_quotes_in_unquoted_fields_are_read_in_parallel(
    spark, tmp_path, caplog, line_break
):
    rng = random.Random(2)

    def generate_field() -> str:
        if rng.random() < 0.6:
            return rng.choice(['5"', 'a 5" pipe', 'a""b', ' "c"', ' "d', "plain", ""])
        return (
            '"'
            + "".join(rng.choices(['""', ",", "x", line_break], k=rng.randrange(6)))
            + '"'
        )

    lines = [f"{n},{generate_field()},{generate_field()}" for n in range(1_500)]
    # Blocks with no quote characters must propagate the parser state, both inside and outside a quoted field.
    lines[500], lines[1_000] = f'500,"{f"a,b,c{line_break}" * 2_000}",5"', "\n".join(
        ["a,b,c"] * 2_000
    )
    (tmp_path / "a.csv").write_text('id,"name, in full",a.b\n' + "\n".join(lines))
    with (tmp_path / "a.csv").open(newline="") as file:
        _, *records = csv.reader(file)
    actual, n_blocks = read(spark, tmp_path / "a.csv")
    assert actual == records and n_blocks > 3 and not caplog.text


def test_text_after_closing_quote_falls_back_to_single_task_read(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text(
        'id,"name, in full",a.b\n1,"big" pipe,x\n2,"two\nlines",y\n'
    )
    records, _ = read(spark, tmp_path / "a.csv")
    assert records == [["1", '"big" pipe', "x"], ["2", "two\nlines", "y"]]
    assert "one task reads each file" in caplog.text
