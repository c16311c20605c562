"""Tests for CSV dialects and encodings from spreadsheets and desktop GIS tools. The edge-case values are synthetic."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from pathlib import Path

import pytest

from landbase.plans import baseline
from landbase.plans.inputs import Registry
from landbase.sources.code_pages import CodePage, TextEncodingError
from landbase.sources.csv_layers import scan_csv
from landbase.sources.file_order import FILE_POSITION_COL
from tests.support.compare import rows
from tests.support.settings import spark_settings
from tests.support.worked_example import EXPECTED_BASELINE, PARCELS, SUBPARCELS
from tests.test_csv_layers import SMALL_PARTITION_CONF
from tests.test_gis_exports import EXPORTED_SOURCE, as_wkt


def write(path: Path, records: list, separator: str, encoding: str) -> str:
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=separator).writerows(records)
    return str(path)


@pytest.mark.parametrize(
    ("separator", "encoding", "line_break"),
    [
        (";", "cp1252", "\n"),
        (";", "cp1252", ""),
        ("\t", "iso8859-15", ""),
        ("|", "utf-8", "\r\n"),
    ],
)
def test_csv_is_read_in_parallel_for_any_separator_and_encoding(
    spark, tmp_path, caplog, separator, encoding, line_break
):
    rng = random.Random(1)
    column_names = ["id", 'Área, "a, b, c"', "€.ha"]
    tokens = [*',;\t|"ãç€œ ', line_break]
    records = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(9))) for _ in "ab")]
        for n in range(1_200)
    ]
    path = write(tmp_path / "a.csv", [column_names, *records], separator, encoding)
    with spark_settings(spark, SMALL_PARTITION_CONF):
        df = scan_csv(spark, path, code_page=CodePage.named(encoding))
        actual = df.orderBy(FILE_POSITION_COL).collect()
    assert df.columns == [*column_names, FILE_POSITION_COL]
    assert [[value or "" for value in row[:-1]] for row in actual] == records
    assert (
        len({row[FILE_POSITION_COL].block // 4096 for row in actual}) > 3
        and not caplog.text
    )


def test_code_page_aliases_resolve_to_codecs():
    aliases = {
        "1252\r\n": "cp1252",
        "ANSI 1252": "cp1252",
        "88591": "latin-1",
        "ISO 8859-15": "l9",
        "OEM 860": "cp860",
    }
    for alias, codec in aliases.items():
        assert CodePage.named(alias).text("\x80\xa4\xe3x") == b"\x80\xa4\xe3x".decode(
            codec
        )
    assert {
        CodePage.named(alias) for alias in (None, " ", "UTF-8", "utf8", "65001")
    } == {None}


@pytest.mark.parametrize("wording", ["UTF-16", "932", "037", "hex", "no such page"])
def test_code_pages_not_splittable_on_line_feeds_are_rejected(wording):
    with pytest.raises(TextEncodingError, match=wording):
        CodePage.named(wording)


def test_portuguese_spreadsheet_export_requires_declared_code_page(spark, tmp_path):
    def format_value(name: str, value: object) -> object:
        return (
            as_wkt(value)
            if name == "geom"
            else str(value).replace(".", ",") if isinstance(value, float) else value
        )

    for layer, table in {"parcels": PARCELS, "subparcels": SUBPARCELS}.items():
        records = [
            list(table[0]),
            *([format_value(*item) for item in row.items()] for row in table),
        ]
        write(tmp_path / f"{layer}.csv", records, ";", "cp1252")
    source = replace(EXPORTED_SOURCE, epsg=4326, decimal_comma=True)
    registry = Registry(spark, str(tmp_path), source)
    with pytest.raises(TextEncodingError, match="parcels.csv is not UTF-8"):
        registry.baseline()

    fingerprint_without_cpg = registry.fingerprint()
    for layer in ("parcels", "subparcels"):
        (tmp_path / f"{layer}.cpg").write_text("1252")
    assert (
        rows(baseline.holding_baseline(spark, str(tmp_path), source))
        == EXPECTED_BASELINE
    )
    assert registry.fingerprint() != fingerprint_without_cpg
