"""Tests that loading layers never silently drops data. The invalid values here are synthetic."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from landbase.config import DeliverySource
from landbase.operators.conform import InvalidValuesError, conform_columns
from landbase.plans import baseline, deliveries, integration
from landbase.sources.geojson_files import CRS_NAME
from tests.support.compare import rows
from tests.support.exports import as_feature, export_layer
from tests.support.tables import make_rectangle, write_tables
from tests.support.worked_example import (
    EXPECTED_BASELINE,
    WGS84_SOURCE,
    PARCELS,
    SUBPARCELS,
)

CONFIG_WITHOUT_ROW_ID = replace(WGS84_SOURCE, row_id_field=None)


def export_registry_with_field_format(
    folder: Path, field: str, value_format: str
) -> str:
    """Export the worked example registry as text files, applying a format string to one field's values."""
    folder.mkdir()
    formatted_parcels = [
        row | {field: row[field] and value_format.format(row[field])} for row in PARCELS
    ]
    export_layer(folder / "parcels.geojsonl", formatted_parcels)
    export_layer(folder / "subparcels.csv", SUBPARCELS)
    return str(folder)


def test_numbers_are_cast_losslessly_or_counted_as_invalid(spark):
    valid_df = spark.createDataFrame(
        [("123.0", 7.0), (" 9007199254740993 ", 8.0), ("", None)],
        "text string, real double",
    )
    mapping = {"holding_id": "text", "objectid": "real"}
    assert rows(conform_columns(valid_df, mapping)) == [
        (123, 7),
        (9007199254740993, 8),
        (None, None),
    ]
    invalid_df = spark.createDataFrame(
        [("PT123", 7.5), ("1.5", 1.0), ("1e30", 2.0)], valid_df.schema
    )
    with pytest.raises(InvalidValuesError, match="3 of text, 1 of real"):
        conform_columns(invalid_df, mapping)


def test_string_keys_are_published_and_invalid_values_leave_output_unchanged(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    prefixed_dir = export_registry_with_field_format(
        tmp_path / "prefixed", "decnif_num", "PT{}"
    )
    string_key_config = replace(CONFIG_WITHOUT_ROW_ID, holding_key_type="string")
    assert rows(baseline.holding_baseline(spark, prefixed_dir, string_key_config)) == [
        (f"PT{r[0]}", *r[1:]) for r in EXPECTED_BASELINE
    ]
    assert rows(
        baseline.baseline_full_run(
            spark, prefixed_dir, string_key_config, str(output_dir)
        )
    )[0][-2:] == (9, 8)

    published_paths = set(output_dir.rglob("*"))
    for data_dir, field in (
        (prefixed_dir, "decnif_num"),
        (
            export_registry_with_field_format(tmp_path / "commas", "area_ha", "1,5"),
            "area_ha",
        ),
    ):
        with pytest.raises(InvalidValuesError) as exc_info:
            baseline.baseline_full_run(
                spark, data_dir, CONFIG_WITHOUT_ROW_ID, str(output_dir)
            )
        assert exc_info.value.counts == {
            field: sum(bool(row[field]) for row in PARCELS)
        }
    assert set(output_dir.rglob("*")) == published_paths


def test_delivery_publishes_valid_features_in_declared_crs_and_quarantines_the_rest(
    spark, tmp_path, caplog
):
    def make_parcel(
        holding_id: int, x: float, y: float, half_side: float, **overrides
    ) -> dict:
        fields = {
            "itemId": f"P{holding_id}",
            "DecNIF_num": holding_id,
            "Area_ha": 2,
            "Freguesia_1": "F",
        }
        null_fields = dict.fromkeys(("DecNome", "Numero_txt", "Concelho_1"))
        return as_feature(
            fields
            | null_fields
            | overrides
            | {
                "geom": [
                    [
                        make_rectangle(
                            x - half_side, y - half_side, 2 * half_side, 2 * half_side
                        )
                    ]
                ]
            }
        )

    def make_feature_collection(crs_name: str, *features: dict) -> str:
        return json.dumps(
            {
                "features": features,
                "crs": {"type": "name", "properties": {"name": crs_name}},
            },
            indent=1,
        )

    subparcel = as_feature(
        {"itemId_txt": "P1", "SubParcela": "1", "OcSolo": "Vinha", "AreaHa": 1.5}
    )
    files = {
        "parcels/degrees.geojson": make_feature_collection(
            CRS_NAME, make_parcel(1, -8.133108, 39.668258, 0.001)
        ),
        "parcels/mercator.geojson": make_feature_collection(
            "urn:ogc:def:crs:EPSG::3857", make_parcel(3, 0, 0, 10)
        ),
        "parcels/metres.geojsonl": "\n".join(
            map(
                json.dumps,
                [make_parcel(2, 0, 0, 10), make_parcel(4, 0, 0, 1, Area_ha="1,5")],
            )
        ),
        "parcels/short.geojsonl": json.dumps(
            as_feature({"itemId": "P5", "DecNIF_num": 5})
        ),
        "subparcels/cover.geojsonl": json.dumps(subparcel),
    }
    for name, text in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)
    delivery_source = DeliverySource(folder=str(tmp_path / "inbox"), epsg=3763)
    output_dir = tmp_path / "out"

    def read_output(table: str, *columns: str) -> list[tuple]:
        return rows(spark.read.parquet(str(output_dir / table)).selectExpr(*columns))

    holdings = deliveries.delivery_baseline(
        spark, str(tmp_path), delivery_source, WGS84_SOURCE, output_dir=str(output_dir)
    )
    expected_seats = [(1, 1.5, 39.668258, -8.133108), (2, 0.0, 39.668258, -8.133108)]
    assert rows(holdings.select("holding_id", "uaa_ha", "lat", "lon")) == expected_seats
    assert read_output(
        "quarantined_lines", "file_name", "reason", "line_text LIKE '%itemId%'"
    ) == [
        ("mercator.geojson", "other_system", True),
        ("metres.geojsonl", "bad_value", True),
        ("short.geojsonl", "missing_fields", True),
    ]
    assert read_output("unreadable_values", "*") == [("parcels", "Area_ha", 1)]
    assert read_output("files_in_other_systems", "*") == [("mercator.geojson", 3857, 1)]

    published_paths = set(output_dir.rglob("holdings_csv/*.csv"))
    with caplog.at_level(logging.WARNING, "landbase"):
        assert deliveries.delivery_baseline(
            spark,
            str(tmp_path),
            delivery_source,
            WGS84_SOURCE,
            [32629],
            str(output_dir),
        ).isEmpty()
    assert (
        published_paths
        and set(output_dir.rglob("holdings_csv/*.csv")) == published_paths
        and "no holding" in caplog.text
    )


def test_farm_register_accepts_custom_key_field_and_rejects_invalid_keys(
    spark, tmp_path
):
    plots = [
        {"plot_ref": "a", "farm_code": "007", "tax_ref": "12", "farmed_ha": 1.0},
        {"plot_ref": "b", "farm_code": "x7", "tax_ref": "012", "farmed_ha": 2.0},
        {"plot_ref": "c", "farm_code": "007", "farmed_ha": 4.0},
    ]
    data_dir = write_tables(tmp_path / "data", platform_plots=plots)
    output_dir = tmp_path / "out"
    options = {"numeric_key": True, "output_dir": str(output_dir)}
    with pytest.raises(InvalidValuesError, match="1 of farm_code"):
        integration.platform_farm_register(spark, data_dir, **options)
    assert not output_dir.exists()
    register = integration.platform_farm_register(
        spark, data_dir, key_field="tax_ref", **options
    )
    assert rows(register.select("farm_code", "uaa_ha")) == [(12, 3.0)]
    assert rows(
        spark.read.parquet(str(output_dir / "plots_without_farm_code")).select(
            "parcel_id"
        )
    ) == [("c",)]
