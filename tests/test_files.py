"""Test published files with external parsers, and layer ingestion from the supported input formats."""

from __future__ import annotations

import codecs
import csv
import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from landbase.config import PUBLISHED_COLUMN_NAMES, DeliverySource, ParcelFields
from landbase.operators.conform import MissingFieldsError
from landbase.plans import baseline, deliveries, integration, shapes
from landbase.plans.catalog import JOBS
from landbase.plans.sql import load_sql_statement
from landbase.sources.csv_files import write_csv
from landbase.sources.geojson_files import CRS_NAME, read_geojson, write_geojson
from landbase.sources.publication import get_current_version_path
from tests.support import worked_example
from tests.support.compare import assert_same_rows, query, rows, run_reference_sql
from tests.support.exports import as_feature, export_layer
from tests.support.tables import TABLE_SCHEMAS
from tests.support.worked_example import EXPECTED_BASELINE, WGS84_SOURCE


@pytest.fixture(scope="module")
def holdings(spark, awkward_zone):
    """Return a three-partition baseline whose names contain quotes, commas, backslashes and line breaks."""
    return spark.createDataFrame(
        run_reference_sql("holding_baseline", awkward_zone)
    ).repartition(3)


def as_baseline_row(feature: dict) -> tuple:
    assert (feature["type"], feature["geometry"]["type"]) == ("Feature", "Point")
    assert list(feature["properties"]) == list(PUBLISHED_COLUMN_NAMES.values())[:18]
    return (*feature["properties"].values(), *feature["geometry"]["coordinates"][::-1])


def test_each_csv_file_has_bom_header_and_no_scientific_notation(holdings, tmp_path):
    write_csv(holdings, str(tmp_path))
    files, records = list(tmp_path.glob("holdings_csv/*.csv")), []
    for file in files:
        assert file.read_bytes().startswith(codecs.BOM_UTF8 + b"decnif,")
        assert b"E-" not in file.read_bytes()
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *lines = csv.reader(csv_file, strict=True)
        assert header == list(PUBLISHED_COLUMN_NAMES.values())
        assert lines == sorted(lines, key=lambda line: int(line[0]))
        records += lines
    parsers = [
        {"bigint": int, "double": float, "string": str}[dtype]
        for _, dtype in holdings.dtypes
    ]
    parsed_rows = [
        [parse(text) if text else None for parse, text in zip(parsers, r, strict=True)]
        for r in records
    ]
    assert len(files) == 3
    assert_same_rows(holdings.replace("", None), parsed_rows)


def test_each_geojson_file_is_standalone_feature_collection(holdings, tmp_path):
    write_geojson(holdings, str(tmp_path), features_per_file=10)
    file_contents = [
        file.read_text(encoding="utf-8")
        for file in tmp_path.glob("seats_geojson/*.json")
    ]
    collections = [
        json.loads(text, parse_constant=pytest.fail) for text in file_contents
    ]
    assert len(collections) == 3
    assert "Fão" in "".join(file_contents)
    for collection in collections:
        assert collection["type"] == "FeatureCollection"
        assert collection["crs"] == {"type": "name", "properties": {"name": CRS_NAME}}
        holding_ids = [
            feature["properties"]["decnif"] for feature in collection["features"]
        ]
        assert holding_ids == sorted(holding_ids)
    actual = [
        as_baseline_row(feature)
        for collection in collections
        for feature in collection["features"]
    ]
    assert_same_rows(holdings.dropna(subset=["lat", "lon"]), actual)


def test_empty_input_writes_valid_files(holdings, tmp_path):
    write_csv(holdings.limit(0), str(tmp_path))
    write_geojson(holdings.limit(0), str(tmp_path))
    (csv_path,), (geojson_path,) = tmp_path.glob("*/*.csv"), tmp_path.glob("*/*.json")
    assert (
        csv_path.read_text(encoding="utf-8-sig")
        == ",".join(PUBLISHED_COLUMN_NAMES.values()) + "\n"
    )
    assert json.loads(geojson_path.read_text())["features"] == []


def test_point_features_round_trip_to_located_holdings(spark, awkward_zone):
    features = [
        json.loads(text)
        for _, text in rows(baseline.point_features(spark, awkward_zone))
    ]
    assert_same_rows(
        run_reference_sql("located_holdings", awkward_zone),
        map(as_baseline_row, features),
    )


def test_reprojected_vertices_match_reference_sql(spark, sample_zone):
    layer = shapes.reproject_parcels(spark, sample_zone).dropna(subset="geometry")
    actual = [
        (objectid, *vertex)
        for objectid, text in rows(layer.select("objectid", "geometry"))
        for polygon in json.loads(text)["coordinates"]
        for ring in polygon
        for vertex in ring
    ]
    expected_sql = f"""
        WITH vertices AS (SELECT objectid, unnest(flatten(flatten(geom))) AS vertex FROM parcels),
             points AS (SELECT objectid, 3763 AS epsg, vertex[1] AS x, vertex[2] AS y FROM vertices)
        SELECT objectid, lon, lat FROM ({load_sql_statement("points_in_degrees")})"""
    assert_same_rows(query(sample_zone, expected_sql), actual)


def test_full_run_logs_stages_and_ignores_output_of_aborted_run(
    spark, worked_zone, tmp_path, caplog
):
    aborted_dir = tmp_path / "versions/000001-stopped"
    for file in (
        aborted_dir / "holdings_csv/part-9.csv",
        aborted_dir / "seats_geojson/_temporary/0/part-9.json",
    ):
        file.parent.mkdir(parents=True)
        file.write_text("cut off")
    with caplog.at_level(logging.INFO, "landbase"):
        counts = baseline.baseline_full_run(
            spark, worked_zone, WGS84_SOURCE, str(tmp_path)
        )
    assert rows(counts) == [(17, 20, 16, 9, 8, 8, 7, 9, 8)]
    published_dir = Path(
        get_current_version_path(spark, str(tmp_path)).removeprefix("file:")
    )
    assert published_dir.name.startswith("000002") and not list(
        published_dir.rglob("part-9.*")
    )
    assert "1 of 16 parcels have no sub-parcels" in caplog.text
    for message in (
        "parcels has 17 rows",
        "itemid_txt",
        "'n_mixed': 3",
        "'total_uaa_ha': 20.25",
    ):
        assert message in caplog.text


def test_full_run_writes_nothing_if_a_field_is_missing(spark, worked_zone, tmp_path):
    misconfigured_source = replace(
        WGS84_SOURCE, parcel_fields=ParcelFields(area_ha="hectares")
    )
    with pytest.raises(MissingFieldsError, match="hectares"):
        baseline.baseline_full_run(
            spark, worked_zone, misconfigured_source, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_integrated_baseline_publishes_seats_and_writes_unmatched_plots(
    spark, awkward_zone, tmp_path
):
    baseline_df = integration.integrated_baseline(
        spark, awkward_zone, output_dir=str(tmp_path)
    )
    located_df = baseline_df.dropna(subset="lon").drop("seat_municipality", "source")
    assert_same_rows(read_geojson(spark, str(tmp_path)), located_df)
    unmatched_sql = (
        f"FROM ({load_sql_statement('platform_harmonised')}) WHERE holding_id IS NULL"
    )
    unmatched_df = spark.read.parquet(str(tmp_path / "platform_without_holding"))
    assert_same_rows(unmatched_df, query(awkward_zone, unmatched_sql))


@pytest.mark.parametrize(
    ("job", "table", "further_columns"),
    [
        (
            "survey_sample",
            "farmer_sample",
            {"holding_name", "seat_parish", "lat", "lon"},
        ),
        ("parcel_holder_history", "holder_history", set()),
        ("platform_harmonised", "platform_harmonised", set()),
    ],
)
def test_job_writes_output_table(
    spark, awkward_zone, tmp_path, job, table, further_columns
):
    JOBS[job](spark, awkward_zone, output_dir=str(tmp_path))
    actual = spark.read.parquet(str(tmp_path / table))
    expected = run_reference_sql(job, awkward_zone)
    assert set(actual.columns) == set(expected.column_names) | further_columns
    assert_same_rows(actual.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("shapes_as", "cover_as"), [("geojsonl", "csv"), ("geojson", "geojsonl")]
)
def test_exported_layers_and_snapshot_produce_same_baseline(
    spark, tmp_path, shapes_as, cover_as
):
    export_layer(tmp_path / f"parcels.{shapes_as}", worked_example.PARCELS)
    export_layer(tmp_path / f"subparcels.{cover_as}", worked_example.SUBPARCELS)
    source_without_ids = replace(WGS84_SOURCE, row_id_field=None)
    assert (
        rows(baseline.holding_baseline(spark, str(tmp_path), source_without_ids))
        == EXPECTED_BASELINE
    )

    counts = deliveries.registry_snapshot(
        spark, str(tmp_path), source_without_ids, str(tmp_path)
    )
    assert dict(rows(counts)) == {"parcels": 17, "subparcels": 20, "cover_classes": 14}
    snapshot_baseline_df = baseline.holding_baseline(spark, str(tmp_path / "snapshot"))
    assert rows(snapshot_baseline_df) == EXPECTED_BASELINE


def test_integrated_parcels_reads_orc_and_csv_inputs(spark, worked_zone, tmp_path):
    for layer in ("parcels", "subparcels"):
        spark.read.parquet(f"{worked_zone}/{layer}.parquet").write.orc(
            str(tmp_path / f"{layer}.orc")
        )
    cover_class = {
        "cover_label": "Viveiros",
        "eligible": True,
        "doubtful": False,
        "crop_group": None,
    }
    plot = dict.fromkeys(TABLE_SCHEMAS["platform_plots"]) | {
        "plot_ref": "S1",
        "farm_code": "F",
        "farmed_ha": 0.5,
    }
    link = {"link_id": 1, "farm_code": "F", "decnif_num": 7, "same_farm": True}
    for table, row in (
        ("cover_classes", cover_class),
        ("platform_plots", plot),
        ("farm_links", link),
    ):
        export_layer(tmp_path / f"{table}.csv", [row])
    farmed_df = integration.integrated_parcels(spark, str(tmp_path)).where("uaa_ha > 0")
    assert rows(farmed_df.select("parcel_id", "holding_id", "uaa_ha")) == [
        ("P3", 101, 1.5),
        ("S1", 7, 0.5),
    ]


def test_ingests_delivery_and_quarantines_malformed_lines(spark, tmp_path):
    parcel = worked_example.PARCELS[0]
    valid_line = json.dumps(
        as_feature({"itemId": " P1 ", "Area_ha": 4, "geom": parcel["geom"]})
    )
    # The second line is deliberately truncated.
    (tmp_path / "inbox/parcels").mkdir(parents=True)
    Path(tmp_path, "inbox/parcels/north.geojsonl").write_text(
        f"{valid_line}\n{valid_line[:30]}\n"
    )
    delivery_source = DeliverySource(folder=str(tmp_path / "inbox"), epsg=3857)
    options = {"delivery": delivery_source, "output_dir": str(tmp_path)}

    def read_output(table: str, *columns: str) -> list[tuple]:
        return rows(spark.read.parquet(str(tmp_path / table)).select(*columns))

    deliveries.parcel_layer_ingest(spark, str(tmp_path), **options)
    assert read_output("delivered_parcels", "parcel_id", "epsg", "geom") == [
        ("P1", 3857, parcel["geom"])
    ]
    quarantined = read_output("quarantined_parcels", "file_name", "line_text", "status")
    assert quarantined == [("north.geojsonl", valid_line[:30], "malformed")]

    deliveries.required_fields_check(spark, str(tmp_path), **options)
    missing_fields = "Concelho_1, DecNIF_num, DecNome, Freguesia_1, Numero_txt"
    assert read_output("files_lacking_fields", "message") == [
        (f"north.geojsonl (parcels) lacks {missing_fields}",)
    ]

    assert deliveries.layer_reprojection(spark, str(tmp_path), **options).isEmpty()
    assert read_output("files_in_other_systems", "file_name", "epsg") == [
        ("north.geojsonl", 3857)
    ]
