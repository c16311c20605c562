"""Test the geometry encodings and CRS declarations used in GIS exports. Corrupt geometries are synthetic."""

from __future__ import annotations

import json
import struct
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landbase.config import REGISTRY, ParcelFields
from landbase.functions.shape_formats import (
    from_geojson,
    from_wkb,
    from_wkt,
    srid_of_wkt,
    to_geojson,
    to_wkb,
    to_wkt,
)
from landbase.functions.shapes import SHAPE_TYPE
from landbase.operators.conform import MissingFieldsError
from landbase.plans import baseline, deliveries
from landbase.plans.inputs import Registry
from landbase.sources.coordinate_systems import (
    UNKNOWN_EPSG,
    CoordinateSystemError,
    declared_epsg,
)
from landbase.sources.geojson_files import CRS_NAME
from landbase.sources.gis_exports import EXPORT_WRITERS, write_collections
from landbase.sources.layers import open_spatial_layer
from landbase.workspace import run_concurrently
from tests.support.compare import assert_same_rows, rows, run_reference_sql
from tests.support.exports import as_feature, export_layer
from tests.support.settings import spark_settings
from tests.support.tables import make_rectangle, write_rows
from tests.support.traffic import measure_shuffle_bytes
from tests.support.worked_example import EXPECTED_BASELINE, PARCELS, SUBPARCELS

# The config keeps its default CRS (metres), although the worked example registry is in degrees.
SOURCE_WITH_IDS = replace(REGISTRY, class_table=None)
EXPORTED_SOURCE = replace(SOURCE_WITH_IDS, row_id_field=None)
TRIANGLE = [[0.0, 0.0], [1.5, 0.0], [0.0, -2.0], [0.0, 0.0]]
TRIANGLE_WKT_COORDS = "0 0, 1.5 0, 0 -2, 0 0"


def apply_column_function(spark, function, values: list, dtype: str = "string") -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {dtype}"
    ).coalesce(1)
    return df.select(function("value")).toArrow()[0].to_pylist()


def as_wkt(geometry: list | None) -> str | None:
    return (
        geometry
        and f"POLYGON (({', '.join(f'{x!r} {y!r}' for x, y in geometry[0][0])}))"
    )


def as_wkb(
    ring: list,
    byte_order: str = "<",
    code: int = 3,
    srid: tuple = (),
    extra: tuple = (),
) -> bytes:
    coords = [coord for vertex in ring for coord in (*vertex, *extra)]
    return struct.pack(
        f"{byte_order}B{3 + len(srid)}I{len(coords)}d",
        byte_order == "<",
        code,
        *srid,
        1,
        len(ring),
        *coords,
    )


def write_wkt_registry(
    data_dir: Path, declared_crs: str | None, geometries: list[str | None] | None = None
) -> str:
    data_dir.mkdir(exist_ok=True)
    geometries = geometries or [as_wkt(row["geom"]) for row in PARCELS]
    export_layer(
        data_dir / "parcels.csv",
        [
            row | {"geom": geometry}
            for row, geometry in zip(PARCELS, geometries, strict=False)
        ],
    )
    export_layer(data_dir / "subparcels.csv", SUBPARCELS)
    if declared_crs:
        (data_dir / "parcels.prj").write_text(declared_crs)
    return str(data_dir)


def test_from_wkt_parses_valid_polygons_and_returns_null_otherwise(spark):
    valid = {
        f"POLYGON (({TRIANGLE_WKT_COORDS}))": [[TRIANGLE]],
        " polygon(\n(+0 0.,15e-1 .0,0\t-2E0,0 0) )\n": [[TRIANGLE]],
        f"SRID=3763;MultiPolygon((({TRIANGLE_WKT_COORDS}),({TRIANGLE_WKT_COORDS})),EMPTY,(({TRIANGLE_WKT_COORDS})))": [
            [TRIANGLE] * 2,
            [],
            [TRIANGLE],
        ],
        "POLYGON ZM ((0 0 7 8, 1.5 0 7 8, 0 -2 7 8, 0 0 7 8))": [[TRIANGLE]],
        f"POLYGON (({', '.join([TRIANGLE_WKT_COORDS] * 20_000)}))": [
            [TRIANGLE * 20_000]
        ],
        "POLYGON EMPTY": [],
        "MULTIPOLYGON Z EMPTY": [],
    }
    invalid = [
        None,
        "",
        "POINT (1 2)",
        f"POLYGON (({TRIANGLE_WKT_COORDS})",
        f"POLYGON ({TRIANGLE_WKT_COORDS})",
        "POLYGON ((0 0, 1))",
    ]
    invalid += [
        f"POLYGON (({TRIANGLE_WKT_COORDS})) x",
        f"MULTIPOLYGON (({TRIANGLE_WKT_COORDS}))",
        "POLYGON ((0 0,, 1 1))",
    ]
    assert apply_column_function(spark, from_wkt, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert apply_column_function(spark, srid_of_wkt, list(valid)[:3]) == [
        None,
        None,
        3763,
    ]


def test_from_wkb_parses_supported_variants_and_returns_null_otherwise(spark):
    wkb = as_wkb(TRIANGLE)
    polygons = [wkb, as_wkb(TRIANGLE, ">"), as_wkb(TRIANGLE, code=3003, extra=(7, 8))]
    ewkb = as_wkb(TRIANGLE, code=0xA0000003, srid=(32629,), extra=(7,))
    multipolygon = struct.pack(">BII", 0, 6, 3) + b"".join(polygons)
    invalid = [
        None,
        b"",
        wkb[:-8],
        wkb + b"\0",
        b"\2" + wkb[1:],
        as_wkb(TRIANGLE, code=2),
    ]
    invalid += [wkb[:5] + b"\xff" * 8]
    actual = apply_column_function(
        spark, from_wkb, [*polygons, ewkb, multipolygon, *invalid], "binary"
    )
    assert [tuple(row.values()) for row in actual] == [
        *[([[TRIANGLE]], None)] * 3,
        ([[TRIANGLE]], 32629),
        ([[TRIANGLE]] * 3, None),
        *[(None, None)] * len(invalid),
    ]


def test_geometry_formats_round_trip_without_precision_loss(spark):
    high_precision_ring = make_rectangle(0.1 + 0.2, -1e-7 / 3, 12345678.901234567, 1e21)
    geometries = [[[TRIANGLE]], [[high_precision_ring, TRIANGLE], [TRIANGLE]], [], None]
    wkts, wkbs, geojsons = (
        apply_column_function(spark, encoder, geometries, SHAPE_TYPE)
        for encoder in (to_wkt, to_wkb, to_geojson)
    )
    assert wkts[0] == as_wkt(geometries[0]).replace(", ", ",") and wkbs[0] == as_wkb(
        TRIANGLE
    )
    assert [json.loads(text) for text in geojsons[:2]] == [
        as_feature({"geom": g})["geometry"] for g in geometries[:2]
    ]
    assert (
        apply_column_function(spark, from_wkt, wkts)
        == apply_column_function(spark, from_geojson, geojsons)
        == geometries
    )
    assert [
        row["shape"] for row in apply_column_function(spark, from_wkb, wkbs, "binary")
    ] == geometries


def test_declared_epsg_parses_common_crs_formats(spark):
    epsg_by_declaration = {
        None: None,
        "EPSG:3763\n": 3763,
        "urn:ogc:def:crs:EPSG:6.6:32629": 32629,
        "http://www.opengis.net/def/crs/EPSG/0/25829": 25829,
        CRS_NAME: 4326,
        'PROJCS["x",GEOGCS["y",AUTHORITY["EPSG","4258"]],AUTHORITY["EPSG","3763"]]': 3763,
        'PROJCRS["x",\n  BASEGEOGCRS["y",ID["EPSG",4326]],\n  ID["EPSG",32729]]': 32729,
        'PROJCS["ETRS_1989_Portugal_TM06",GEOGCS["GCS_ETRS_1989"]]': 3763,
        'PROJCS["WGS_1984_UTM_Zone_29N",GEOGCS["GCS_WGS_1984"]]': 32629,
        'PROJCS["Local",GEOGCS["GCS_WGS_1984",AUTHORITY["EPSG","4326"]]]': UNKNOWN_EPSG,
    }
    assert apply_column_function(
        spark, declared_epsg, list(epsg_by_declaration)
    ) == list(epsg_by_declaration.values())


def test_wkt_csv_layer_matches_parquet_baseline(spark, tmp_path):
    data_dir = write_wkt_registry(
        tmp_path, 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]'
    )
    assert (
        rows(baseline.holding_baseline(spark, data_dir, EXPORTED_SOURCE))
        == EXPECTED_BASELINE
    )


def test_geoparquet_uses_crs_from_footer_metadata(spark, tmp_path):
    table = pa.Table.from_pylist(
        [row | {"geom": row["geom"] and as_wkb(row["geom"][0][0])} for row in PARCELS]
    )
    for name, column_metadata in {
        "parcels": {},
        "grid": {"crs": {"id": {"authority": "EPSG", "code": 32629}}},
    }.items():
        metadata = {
            "geo": json.dumps(
                {"columns": {"geom": {"encoding": "WKB", **column_metadata}}}
            )
        }
        pq.write_table(
            table.replace_schema_metadata(metadata), tmp_path / f"{name}.parquet"
        )
    write_rows(tmp_path / "subparcels.parquet", "subparcels", SUBPARCELS)
    assert (
        rows(baseline.holding_baseline(spark, str(tmp_path), SOURCE_WITH_IDS))
        == EXPECTED_BASELINE
    )
    assert open_spatial_layer(spark, str(tmp_path), "grid").epsg(default=3763) == 32629


def test_feature_collection_uses_declared_crs_and_counts_unreadable_geometries(
    spark, tmp_path, caplog
):
    invalid = [
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "Polygon", "coordinates": [[[1, 2], "x"]]},
        "none",
    ]
    features = [
        as_feature(PARCELS[0]),
        as_feature({"itemid": "no shape"}),
        *({"geometry": geometry} for geometry in invalid),
    ]
    collection = {
        "type": "FeatureCollection",
        "crs": {"properties": {"name": CRS_NAME}},
        "features": features,
    }
    (tmp_path / "parcels.geojson").write_text(json.dumps(collection, indent=1))
    registry = Registry(spark, str(tmp_path))
    assert (registry.epsg, registry.parcel_layer.count()) == (4326, 5)
    assert (
        "3 features of layer parcels have a geometry that is no readable polygon"
        in caplog.text
    )


@pytest.mark.parametrize(
    ("declared", "srid", "message"),
    [
        (None, "", "declares no coordinate system"),
        ("EPSG:3857", "", "3857"),
        ("EPSG:4326", "SRID=3763;", "different"),
    ],
)
def test_ingest_rejects_missing_unsupported_or_conflicting_crs(
    spark, tmp_path, declared, srid, message
):
    data_dir = write_wkt_registry(
        tmp_path,
        declared,
        [
            f"POLYGON (({TRIANGLE_WKT_COORDS}))",
            f"{srid}POLYGON (({TRIANGLE_WKT_COORDS}))",
        ],
    )
    with pytest.raises(CoordinateSystemError, match=message):
        deliveries.gis_export_ingest(
            spark, data_dir, EXPORTED_SOURCE, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_ingest_quarantines_unreadable_geometries_and_writes_valid_baseline_input(
    spark, tmp_path
):
    geometries = [as_wkt(row["geom"]) for row in PARCELS]
    geometries[12] = geometries[12][:40]
    data_dir = write_wkt_registry(tmp_path / "export", "EPSG:4326", geometries)
    output_dir = tmp_path / "out"
    misconfigured_source = replace(
        EXPORTED_SOURCE, geometry_field="WKT", parcel_fields=ParcelFields(parish="P")
    )
    with pytest.raises(MissingFieldsError, match="lacks P, WKT"):
        deliveries.gis_export_ingest(
            spark, data_dir, misconfigured_source, str(output_dir)
        )

    loaded_df = deliveries.gis_export_ingest(
        spark, data_dir, EXPORTED_SOURCE, str(output_dir)
    )
    summaries = {
        row[0]: row[1:]
        for row in rows(
            loaded_df.select("parcel_id", "epsg", "n_vertices", "lon", "lat")
        )
    }
    assert (summaries["P1"], summaries["P11"]) == (
        (4326, 5, -8.71, 41.41),
        (4326, 0, None, None),
    )
    quarantined_df = spark.read.parquet(str(output_dir / "quarantined_shapes")).select(
        "itemid", "unreadable_shape"
    )
    assert rows(quarantined_df) == [("P13", geometries[12])] and "P13" not in summaries
    write_rows(output_dir / "loaded/subparcels.parquet", "subparcels", SUBPARCELS)
    assert (
        rows(
            baseline.holding_baseline(
                spark, str(output_dir / "loaded"), SOURCE_WITH_IDS
            )
        )
        == EXPECTED_BASELINE
    )


def test_all_export_formats_round_trip_edge_case_records(spark, awkward_zone, tmp_path):
    attributes = [
        "objectid",
        "holding_id",
        "holding_name",
        "parcel_label",
        "area_ha",
        "parish",
    ]
    expected = spark.createDataFrame(
        run_reference_sql("parcel_records", awkward_zone).select(attributes)
    ).replace("", None)

    def assert_round_trip(export_format: str) -> None:
        counts = deliveries.parcel_layer_export(
            spark, awkward_zone, form=export_format, output_dir=str(tmp_path)
        )
        assert_same_rows(counts, run_reference_sql("parcel_layer_export", awkward_zone))
        assert_same_rows(
            Registry(spark, str(tmp_path / export_format))
            .records.select(attributes)
            .replace("", None),
            expected,
        )

    run_concurrently(
        spark,
        *(
            partial(assert_round_trip, export_format)
            for export_format in EXPORT_WRITERS
        ),
    )


def test_each_exported_part_file_is_standalone_feature_collection(
    spark, worked_zone, tmp_path
):
    write_collections(
        spark.read.parquet(f"{worked_zone}/parcels.parquet"),
        str(tmp_path),
        "parcels",
        4326,
        1_000,
    )
    collections = [
        json.loads(file.read_text()) for file in tmp_path.glob("parcels.geojson/part-*")
    ]
    features = sorted(
        (f for collection in collections for f in collection["features"]),
        key=lambda f: f["properties"]["objectid"],
    )
    assert len(collections) > 3 and features == list(map(as_feature, PARCELS))


@pytest.mark.parametrize("n_features", [0, 2_000])
def test_write_collections_does_not_shuffle_features(spark, tmp_path, n_features):
    geom_expr = "array(array(array(array(sin(id), cos(id))))) AS geom"
    layer = spark.range(n_features, numPartitions=3).selectExpr("id", geom_expr)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        assert (
            measure_shuffle_bytes(
                spark,
                partial(
                    write_collections, layer, str(tmp_path), "parcels", 4326, 50_000
                ),
            )
            < 2_000
        )
    collections = [
        json.loads(file.read_text()) for file in tmp_path.glob("parcels.geojson/part-*")
    ]
    actual_ids = sorted(
        feature["properties"]["id"]
        for collection in collections
        for feature in collection["features"]
    )
    assert collections and actual_ids == list(range(n_features))
