"""CRS detection from WKT definitions, Parquet footers and embedded SRIDs. Invalid inputs are synthetic."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landbase.functions.projection import PROJECTED_CRS_BY_DATUM
from landbase.plans import baseline
from landbase.sources.coordinate_systems import (
    CoordinateSystemError,
    write_projection_file,
)
from landbase.sources.layers import UNREADABLE_SHAPE_COL, open_spatial_layer
from landbase.sources.system_definitions import defined_epsg
from tests.support.compare import rows
from tests.support.worked_example import EXPECTED_BASELINE, PARCELS
from tests.test_gis_exports import (
    TRIANGLE_WKT_COORDS,
    EXPORTED_SOURCE,
    TRIANGLE,
    as_wkb,
    write_wkt_registry,
)

GEOGRAPHIC_WKT = (
    'GEOGCS["GCS_ETRS_1989",DATUM["D_ETRS_1989",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
PROJECTED_WKT = (
    f'PROJCS["ETRS_1989_Portugal_TM06",{GEOGRAPHIC_WKT},PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",0.0],'
    'PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-8.13310833333333],PARAMETER["Scale_Factor",1.0],'
    'PARAMETER["Latitude_Of_Origin",39.6682583333333],UNIT["Meter",1.0]]'
)
WKT2_DEFINITION = """PROJCRS["unknown",
    BASEGEOGCRS["unknown", ENSEMBLE["World Geodetic System 1984 ensemble", MEMBER["G730"],
        ELLIPSOID["WGS 84", 6378137, 298.257223563, LENGTHUNIT["metre", 1]]], ID["EPSG", 4326]],
    CONVERSION["unknown", METHOD["Transverse Mercator", ID["EPSG", 9807]],
        PARAMETER["Latitude of natural origin", 0, ANGLEUNIT["degree", 0.0174532925199433]],
        PARAMETER["Longitude of natural origin", -9, ANGLEUNIT["degree", 0.0174532925199433]],
        PARAMETER["Scale factor at natural origin", 0.9996, SCALEUNIT["unity", 1]],
        PARAMETER["False easting", 5E5, LENGTHUNIT["metre", 1]],
        PARAMETER["False northing", 0, LENGTHUNIT["metre", 1]]]]"""


def test_defined_epsg_matches_wkt1_and_wkt2_regardless_of_crs_name():
    definitions = (
        GEOGRAPHIC_WKT,
        PROJECTED_WKT,
        PROJECTED_WKT.replace("ETRS_1989_Portugal_TM06", "Ours"),
        WKT2_DEFINITION,
    )
    assert list(map(defined_epsg, definitions)) == [4258, 3763, 3763, 32629]


@pytest.mark.parametrize(
    ("usual", "changed"),
    [
        ("D_ETRS_1989", "D_Datum_73"),
        ('"Meter",1.0', '"Foot",0.3048'),
        ('"Degree",0.0174532925199433', '"Radian",1.0'),
        ('"Greenwich",0.0', '"Lisbon",-9.1319'),
        ('"False_Easting",0.0', '"False_Easting",200000.0'),
        ('PARAMETER["Scale_Factor",1.0],', ""),
        ("Transverse_Mercator", "Cassini"),
    ],
)
def test_defined_epsg_returns_none_for_modified_definition(usual, changed):
    assert defined_epsg(PROJECTED_WKT.replace(usual, changed)) is None


def test_written_prj_files_are_recognised_without_authority_code(spark, tmp_path):
    for epsg in (
        epsg
        for datum, projected_codes in PROJECTED_CRS_BY_DATUM.items()
        for epsg in (datum, *projected_codes[::7])
    ):
        write_projection_file(spark, str(tmp_path), str(epsg), epsg)
        assert (
            defined_epsg(
                re.sub(r",AUTHORITY\[.*?\]", "", (tmp_path / f"{epsg}.prj").read_text())
            )
            == epsg
        )


def test_prj_file_is_matched_by_definition_not_crs_name(spark, tmp_path):
    def resolve_epsg(definition: str) -> int:
        (tmp_path / "parcels.prj").write_text(definition, encoding="utf-8-sig")
        return open_spatial_layer(spark, str(tmp_path), "parcels").epsg(default=4326)

    pq.write_table(pa.table({"geom": [[[TRIANGLE]]]}), tmp_path / "parcels.parquet")
    assert (
        resolve_epsg(PROJECTED_WKT.replace("ETRS_1989_Portugal_TM06", "PT-TM06/ETRS89"))
        == 3763
    )
    with pytest.raises(CoordinateSystemError, match="Foot"):
        resolve_epsg(PROJECTED_WKT.replace('"Meter",1.0', '"Foot",0.3048'))


def test_geoparquet_crs_is_checked_across_all_files(spark, tmp_path):
    def write_part_file(name: str, crs: object) -> None:
        table = pa.table({"geom": [as_wkb(TRIANGLE), b"broken"]})
        metadata = {
            "geo": json.dumps({"columns": {"geom": {"encoding": "WKB", "crs": crs}}})
        }
        pq.write_table(
            table.replace_schema_metadata(metadata),
            tmp_path / "parcels.parquet" / f"{name}.parquet",
        )

    (tmp_path / "parcels.parquet").mkdir()
    write_part_file("a north", {"id": {"authority": "EPSG", "code": 3763}})
    write_part_file("b centre", PROJECTED_WKT)
    layer = open_spatial_layer(spark, str(tmp_path), "parcels")
    assert (layer.epsg(default=None), layer.n_unreadable) == (3763, 2)
    write_part_file("c south", {"id": {"authority": "EPSG", "code": 32629}})
    with pytest.raises(CoordinateSystemError, match="different systems"):
        open_spatial_layer(spark, str(tmp_path), "parcels").epsg(default=3763)


def test_hex_ewkb_database_dump_matches_parquet_baseline(spark, tmp_path):
    geometries = [
        row["geom"]
        and as_wkb(row["geom"][0][0], code=0x20000003, srid=(4258,)).hex().upper()
        for row in PARCELS
    ]
    assert None in geometries
    assert (
        rows(
            baseline.holding_baseline(
                spark, write_wkt_registry(tmp_path, None, geometries), EXPORTED_SOURCE
            )
        )
        == EXPECTED_BASELINE
    )


def test_reads_mixed_wkt_and_hex_wkb_column(spark, tmp_path):
    hex_wkb = as_wkb(TRIANGLE).hex()
    valid = [
        f"POLYGON (({TRIANGLE_WKT_COORDS}))",
        hex_wkb,
        f"\\x{hex_wkb}",
        f" 0x{hex_wkb} ",
    ]
    invalid = [hex_wkb[:-2], hex_wkb[:-1], "0"]
    layer = open_spatial_layer(
        spark,
        write_wkt_registry(tmp_path, PROJECTED_WKT, valid + invalid),
        "parcels",
        number_as="number",
    )
    actual = layer.rows.orderBy("number").select("geom", UNREADABLE_SHAPE_COL).collect()
    assert actual == [([[TRIANGLE]], None)] * len(valid) + [
        (None, text) for text in invalid
    ]
    assert (layer.epsg(default=None), layer.n_unreadable) == (3763, len(invalid))
