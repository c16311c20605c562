"""Read and write coordinate reference system (CRS) declarations, and resolve them to EPSG codes."""

from __future__ import annotations

import json
import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from landbase.functions.columns import quoted
from landbase.functions.projection import (
    ETRS89,
    PROJECTED_CRS_BY_DATUM,
    WGS84,
    get_projection,
)
from landbase.sources.folders import join_path, read_small_file, write_marker
from landbase.sources.system_definitions import defined_epsg
from landbase.workspace import resolve_hadoop_path, run_concurrently

UNKNOWN_EPSG = 0

_FOOTERS_PER_BATCH = 64

# In WKT, only the trailing EPSG code identifies the CRS itself; earlier codes identify its components.
_TRAILING_EPSG_PATTERN = r'\["EPSG",\s*"?(\d+)"?\s*\]\s*\]\s*$'

# Declarations with neither a code nor units are matched by name. For UTM, the zone number is added to the code.
_EPSG_BY_CRS_NAME = {
    "GCS_WGS_1984()": WGS84,
    "ETRS_1989_Portugal_TM06()": 3763,
    r"ETRS_1989_UTM_Zone_(\d\d?)N": 25800,
    r"WGS_1984_UTM_Zone_(\d\d?)N": 32600,
    r"WGS_1984_UTM_Zone_(\d\d?)S": 32700,
}
_GEOGCS_WKT_TEMPLATE = 'GEOGCS["{}",DATUM["{}",SPHEROID[{}]],PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]'
_WGS84_WKT = _GEOGCS_WKT_TEMPLATE.format(
    "WGS 84", "WGS_1984", '"WGS 84",6378137,298.257223563'
)
_ETRS89_WKT = _GEOGCS_WKT_TEMPLATE.format(
    "ETRS89",
    "European_Terrestrial_Reference_System_1989",
    '"GRS 1980",6378137,298.257222101',
)


class CoordinateSystemError(ValueError):
    """A layer's CRS is missing, unsupported or inconsistent."""


def declared_epsg(declaration: str) -> Column:
    """Parse the EPSG code from a name, URN, URL or WKT. Return ``UNKNOWN_EPSG`` if not found, null for null input."""

    def extract_int(pattern: str) -> str:
        return f"try_cast(regexp_extract({declaration}, {quoted(f'(?i){pattern}')}) AS int)"

    epsg_by_pattern = {
        rf'(?s)^(?!.*UNIT\[)\s*\w+\["{name}"': code
        for name, code in _EPSG_BY_CRS_NAME.items()
    }
    epsg_by_pattern[r"CRS84()\W*$"] = WGS84
    cases = (
        f"WHEN {declaration} RLIKE {quoted(f'(?i){pattern}')} THEN {code} + coalesce({extract_int(pattern)}, 0)"
        for pattern, code in epsg_by_pattern.items()
    )
    explicit_codes = (
        extract_int(r"^[^\[]*EPSG[^\[]*?(\d+)\s*$"),
        extract_int(_TRAILING_EPSG_PATTERN),
    )
    epsg_expr = f"coalesce({', '.join(explicit_codes)}, CASE {' '.join(cases)} END, {UNKNOWN_EPSG})"
    return expr(f"if({declaration} IS NULL, NULL, {epsg_expr})")


def read_projection_file(spark: SparkSession, data_dir: str, layer: str) -> str | None:
    """Read the CRS from ``<layer>.prj``, if it exists. The CRS definition takes precedence over its name."""
    crs_text = read_small_file(spark, data_dir, f"{layer}.prj")
    return crs_text and _normalize_crs(crs_text)


def write_projection_file(
    spark: SparkSession, data_dir: str, layer: str, epsg: int
) -> None:
    """Write a layer's CRS to ``<layer>.prj`` as WKT that GIS tools can also read."""
    crs_wkt = geogcs_wkt = (
        _ETRS89_WKT if epsg in (ETRS89, *PROJECTED_CRS_BY_DATUM[ETRS89]) else _WGS84_WKT
    )
    if projection := get_projection(epsg):
        params = {
            "latitude_of_origin": projection.origin_lat,
            "central_meridian": projection.origin_lon,
            "scale_factor": projection.scale,
            "false_easting": projection.false_easting,
            "false_northing": projection.false_northing,
        }
        params_wkt = "".join(
            f'PARAMETER["{name}",{value}],' for name, value in params.items()
        )
        crs_wkt = f'PROJCS["EPSG:{epsg}",{geogcs_wkt}],PROJECTION["Transverse_Mercator"],{params_wkt}UNIT["metre",1]'
    write_marker(
        spark,
        join_path(data_dir, f"{layer}.prj"),
        f'{crs_wkt},AUTHORITY["EPSG","{epsg}"]]',
    )


def read_geoparquet_crs(layer: DataFrame, geometry_field: str) -> set[str | None]:
    """Return the distinct CRS declarations for a column from the GeoParquet metadata of a layer's files.

    Spark's reader does not expose Parquet footers, so they are read here concurrently, skipping row group metadata.
    """
    spark = layer.sparkSession
    files = layer.inputFiles()
    parquet = spark._jvm.org.apache.parquet
    conf = spark._jsc.hadoopConfiguration()
    reader = parquet.hadoop.ParquetFileReader
    skip_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def read_batch_crs(paths: list[str]) -> set[str | None]:
        footers = (
            reader.readFooter(
                conf, resolve_hadoop_path(spark, unquote(path))[1], skip_row_groups
            )
            for path in paths
        )
        geo_metadata = (
            footer.getFileMetaData().getKeyValueMetaData().get("geo")
            for footer in footers
        )
        return {
            _get_column_crs(json.loads(text or "{}"), geometry_field)
            for text in geo_metadata
        }

    batches = (
        files[start : start + _FOOTERS_PER_BATCH]
        for start in range(0, len(files), _FOOTERS_PER_BATCH)
    )
    return set().union(
        *run_concurrently(spark, *(partial(read_batch_crs, batch) for batch in batches))
    ) or {None}


def _get_column_crs(geo_metadata: dict, column: str) -> str | None:
    crs = (
        geo_metadata.get("columns", {})
        .get(column, {"crs": None})
        .get("crs", "OGC:CRS84")
    )
    if isinstance(crs, dict):
        return (
            "{authority}:{code}".format(**crs["id"])
            if "id" in crs
            else crs.get("name", "unnamed")
        )
    return crs and _normalize_crs(crs)


def _normalize_crs(crs_text: str) -> str:
    """Return ``EPSG:<code>`` if the text defines a supported CRS without a code; otherwise return it unchanged."""
    code = (
        None
        if re.search(_TRAILING_EPSG_PATTERN, crs_text, re.IGNORECASE)
        else defined_epsg(crs_text)
    )
    return f"EPSG:{code}" if code else crs_text
