"""Writing a layer in the forms that GIS programs read, each with its coordinate system declared."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, format_string, lit, struct, to_json

from landbase.functions.shape_formats import to_geojson, to_wkb, to_wkt
from landbase.functions.shapes import reproject
from landbase.sources.coordinate_systems import write_projection_file
from landbase.sources.csv_files import CSV_DIALECT
from landbase.sources.folders import join_path
from landbase.sources.geojson_files import CRS_NAME
from landbase.workspace import materialize_as_table

_CRS_MEMBER = json.dumps({"type": "name", "properties": {"name": CRS_NAME}})
_COLLECTION_HEADER = f'{{\n  "type": "FeatureCollection",\n  "crs": {_CRS_MEMBER},\n  "features": ['.encode()
_FEATURE_TEMPLATE = (
    '{\n      "type": "Feature",\n      "properties": %s,\n      "geometry": %s\n    }'
)
_COLLECTION_FOOTER = b"\n  ]\n}"


def write_csv_wkt(layer: DataFrame, folder: str, name: str, epsg: int) -> None:
    """Write ``<name>.csv`` with ``geom`` as well-known text, and ``<name>.prj``. An earlier export is an error."""
    writer = layer.withColumn("geom", to_wkt("geom")).write.options(**CSV_DIALECT)
    writer.csv(join_path(folder, f"{name}.csv"), emptyValue="", lineSep="\n")
    write_projection_file(layer.sparkSession, folder, name, epsg)


def write_parquet_wkb(layer: DataFrame, folder: str, name: str, epsg: int) -> None:
    """Write ``<name>.parquet`` with ``geom`` as well-known binary, and ``<name>.prj``."""
    layer.withColumn("geom", to_wkb("geom")).write.parquet(
        join_path(folder, f"{name}.parquet")
    )
    write_projection_file(layer.sparkSession, folder, name, epsg)


def write_collections(
    layer: DataFrame, folder: str, name: str, epsg: int, bytes_per_file: int = 256 << 20
) -> None:
    """Write ``<name>.geojson``: indented FeatureCollections with the shapes converted from ``epsg`` to WGS84.

    Each task streams its own features into files, so nothing is shuffled and no collection is held in memory.
    A file has at most as many features as fill ``bytes_per_file`` at their mean size.
    """
    properties = to_json(struct("*").dropFields("geom"), {"ignoreNullFields": "false"})
    geometry = coalesce(to_geojson("geom", margin=6), lit("null"))
    in_degrees = layer.withColumn("geom", reproject("geom", epsg))
    features = materialize_as_table(
        in_degrees.select(
            format_string(_FEATURE_TEMPLATE, properties, geometry).alias("text")
        )
    )
    mean_bytes = features.selectExpr("coalesce(avg(octet_length(text)), 1)").first()[0]
    n_per_file = max(int(bytes_per_file / mean_bytes), 1)
    framed = features.mapInArrow(
        partial(_add_header_and_footer, n_per_file=n_per_file), "text string"
    )
    framed.write.option("maxRecordsPerFile", n_per_file).text(
        join_path(folder, f"{name}.geojson")
    )


def _add_header_and_footer(
    batches: Iterator[pa.RecordBatch], n_per_file: int
) -> Iterator[pa.RecordBatch]:
    """A row per feature. The first of each file also has the head of the collection, and the last its tail."""
    n_listed, rows = 0, []
    for batch in batches:
        for feature in (
            batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ):
            if n_listed == n_per_file:
                rows[-1] += _COLLECTION_FOOTER
                n_listed = 0
            rows.append(
                (b"  , " if n_listed else _COLLECTION_HEADER + b"\n    ") + feature
            )
            n_listed += 1
        # The last row waits until it is known whether its file ends there.
        yield _to_text_batch(rows[:-1])
        rows = rows[-1:]
    # The first task writes a file even if it has no features.
    if rows or TaskContext.get().partitionId() == 0:
        yield _to_text_batch(
            [(rows[0] if rows else _COLLECTION_HEADER) + _COLLECTION_FOOTER]
        )


def _to_text_batch(rows: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"text": pa.array(rows, pa.binary()).view(pa.string())})


EXPORT_WRITERS = {
    "csv_wkt": write_csv_wkt,
    "parquet_wkb": write_parquet_wkb,
    "geojson": write_collections,
}
