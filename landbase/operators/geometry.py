"""Layer-level geometry operations: reprojection, centroids, validation, and vertex and edge extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    when,
)

from landbase.functions.columns import named
from landbase.functions.faults import find_geometry_errors
from landbase.functions.numbers import is_finite
from landbase.functions.projection import CoordinateSystem
from landbase.functions.shapes import centroid, reproject
from landbase.operators.conform import round_measures


def reproject_parcels(layer: DataFrame, crs: CoordinateSystem) -> DataFrame:
    """Reproject ``geom`` from ``crs`` to WGS84."""
    return layer.withColumn("geom", reproject("geom", crs))


def reproject_from_declared_crs(
    layer: DataFrame, allowed_codes: Sequence[int]
) -> DataFrame:
    """Keep rows with an allowed ``epsg`` code and reproject ``geom`` from that CRS to WGS84."""
    epsg = col("epsg")
    reprojected = [
        reproject(when(epsg == code, col("geom")), code) for code in allowed_codes
    ]
    return layer.where(epsg.isin(*allowed_codes)).withColumn(
        "geom", coalesce(*reprojected)
    )


def parcel_centroids(layer: DataFrame, crs: CoordinateSystem) -> DataFrame:
    """Replace ``geom`` with the ``lon`` and ``lat`` of its WGS84 centroid, rounded to six decimals."""
    with_centroid = layer.withColumn("centre", centroid("geom", crs)).select(
        "*", "centre.*"
    )
    return round_measures(with_centroid.drop("geom", "centre"), {"lon": 6, "lat": 6})


def with_part_counts(layer: DataFrame) -> DataFrame:
    """Add ``n_polygons``, ``n_rings`` and ``n_vertices``; all are 0 for a null geometry."""
    rings = "flatten(array_compact(geom))"
    parts = {
        "n_polygons": "geom",
        "n_rings": rings,
        "n_vertices": f"flatten(array_compact({rings}))",
    }
    return layer.withColumns(
        {
            name: F.expr(f"zeroifnull(array_size({expr}))")
            for name, expr in parts.items()
        }
    )


def find_geometry_faults(layer: DataFrame, name: str, id_column: str) -> DataFrame:
    """Return one row per feature and geometry error, tagged with the layer name."""
    errors = explode(find_geometry_errors("geom"))
    return layer.select(*named(layer=lit(name), feature_id=id_column, fault=errors))


def nullify_invalid_geometries(layer: DataFrame) -> DataFrame:
    """Set ``geom`` to null where it fails validation."""
    return layer.withColumn(
        "geom", when(array_size(find_geometry_errors("geom")) == 0, col("geom"))
    )


def explode_vertices(layer: DataFrame) -> DataFrame:
    """Explode ``geom`` into one row per ``vertex``, with zero-based polygon, ring and vertex indexes."""
    passthrough_columns = layer.drop("geom").columns
    levels = (("polygon", "geom"), ("ring", "polygon"), ("vertex", "ring"))
    for child, parent in levels:
        layer = layer.select(
            *passthrough_columns, posexplode(parent).alias(f"{child}_no", child)
        )
        passthrough_columns.append(f"{child}_no")
    return layer


def explode_edges(layer: DataFrame) -> DataFrame:
    """Explode ``geom`` into one row per edge, whose ``start`` and ``end`` are consecutive, distinct and finite."""
    passthrough_columns = layer.drop("geom").columns
    polygons = layer.select(*passthrough_columns, explode("geom").alias("polygon"))
    rings = polygons.select(*passthrough_columns, explode("polygon").alias("ring"))
    vertices = rings.select("*", posexplode("ring").alias("place", "vertex"))
    endpoints = {"start": "vertex", "end": "get(ring, place + 1)"}
    # Adding 0.0 normalises -0.0 to 0.0, so equal points have the same hash.
    points = {
        name: f"struct(get({v}, 0) + 0D AS x, get({v}, 1) + 0D AS y)"
        for name, v in endpoints.items()
    }
    is_edge = " AND ".join(
        [
            "start != `end`",
            *(is_finite(f"`{e}`.{axis}") for e in endpoints for axis in "xy"),
        ]
    )
    return vertices.select(*passthrough_columns, *named(**points)).where(is_edge)
