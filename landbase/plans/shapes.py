"""Spatial jobs on parcel and greenhouse geometries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, to_json, when

from landbase.config import REGISTRY, RegistrySource
from landbase.functions.columns import make_struct
from landbase.operators import (
    area_grid,
    blocks,
    geometry,
    outlines,
    overlay,
    parishes,
    stated_places,
)
from landbase.plans.inputs import Registry
from landbase.sources.coordinate_systems import CoordinateSystemError
from landbase.sources.tables import read_greenhouses


def parcel_centroids(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return the centroid of each parcel record's geometry after reprojection to WGS84."""
    return (
        Registry(spark, data_dir, registry)
        .located_records()
        .select("objectid", "lon", "lat")
    )


def reproject_parcels(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return each parcel record's geometry as a WGS84 GeoJSON string, for use in web maps."""
    reader = Registry(spark, data_dir, registry)
    reprojected = geometry.reproject_parcels(reader.records, reader.epsg)
    return reprojected.select(
        "objectid", "parcel_id", "holding_id", _geom_to_geojson().alias("geometry")
    )


def geometry_faults(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Find missing or invalid parcel and greenhouse geometries, which distort seat positions and overlays."""
    records = Registry(spark, data_dir, registry).records
    greenhouses = read_greenhouses(spark, data_dir)
    return geometry.find_geometry_faults(
        records, registry.parcel_layer, "objectid"
    ).union(geometry.find_geometry_faults(greenhouses, "greenhouses", "greenhouse_id"))


def parcel_overlaps(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Find pairs of distinct parcels that overlap by more than one square metre."""
    return overlay.find_parcel_overlaps(
        Registry(spark, data_dir, registry).metric_records()
    )


def greenhouse_overlay(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Match each mapped greenhouse to its parcel and holding, and check whether its crops are registered."""
    reader = Registry(spark, data_dir, registry)
    if reader.epsg != registry.epsg:
        raise CoordinateSystemError(
            f"The parcels are in EPSG:{reader.epsg}, the greenhouses in EPSG:{registry.epsg}"
        )
    return overlay.overlay_greenhouses(
        read_greenhouses(spark, data_dir),
        reader.metric_records(),
        reader.subparcels,
        reader.classes,
    )


def contiguous_land_blocks(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Group each holding's adjacent parcels into contiguous blocks, a finer measure of fragmentation."""
    return blocks.find_contiguous_land_blocks(
        Registry(spark, data_dir, registry).records
    )


def holding_outlines(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Dissolve each holding's parcels into a WGS84 GeoJSON outline, with one row per connected part.

    Every holding has at least one row, with a count of its records that have no usable geometry.
    """
    reader = Registry(spark, data_dir, registry)
    reprojected = geometry.reproject_parcels(
        outlines.build_holding_outlines(reader.metric_records()), reader.epsg
    )
    return reprojected.withColumn("outline", _geom_to_geojson()).drop("geom")


def missing_parish_proposals(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Propose a parish for each parcel that lacks one, by vote of its five nearest neighbours within 500 m."""
    return parishes.propose_missing_parishes(
        Registry(spark, data_dir, registry).bare_parcels()
    )


def stated_place_check(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Validate each record's parish and municipality against those of adjacent parcels.

    Flags misspelt or misassigned names, which shift seats and inflate fragmentation, and proposes corrections.
    """
    return stated_places.validate_stated_places(
        Registry(spark, data_dir, registry).records
    )


def farmed_area_grid(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    cell_m: float = 250.0,
) -> DataFrame:
    """Apportion each parcel's UAA among the grid cells that its geometry covers."""
    reader = Registry(spark, data_dir, registry)
    return area_grid.build_farmed_area_grid(
        reader.parcels(), reader.metric_records(), cell_m
    )


def _geom_to_geojson() -> Column:
    multipolygon = to_json(make_struct(type=lit("MultiPolygon"), coordinates="geom"))
    return when(isnotnull("geom"), multipolygon)
