"""Jobs that relate wells and nitrate levels to farms and livestock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landbase.config import LAND_SOURCES, REGISTRY, LandSource, RegistrySource
from landbase.operators import exposure, groundwater, livestock
from landbase.plans.inputs import Editions, Registry, HoldingUniverse
from landbase.sources.tables import SAMPLES_FEED, read_declarations, read_wells


def nearest_well(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Find the nearest well to each holding's seat, linking every farm to a monitoring point."""
    baseline = HoldingUniverse(spark, data_dir, sources).baseline()
    return groundwater.find_nearest_well(baseline, read_wells(spark, data_dir))


def wells_in_parcels(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Join each well to the registered parcel containing it, and flag whether the well's owner holds that parcel."""
    layers = Registry(spark, data_dir, registry)
    return groundwater.join_wells_to_parcels(
        read_wells(spark, data_dir), layers.records, layers.epsg
    )


def well_pressure(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    radius_m: float = 500,
) -> DataFrame:
    """Return each well's nitrate level with the parcels, holdings and farmed area within ``radius_m``."""
    universe = HoldingUniverse(spark, data_dir, sources)
    wells = read_wells(spark, data_dir)
    valid_samples = groundwater.get_valid_samples(
        SAMPLES_FEED.read(spark, data_dir), wells
    )
    return groundwater.well_pressure(
        wells, valid_samples, universe.parcels(), universe.names[1:], radius_m
    )


def holding_nitrate_exposure(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    radius_m: float = 500,
) -> DataFrame:
    """Estimate the farmed area where groundwater nitrate exceeds the limit, per holding and year, from nearby wells."""
    wells = read_wells(spark, data_dir)
    valid_samples = groundwater.get_valid_samples(
        SAMPLES_FEED.read(spark, data_dir), wells
    )
    return exposure.compute_holding_nitrate_exposure(
        HoldingUniverse(spark, data_dir, sources).parcels(),
        wells,
        valid_samples,
        radius_m,
    )


def well_nitrate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's latest nitrate level, its exceedances and a yearly trend robust to outliers."""
    valid_samples = groundwater.get_valid_samples(
        SAMPLES_FEED.read(spark, data_dir), read_wells(spark, data_dir)
    )
    return groundwater.compute_nitrate_trend(valid_samples)


def livestock_density(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Compute livestock totals and density per farmed hectare, by the keeper's seat parish and year."""
    herds = livestock.compute_yearly_herds(read_declarations(spark, data_dir))
    baseline = HoldingUniverse(spark, data_dir, sources).baseline()
    return livestock.livestock_density(herds, baseline)


def pressure_nitrate_series(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Build a yearly time series of nitrate levels, holdings, farmed area and livestock per municipality."""
    parcels = Editions(Registry(spark, data_dir, registry)).parcels()
    herds = livestock.compute_yearly_herds(read_declarations(spark, data_dir))
    wells = read_wells(spark, data_dir)
    valid_samples = groundwater.get_valid_samples(
        SAMPLES_FEED.read(spark, data_dir), wells
    )
    return groundwater.build_pressure_nitrate_series(
        parcels, herds, wells, valid_samples
    )
