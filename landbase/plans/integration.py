"""Jobs that integrate the registry with the monitoring platform and detect overlap between them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from landbase.config import (
    BASELINE_COLUMNS,
    LAND_SOURCES,
    PLATFORM,
    REGISTRY,
    LandSource,
    PlatformSource,
    RegistrySource,
)
from landbase.operators import identity, integration, overlay
from landbase.operators.conform import conform_columns, require_fields
from landbase.plans.inputs import Platform, Registry, HoldingUniverse
from landbase.sources.folders import resolve_output_folder, write_table, write_tables
from landbase.sources.geojson_files import write_geojson
from landbase.sources.tables import read_declarations, read_wells
from landbase.workspace import materialize


def platform_harmonised(
    spark: SparkSession,
    data_dir: str,
    platform: PlatformSource = PLATFORM,
    output_dir: str | None = None,
) -> DataFrame:
    """Map the platform's plots to the registry's schema and holding ids.

    Writes ``platform_harmonised``, so the snapshot stays available after the platform is retired.
    """
    plots = Platform(spark, data_dir, platform).harmonised()
    folder = resolve_output_folder(spark, output_dir, "platform_harmonised")
    return write_table(plots, folder, "platform_harmonised")


def platform_farm_register(
    spark: SparkSession,
    data_dir: str,
    platform: PlatformSource = PLATFORM,
    key_field: str | None = None,
    numeric_key: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the totals and seat per platform farm code, including farms without a tax number.

    ``key_field`` overrides the grouping key. Key values are left unchanged unless ``numeric_key``
    is set, which casts them to integers. Writes ``farm_register`` and ``plots_without_farm_code``.
    Nothing is written if a key or an area cannot be parsed.
    """
    reader = Platform(spark, data_dir, platform)
    require_fields(reader.requirements())
    mapping = asdict(platform.plot_fields) | {
        "farm_key": key_field or platform.plot_fields.farm_code
    }
    types = {"farm_key": "bigint"} if numeric_key else None
    keyed = conform_columns(reader.plot_table, mapping, clean_keys=False, types=types)
    plots = materialize(
        integration.harmonize_source(
            keyed, integration.build_crosswalk(reader.links), ["farm_key"]
        )
    )
    register = integration.build_farm_register(plots, "farm_key")
    written = write_tables(
        spark,
        resolve_output_folder(spark, output_dir, "platform_farm_register"),
        farm_register=register.withColumnRenamed("farm_key", "farm_code"),
        plots_without_farm_code=plots.where("farm_key IS NULL").drop("farm_key"),
    )
    return written["farm_register"]


def integrated_parcels(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Merge the parcels of all sources, keeping only the highest-priority source for each holding."""
    return HoldingUniverse(spark, data_dir, sources).parcels()


def integrated_baseline(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one deduplicated table of holdings, each with its totals, seat and source.

    ``sources`` are in priority order, and all their schemas are validated first. Writes
    ``integrated_baseline``, ``seats_geojson`` and, per platform, ``<name>_without_holding``.
    """
    universe = HoldingUniverse(spark, data_dir, sources)
    platforms = {
        source.name for source in sources if isinstance(source, PlatformSource)
    }
    source_parcels = {
        name: materialize(parcels) if name in platforms else parcels
        for name, parcels in universe.parcels_by_source.items()
    }
    baseline = integration.integrated_baseline(source_parcels).select(
        *BASELINE_COLUMNS, "seat_municipality", "source"
    )
    unmatched = {
        f"{name}_without_holding": source_parcels[name].where("holding_id IS NULL")
        for name in platforms
    }
    folder = resolve_output_folder(spark, output_dir, "integrated_baseline")
    written = write_tables(spark, folder, integrated_baseline=baseline, **unmatched)
    write_geojson(written["integrated_baseline"], folder)
    return written["integrated_baseline"]


def source_contribution(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Compute the holdings and farmed hectares that each source contributes, with their shares."""
    universe = HoldingUniverse(spark, data_dir, sources)
    return integration.source_contribution(universe.baseline(), universe.names)


def source_overlap(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    platform: PlatformSource = PLATFORM,
) -> DataFrame:
    """Compare the holdings present in both sources, showing the area that a union would double-count."""
    parcels = Registry(spark, data_dir, registry).parcels()
    plots = Platform(spark, data_dir, platform).parcels()
    return integration.compare_source_overlap(parcels, plots)


def double_counted_land(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    platform: PlatformSource = PLATFORM,
) -> DataFrame:
    """Count each platform-only holding's plots that lie on land already counted by the registry."""
    plots = (
        HoldingUniverse(spark, data_dir, (registry, platform))
        .parcels()
        .where(integration.is_from_source(platform.name))
    )
    reader = Registry(spark, data_dir, registry)
    return overlay.double_counted_land(plots, reader.records, reader.epsg)


def holding_universe(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    platform: PlatformSource = PLATFORM,
) -> DataFrame:
    """List all holdings, including livestock keepers and well owners, with the sources they appear in."""
    return integration.build_holding_universe(
        {
            registry.name: Registry(spark, data_dir, registry).bare_parcels(),
            platform.name: Platform(spark, data_dir, platform).parcels(),
            "livestock": read_declarations(spark, data_dir),
            "wells": read_wells(spark, data_dir).withColumnRenamed(
                "owner_id", "holding_id"
            ),
        }
    )


def holding_identity_clusters(
    spark: SparkSession, data_dir: str, platform: PlatformSource = PLATFORM
) -> DataFrame:
    """Cluster farm codes transitively connected by tax numbers or confirmed links, for manual review."""
    reader = Platform(spark, data_dir, platform)
    return identity.build_identity_clusters(reader.plots, reader.links)


def farmer_name_matches(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    platform: PlatformSource = PLATFORM,
) -> DataFrame:
    """Fuzzy-match farms to holdings by name to find possible duplicates that identifiers miss."""
    plots = Platform(spark, data_dir, platform).plots
    return identity.match_farmer_names(
        plots, Registry(spark, data_dir, registry).records
    )
