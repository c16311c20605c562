"""Jobs that build the annual report on the integrated holdings and its individual tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landbase.config import LAND_SOURCES, LandSource
from landbase.operators import (
    clusters,
    density,
    diagnostics,
    integration,
    seats,
    territory,
)
from landbase.plans.inputs import Registry, HoldingUniverse
from landbase.sources.folders import resolve_output_folder, write_tables
from landbase.workspace import materialize, run_concurrently


def edition_report(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    output_dir: str | None = None,
) -> DataFrame:
    """Regenerate all report tables from a single read of the sources, and return the indicators.

    Parcels are pre-aggregated by source, holding and place, and the report is derived from that aggregate.
    Writes ``indicators``, ``territorial_totals``, ``uaa_by_municipality``, ``seat_density``,
    ``holdings_by_municipality`` and, per registry, ``<name>_unreviewed_classes``.
    """
    universe = HoldingUniverse(spark, data_dir, sources)
    names = universe.names
    parcels = integration.union_sources(universe.parcels_by_source).drop(
        "holding_name", "parcel_label"
    )
    folder = resolve_output_folder(spark, output_dir, "edition_report")
    write_outputs = partial(write_tables, spark, folder)
    place_totals, _ = run_concurrently(
        spark,
        lambda: materialize(
            seats.summarize_by_place(parcels, ["source", "municipality", "parish"])
        ),
        lambda: write_outputs(**_get_unreviewed_class_tables(universe)),
    )
    deduplicated = integration.union_by_priority(
        [place_totals.where(integration.is_from_source(name)) for name in names]
    )
    holdings = seats.build_best_source_baseline(
        seats.merge_summaries(place_totals, ["source", "parish"]), names
    )
    baseline, place_tables = run_concurrently(
        spark,
        lambda: materialize(
            holdings.select(
                "source", "uaa_ha", "n_parishes", "seat_municipality", "lon", "lat"
            )
        ),
        lambda: write_outputs(
            territorial_totals=territory.roll_up_places(deduplicated),
            uaa_by_municipality=territory.uaa_by_municipality_source(
                deduplicated, names
            ),
        ),
    )
    holding_tables = write_outputs(
        holdings_by_municipality=territory.holdings_by_municipality_source(
            baseline, names
        ),
        seat_density=density.seat_density(baseline, names[1:]),
        indicators=territory.compute_edition_indicators(
            place_tables["territorial_totals"],
            integration.source_contribution(baseline, names),
            territory.fragmentation_summary(baseline),
            names,
        ),
    )
    return holding_tables["indicators"]


def territorial_rollup(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Roll up areas and parcel, sub-parcel and holding counts to parish, municipality and zone level."""
    return territory.territorial_rollup(
        HoldingUniverse(spark, data_dir, sources).parcels()
    )


def holding_fragmentation(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Measure each holding's fragmentation by the parishes and municipalities its parcels span."""
    universe = HoldingUniverse(spark, data_dir, sources)
    fragmentation = territory.holding_fragmentation(
        integration.union_sources(universe.parcels_by_source)
    )
    return integration.keep_best_source(fragmentation, universe.names)


def fragmentation_summary(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Return one row with the mean and maximum parishes per holding and the share of single-parish holdings."""
    return territory.fragmentation_summary(
        HoldingUniverse(spark, data_dir, sources).baseline()
    )


def uaa_by_municipality_source(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Sum farmed area by parcel municipality, with one column per source."""
    universe = HoldingUniverse(spark, data_dir, sources)
    return territory.uaa_by_municipality_source(universe.parcels(), universe.names)


def holdings_by_municipality_source(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Count holdings by seat municipality, with one column per source."""
    universe = HoldingUniverse(spark, data_dir, sources)
    return territory.holdings_by_municipality_source(
        universe.baseline(), universe.names
    )


def holding_size_distribution(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Compute the farm size distribution and land concentration per seat municipality and source."""
    return territory.compute_holding_size_distribution(
        HoldingUniverse(spark, data_dir, sources).baseline()
    )


def largest_holdings(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    top: int = 10,
) -> DataFrame:
    """Return the top holdings by farmed area in each municipality, to prioritise inspections."""
    return territory.largest_holdings(
        HoldingUniverse(spark, data_dir, sources).parcels(), top
    )


def holding_dispersion(
    spark: SparkSession, data_dir: str, sources: Sequence[LandSource] = LAND_SOURCES
) -> DataFrame:
    """Measure the distance from each holding's seat to its parcels, which affects manure transport."""
    return territory.compute_holding_dispersion(
        HoldingUniverse(spark, data_dir, sources).parcels()
    )


def seat_density(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    cell_degrees: float = 0.005,
    late_shapes: bool = False,
) -> DataFrame:
    """Aggregate seats and their farmed area on a regular longitude/latitude grid.

    With ``late_shapes``, only seat geometries are reprojected, which is faster when geometries have many vertices.
    """
    universe = HoldingUniverse(spark, data_dir, sources)
    return density.seat_density(
        universe.baseline(late_shapes), universe.names[1:], cell_degrees
    )


def seat_heatmap(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    bandwidth_m: float = 300,
) -> DataFrame:
    """Compute a kernel density estimate of the seats, in holdings per square kilometre."""
    return density.seat_heatmap(
        HoldingUniverse(spark, data_dir, sources).baseline(), bandwidth_m
    )


def seat_clusters(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    radius_m: float = 150,
    min_neighbours: int = 5,
) -> DataFrame:
    """Find density-based seat clusters of arbitrary shape, as hotspots for monitoring and field campaigns."""
    baseline = HoldingUniverse(spark, data_dir, sources).baseline()
    return clusters.cluster_seats(baseline, radius_m, min_neighbours)


def _get_unreviewed_class_tables(universe: HoldingUniverse) -> dict[str, DataFrame]:
    registries = (reader for reader in universe.opened if isinstance(reader, Registry))
    return {
        f"{r.source.name}_unreviewed_classes": diagnostics.summarize_unreviewed_classes(
            r.subparcels, r.classes
        )
        for r in registries
    }
