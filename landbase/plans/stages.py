"""Intermediate tables between the input layers and the baseline, for auditing how a value or seat was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landbase.config import REGISTRY, RegistrySource
from landbase.operators import seats, surface
from landbase.operators.surface import PARCEL_TYPES, SURFACE_COLUMNS
from landbase.plans.inputs import Registry
from landbase.workspace import materialize


def parcel_records(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return the baseline's parcel input, with canonical column names, cleaned keys and centroids."""
    return Registry(spark, data_dir, registry).located_records()


def subparcel_records(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return the baseline's land-cover input, including orphan rows, with each row's UAA."""
    reader = Registry(spark, data_dir, registry)
    return surface.with_eligible_area(
        surface.flag_eligible(reader.subparcels, reader.classes)
    )


def subparcel_eligibility(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Join each sub-parcel to its parcel record and flag whether it counts as UAA, for auditing areas."""
    reader = Registry(spark, data_dir, registry)
    joined = surface.join_subparcels(
        reader.records, reader.subparcels.drop("subparcel_id")
    )
    return surface.with_eligible_area(
        surface.flag_eligible(joined, reader.classes)
    ).select(
        "parcel_objectid",
        "sub_objectid",
        "parcel_id",
        "holding_id",
        "land_cover",
        "sub_area_ha",
        "is_uaa",
        "sub_uaa_ha",
    )


def parcel_surface(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return one row per parcel key, with the utilised agricultural area of its eligible sub-parcels."""
    return Registry(spark, data_dir, registry).parcels().select(*SURFACE_COLUMNS)


def holding_totals(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Compute each holding's areas, farmed share and counts, without the cost of seat selection."""
    return seats.compute_holding_totals(Registry(spark, data_dir, registry).parcels())


def holding_parish_ranking(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Rank the parishes where each holding has land by the dominant parish selection criteria."""
    parishes = seats.roll_up_holding_parishes(
        Registry(spark, data_dir, registry).parcels()
    )
    return seats.rank_within_holding(parishes, "parish", "parish_rank")


def dominant_parish(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return the parish where each holding has the most farmed area, with the holding's totals there."""
    parishes = seats.roll_up_holding_parishes(
        Registry(spark, data_dir, registry).parcels()
    )
    return seats.select_dominant_parish(parishes)


def seat_candidates(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Rank the parcels in each holding's dominant parish by the seat selection criteria."""
    candidates = _candidates(Registry(spark, data_dir, registry)).select(
        "holding_id",
        "parish",
        "parcel_id",
        "parcel_label",
        "uaa_ha",
        "area_ha",
        "lat",
        "lon",
    )
    return seats.rank_within_holding(candidates, "parcel_id", "seat_rank")


def seat_parcel(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    borrow: bool = True,
) -> DataFrame:
    """Return each holding's seat parcel, with its municipality, label, areas and position."""
    return seats.select_seat_parcel(
        _candidates(Registry(spark, data_dir, registry)), borrow
    )


def _candidates(reader: Registry) -> DataFrame:
    parcels = materialize(reader.parcels().select(*PARCEL_TYPES))
    dominant_parishes = seats.select_dominant_parish(
        seats.roll_up_holding_parishes(parcels)
    )
    return seats.seat_candidates(seats.attach_seat_parish(parcels, dominant_parishes))
