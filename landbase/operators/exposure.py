"""Interpolate well nitrate measurements onto the surrounding land by inverse distance weighting (IDW)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import exact_sum, ratio
from landbase.operators.cubes import POSITION_COLUMNS
from landbase.operators.groundwater import (
    NITRATE_LIMIT_MG_L,
    filter_located_wells,
    compute_yearly_means,
)
from landbase.operators.skew import lookup_join
from landbase.operators.surroundings import join_within_radius
from landbase.workspace import materialize, materialize_all

# Clamp distances to this minimum so that a well at the target point does not get infinite weight.
_MIN_DISTANCE_M = 1.0

# Floating-point tolerance: a mean of values that all equal the limit may exceed it by this much.
_TOLERANCE_MG_L = 1e-9


def interpolate_nitrate(
    points: DataFrame, wells: DataFrame, valid_samples: DataFrame, radius_m: float
) -> DataFrame:
    """Return an ``estimate`` per distinct point and ``sample_year`` from the yearly means of wells in the radius.

    Wells are weighted by inverse squared distance. Co-located wells and all their years are collected into one row,
    so each distance is computed once. Wells are the probe side of the join because points far outnumber them:
    each point is shuffled once, and all its wells are matched in the same task.
    """
    by_position_year = (
        compute_yearly_means(valid_samples)
        .join(filter_located_wells(wells), "well_id")
        .groupBy(*POSITION_COLUMNS, "year")
    )
    by_position = by_position_year.agg(
        *named(n_wells="count(*)", summed_means="sum(mean)")
    ).groupBy(*POSITION_COLUMNS)
    well_series = by_position.agg(
        *named(years="collect_list(struct(year AS sample_year, n_wells, summed_means))")
    )
    well_series, targets = materialize_all(
        well_series, points.select(*POSITION_COLUMNS).distinct()
    )
    targets = targets.withColumns(to_column_map(spot_lon="lon", spot_lat="lat"))
    pairs = join_within_radius(well_series, targets, radius_m, merge_tasks=False)
    weight = f"pow(greatest(distance_m, {_MIN_DISTANCE_M}D), -2)"
    weighted = pairs.select(
        "point_cube",
        *named(lon="spot_lon", lat="spot_lat", weight=weight),
        inline("years"),
    )
    estimate = "sum(weight * summed_means) / sum(weight * n_wells)"
    return (
        weighted.groupBy("point_cube", *POSITION_COLUMNS, "sample_year")
        .agg(*named(estimate=estimate))
        .drop("point_cube")
    )


def compute_holding_nitrate_exposure(
    parcels: DataFrame, wells: DataFrame, valid_samples: DataFrame, radius_m: float
) -> DataFrame:
    """Aggregate nitrate exposure per year and holding.

    Returns the parcel count and UAA that have an estimate, the UAA over the limit, and the maximum and mean
    concentration. The mean is weighted by UAA over parcels with positive UAA, and is null if there are none.
    """
    located_parcels = materialize(
        parcels.where("lon IS NOT NULL").select(
            "holding_id", "uaa_ha", *POSITION_COLUMNS
        )
    )
    parcel_estimates = lookup_join(
        located_parcels,
        interpolate_nitrate(located_parcels, wells, valid_samples, radius_m),
        POSITION_COLUMNS,
        "inner",
    )
    has_uaa = "uaa_ha > 0"
    return parcel_estimates.groupBy("sample_year", "holding_id").agg(
        *named(
            n_estimated="count(*)",
            estimated_uaa_ha=exact_sum("uaa_ha"),
            over_limit_uaa_ha=exact_sum(
                "uaa_ha", where=f"estimate - {NITRATE_LIMIT_MG_L}D > {_TOLERANCE_MG_L}"
            ),
            max_mg_l="max(estimate)",
            mean_mg_l=ratio(
                f"sum(uaa_ha * estimate) FILTER (WHERE {has_uaa})",
                exact_sum("uaa_ha", has_uaa),
            ),
        )
    )
