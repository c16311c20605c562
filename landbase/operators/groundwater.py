"""Groundwater nitrate metrics and agricultural pressure around wells.

*Wells* have ``well_id``, ``owner_id`` and coordinates. *Samples* have ``sample_id``, ``well_id``,
``sampled_at`` and ``nitrate_mg_l``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from landbase.functions.columns import to_column_map, named
from landbase.functions.dates import utc_year
from landbase.functions.numbers import sum_counts, exact_sum, is_finite, snap_to_zero
from landbase.functions.projection import CoordinateSystem
from landbase.functions.sphere import IS_VALID_POSITION
from landbase.operators.editions import (
    previous_year_value,
    build_edition_holdings,
    edition_series,
)
from landbase.operators.export import located_holdings
from landbase.operators.integration import is_from_source
from landbase.operators.nearest import find_nearest_sites
from landbase.operators.ordering import OrderedGroups
from landbase.operators.overlay import join_points_to_shapes
from landbase.operators.skew import lookup_join
from landbase.operators.surroundings import aggregate_within_radius
from landbase.workspace import materialize, materialize_all

NITRATE_LIMIT_MG_L = 50.0

_TYPICAL_WELL_DISTANCE_M = 600


def filter_located_wells(wells: DataFrame) -> DataFrame:
    """Keep wells with valid coordinates."""
    return wells.where(IS_VALID_POSITION)


def sample_fault_reason() -> Column:
    """Return the rejection reason for a missing timestamp or invalid nitrate value, otherwise null."""
    is_invalid_value = expr(
        f"({is_finite('nitrate_mg_l')} AND nitrate_mg_l >= 0) IS NOT TRUE"
    )
    return when(isnull("sampled_at"), "no_time").when(is_invalid_value, "bad_value")


def validate_samples(samples: DataFrame, wells: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each sample's rejection reason, or null if it is valid."""
    known_wells = wells.select("well_id", lit(True).alias("is_known"))
    fault = when(isnull("is_known"), "unknown_well").otherwise(sample_fault_reason())
    return (
        lookup_join(samples, known_wells, ["well_id"])
        .withColumn("fault", fault)
        .drop("is_known")
    )


def get_valid_samples(samples: DataFrame, wells: DataFrame) -> DataFrame:
    """Deduplicate samples and keep those with a known well, a timestamp and a valid nitrate value."""
    deduplicated = samples.select(
        "sample_id", "well_id", "sampled_at", "nitrate_mg_l"
    ).distinct()
    return validate_samples(deduplicated, wells).where(isnull("fault")).drop("fault")


def mean_nitrate(valid_samples: DataFrame) -> DataFrame:
    """Compute ``n_samples`` and ``mean_nitrate`` per sampled well across all years."""
    return valid_samples.groupBy("well_id").agg(
        *named(n_samples="count(*)", mean_nitrate="avg(nitrate_mg_l)")
    )


def with_well_indicators(
    holdings: DataFrame, wells: DataFrame, valid_samples: DataFrame
) -> DataFrame:
    """Add the 0/1 flags ``has_well`` and ``over_limit`` (any owned well's latest sample exceeds the limit)."""
    latest = valid_samples.groupBy("well_id").agg(
        *named(nitrate_mg_l="max_by(nitrate_mg_l, struct(sampled_at, sample_id))")
    )
    owned_wells = wells.select("well_id", col("owner_id").alias("holding_id")).join(
        latest, "well_id", "left"
    )
    exceedance_counts = owned_wells.groupBy("holding_id").agg(
        count_if(_exceeds_limit()).alias("n_over")
    )
    flags = to_column_map(
        has_well="int(n_over IS NOT NULL)", over_limit="int(n_over > 0 IS TRUE)"
    )
    return (
        holdings.join(exceedance_counts, "holding_id", "left")
        .withColumns(flags)
        .drop("n_over")
    )


def compute_yearly_means(valid_samples: DataFrame) -> DataFrame:
    """Compute the ``mean`` nitrate, sample count and exceedance count per well and UTC ``year``."""
    return valid_samples.groupBy("well_id", utc_year("sampled_at").alias("year")).agg(
        *named(
            mean="avg(nitrate_mg_l)",
            n_samples="count(*)",
            n_over_limit=count_if(_exceeds_limit()),
        )
    )


def compute_nitrate_trend(valid_samples: DataFrame) -> DataFrame:
    """Compute each well's latest yearly mean, exceedance count and Theil-Sen slope of yearly means."""
    well_stats = (
        compute_yearly_means(valid_samples)
        .groupBy("well_id")
        .agg(
            *named(
                n_samples="sum(n_samples)",
                n_over_limit="sum(n_over_limit)",
                # One element per calendar year regardless of sample count, sorted latest first.
                years="sort_array(collect_list(struct(year, mean)), false)",
            )
        )
    )
    slopes = """
        sort_array(flatten(transform(years, (early, n_later) ->
            transform(slice(years, 1, n_later), late -> (late.mean - early.mean) / (late.year - early.year))
        )))"""
    median = "(slopes[int((size(slopes) - 1) / 2)] + slopes[int(size(slopes) / 2)]) / 2"
    return well_stats.withColumns(to_column_map(slopes=slopes)).select(
        "well_id",
        "n_samples",
        "n_over_limit",
        *named(
            n_years="size(years)",
            latest_year="years[0].year",
            latest_mean="years[0].mean",
            trend_per_year=f"if(size(years) >= 3, {snap_to_zero(median)}, NULL)",
        ),
    )


def find_nitrate_episodes(valid_samples: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive samples over the limit; a run is open if no sample follows it.

    Uses gaps and islands: ordered newest first, samples in a run share the same running count of compliant samples.
    """
    newest_first = [-unix_micros("sampled_at"), bitwise_not("sample_id")]
    ordered_samples = OrderedGroups.of(valid_samples, ["well_id"], newest_first)
    exceedances = (
        ordered_samples.running_count("n_good_since", ~_exceeds_limit())
        .rows()
        .where(_exceeds_limit())
    )
    runs = exceedances.groupBy("well_id", "n_good_since").agg(
        *named(
            first_sample_id=F.min(struct("sampled_at", "sample_id")).sample_id,
            started_at="min(sampled_at)",
            ended_at="max(sampled_at)",
            n_samples="count(*)",
            peak_mg_l="max(nitrate_mg_l)",
            is_open=col("n_good_since") == 0,
        )
    )
    return runs.where(col("n_samples") >= 2).drop("n_good_since")


def find_nearest_well(baseline: DataFrame, wells: DataFrame) -> DataFrame:
    """Find the nearest well to each located holding seat, at any distance; ties within 1 mm go to the smallest id."""
    seats = materialize(located_holdings(baseline).select("holding_id", "lon", "lat"))
    sites = filter_located_wells(wells).select("well_id", "owner_id", "lon", "lat")
    candidates = find_nearest_sites(
        seats, "holding_id", sites, "well_id", [_TYPICAL_WELL_DISTANCE_M, math.inf]
    )
    nearest_well = F.min(struct("well_id", "distance_m", "owner_id")).alias("well")
    return seats.join(
        candidates.groupBy("holding_id").agg(nearest_well), "holding_id", "left"
    ).select(
        "holding_id",
        "well.well_id",
        "well.distance_m",
        when(isnotnull("well"), equal_null("well.owner_id", "holding_id")).alias(
            "own_well"
        ),
    )


def join_wells_to_parcels(
    wells: DataFrame, records: DataFrame, crs: CoordinateSystem
) -> DataFrame:
    """Left join each well to every parcel record whose geometry contains it."""
    shapes = records.select("objectid", "parcel_id", "holding_id", "geom")
    matches = join_points_to_shapes(filter_located_wells(wells), shapes, crs)
    own_land = (col("owner_id") == col("holding_id")).alias("own_land")
    joined = lookup_join(wells, matches, ["lon", "lat"])
    return joined.select("well_id", "objectid", "parcel_id", "holding_id", own_land)


def well_pressure(
    wells: DataFrame,
    valid_samples: DataFrame,
    parcels: DataFrame,
    reported_sources: list[str],
    radius_m: float = 500,
) -> DataFrame:
    """Compute each located well's mean nitrate and the parcel count, holding count and UAA within the radius."""
    wells = filter_located_wells(wells)
    located_parcels = parcels.where("lon IS NOT NULL").select(
        "holding_id", "source", "uaa_ha", "lon", "lat"
    )
    well_positions, located_parcels = materialize_all(
        wells.select("lon", "lat").distinct(), located_parcels
    )
    metrics = {
        "n_parcels": "count(*)",
        "n_holdings": "count(DISTINCT if(is_new, holding_id, NULL))",
        "uaa_ha": exact_sum("uaa_ha"),
        **{
            f"{name}_uaa_ha": exact_sum("uaa_ha", where=is_from_source(name))
            for name in reported_sources
        },
    }
    partial_aggregates = aggregate_within_radius(
        well_positions, located_parcels, radius_m, metrics, owner="holding_id"
    )
    sums = {
        name: exact_sum(name) if name.endswith("_ha") else sum_counts(name)
        for name in metrics
    }
    pressure = partial_aggregates.groupBy("lon", "lat").agg(*named(**sums))
    totals = (zeroifnull(name).alias(name) for name in (*metrics, "n_samples"))
    return (
        lookup_join(wells, pressure, ["lon", "lat"])
        .join(mean_nitrate(valid_samples), "well_id", "left")
        .select("well_id", *totals, "mean_nitrate")
    )


def build_pressure_nitrate_series(
    edition_parcels: DataFrame,
    herds: DataFrame,
    wells: DataFrame,
    valid_samples: DataFrame,
) -> DataFrame:
    """Aggregate holdings, UAA, livestock and nitrate by edition and municipality, weighting wells equally."""
    keys = ["edition", "municipality"]
    edition_parcels = materialize(edition_parcels)
    land_totals = edition_series(edition_parcels.where("municipality IS NOT NULL"))

    seats = build_edition_holdings(edition_parcels).withColumnRenamed(
        "seat_municipality", "municipality"
    )
    herds_with_seat = herds.withColumnRenamed("ref_year", "edition").join(
        seats, ["edition", "holding_id"]
    )
    livestock = herds_with_seat.groupBy(*keys).agg(
        F.sum("livestock_units").alias("livestock_units")
    )

    change = f"mean - {previous_year_value('mean', 'well_id', 'year')}"
    means = (
        compute_yearly_means(valid_samples)
        .withColumns(to_column_map(change=change))
        .withColumnRenamed("year", "edition")
    )
    nitrate = (
        means.join(wells, "well_id")
        .groupBy(*keys)
        .agg(
            *named(
                n_wells="count(*)",
                mean_nitrate="avg(mean)",
                nitrate_change=snap_to_zero("avg(change)"),
            )
        )
    )
    return (
        land_totals.join(livestock, keys, "left")
        .join(nitrate, keys, "left")
        .select(
            *keys,
            "n_holdings",
            "uaa_ha",
            *(zeroifnull(name).alias(name) for name in ("livestock_units", "n_wells")),
            "mean_nitrate",
            "nitrate_change",
        )
    )


def _exceeds_limit() -> Column:
    return col("nitrate_mg_l") > NITRATE_LIMIT_MG_L
