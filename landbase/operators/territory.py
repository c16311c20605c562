"""Aggregate land and holdings by parish and municipality. Names match exactly, and null forms its own group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from landbase.functions.columns import named, quoted
from landbase.functions.numbers import sum_counts, exact_sum, percent, ratio
from landbase.functions.sphere import distance_m
from landbase.operators.export import located_holdings
from landbase.operators.integration import is_from_source
from landbase.operators.ordering import OrderedGroups
from landbase.operators.seats import holding_baseline, summarize_by_place
from landbase.operators.skew import lookup_join
from landbase.workspace import materialize

SIZE_QUANTILES = {"p25_ha": 0.25, "median_ha": 0.5, "p75_ha": 0.75, "p90_ha": 0.9}


def territorial_rollup(parcels: DataFrame) -> DataFrame:
    """Compute parish, municipality and zone totals, attributing land to each parcel's location."""
    return roll_up_places(summarize_by_place(parcels, ["municipality", "parish"]))


def roll_up_places(summaries: DataFrame) -> DataFrame:
    """Compute the ``territorial_rollup`` result from per-holding summaries by municipality and parish."""
    sum_exprs = {
        "uaa_ha": exact_sum("uaa_ha"),
        "area_ha": exact_sum("area_ha"),
        **{
            name: sum_counts(name)
            for name in ("n_parcels", "n_subparcels", "n_uaa_subparcels")
        },
    }
    per_holding = summaries.select("municipality", "parish", "holding_id", *sum_exprs)
    # Spark's rollup returns no rows for empty input, so a placeholder row guarantees a zone total.
    placeholder = summaries.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS n_parcels"
    )
    level = "CASE grouping_id() WHEN 0 THEN 'parish' WHEN 1 THEN 'municipality' ELSE 'zone' END"
    return (
        per_holding.unionByName(placeholder, allowMissingColumns=True)
        .rollup("municipality", "parish")
        .agg(*named(level=level, **sum_exprs, n_holdings="count(DISTINCT holding_id)"))
        .where("n_parcels > 0 OR level = 'zone'")
        .select("level", "municipality", "parish", *sum_exprs, "n_holdings")
    )


def holding_fragmentation(parcels: DataFrame) -> DataFrame:
    """Count parcels, distinct parishes and distinct municipalities per holding and source."""
    parcel_counts = parcels.groupBy(
        "holding_id", "source", "parish", "municipality"
    ).count()
    return parcel_counts.groupBy("holding_id", "source").agg(
        *named(
            n_parcels="sum(count)",
            n_parishes="count(DISTINCT parish)",
            n_municipalities="count(DISTINCT municipality)",
        )
    )


def fragmentation_summary(holdings: DataFrame) -> DataFrame:
    """Return one row of ``n_parishes`` statistics for holdings with at least one parish."""
    return holdings.selectExpr("nullifzero(n_parishes) AS n_parishes").agg(
        *named(
            n_holdings="count(n_parishes)",
            mean_parishes="avg(n_parishes)",
            max_parishes="max(n_parishes)",
            single_parish_pct=percent("count_if(n_parishes = 1)", "count(n_parishes)"),
            n_without_parish="count_if(n_parishes IS NULL)",
        )
    )


def uaa_by_municipality_source(parcels: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Sum UAA by parcel municipality, with one column per source and a total."""
    by_source = {
        f"{name}_uaa_ha": exact_sum("uaa_ha", where=is_from_source(name))
        for name in sources
    }
    return parcels.groupBy("municipality").agg(
        *named(**by_source, total_uaa_ha=exact_sum("uaa_ha"))
    )


def holdings_by_municipality_source(
    baseline: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Count holdings by seat municipality, with one column per source and a total."""
    by_source = {
        f"{name}_holdings": f"count_if({is_from_source(name)})" for name in sources
    }
    grouped = baseline.groupBy(*named(municipality="seat_municipality"))
    return grouped.agg(*named(**by_source, total_holdings="count(*)"))


def compute_edition_indicators(
    rollup: DataFrame,
    contribution: DataFrame,
    fragmentation: DataFrame,
    sources: Sequence[str],
) -> DataFrame:
    """Build the report's indicator table from its supporting tables, so the figures stay consistent."""

    def unpivot_indicators(df: DataFrame, indicators: Mapping[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{quoted(name)}, double({expr})" for name, expr in indicators.items()
        )
        return df.selectExpr(
            f"stack({len(indicators)}, {stack_args}) AS (indicator, value)"
        )

    def max_where(column: str, condition: str) -> str:
        return f"max({column}) FILTER (WHERE {condition})"

    total_exprs = {
        "holdings": max_where("n_holdings", "level = 'zone'"),
        "uaa_ha": max_where("uaa_ha", "level = 'zone'"),
        "parcels": max_where("n_parcels", "level = 'zone'"),
        "subparcels": max_where("n_subparcels", "level = 'zone'"),
        "municipalities": "count(municipality) FILTER (WHERE level = 'municipality')",
    }
    source_exprs = {
        f"{name}_{share_col}": max_where(share_col, is_from_source(name))
        for share_col in ("holdings_pct", "uaa_pct")
        for name in sources
    }
    for name in sources[1:]:
        source_exprs[f"{name}_holdings"] = max_where("n_holdings", is_from_source(name))
        source_exprs[f"{name}_uaa_ha"] = max_where("uaa_ha", is_from_source(name))
    parish_exprs = {
        name: name for name in ("mean_parishes", "max_parishes", "single_parish_pct")
    }
    return (
        unpivot_indicators(rollup, total_exprs)
        .union(unpivot_indicators(contribution, source_exprs))
        .union(unpivot_indicators(fragmentation, parish_exprs))
    )


def compute_holding_size_distribution(baseline: DataFrame) -> DataFrame:
    """Compute exact quantiles and the Gini index of UAA per seat municipality and source.

    Both use the within-group rank of holdings with positive UAA, so no group has to fit in one partition.
    """
    group_keys = ["seat_municipality", "source"]
    holdings_with_uaa = baseline.where("uaa_ha > 0").select(
        *group_keys, "holding_id", "uaa_ha"
    )
    ranked = (
        OrderedGroups.of(holdings_with_uaa, group_keys, ["uaa_ha", "holding_id"])
        .numbered("rank")
        .sized("n")
        .rows()
    )

    def quantile(p: float) -> str:
        position = f"{p}D * (n - 1) + 1"
        lower = f"max(double(uaa_ha)) FILTER (WHERE rank = floor({position}))"
        upper = f"max(double(uaa_ha)) FILTER (WHERE rank = ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    gini_numerator = exact_sum("uaa_ha * (2 * rank - n - 1)")
    return ranked.groupBy(*group_keys).agg(
        *named(
            n_holdings="count(*)",
            n_under_1_ha="count_if(uaa_ha < 1)",
            **{name: quantile(p) for name, p in SIZE_QUANTILES.items()},
            gini=ratio(gini_numerator, f"count(*) * {exact_sum('uaa_ha')}"),
        )
    )


def largest_holdings(parcels: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` holdings by UAA in each municipality, flagging those whose seat is there."""
    parcels = materialize(
        parcels.select(
            "holding_id", "parcel_id", "parish", "municipality", "area_ha", "uaa_ha"
        )
    )
    holding_uaa = (
        parcels.where("municipality IS NOT NULL")
        .groupBy("municipality", "holding_id")
        .agg(*named(uaa_ha=exact_sum("uaa_ha"), n_parcels="count(*)"))
        .where("uaa_ha > 0")
    )
    totals = holding_uaa.groupBy("municipality").agg(
        *named(total_ha=exact_sum("uaa_ha"))
    )
    # Spark also applies the row_number limit before the shuffle, so only top-N candidates are shuffled.
    size_window = Window.partitionBy("municipality").orderBy(
        desc("uaa_ha"), "holding_id"
    )
    ranked = holding_uaa.withColumn("size_rank", row_number().over(size_window))
    largest = ranked.where(col("size_rank") <= top_n).join(totals, "municipality")
    seats = holding_baseline(parcels).select("holding_id", "seat_municipality")
    return lookup_join(largest, seats, ["holding_id"], "inner").select(
        "municipality",
        "size_rank",
        "holding_id",
        "uaa_ha",
        "n_parcels",
        *named(
            share_pct=percent("uaa_ha", "total_ha"),
            seated_here="seat_municipality <=> municipality",
        ),
    )


def compute_holding_dispersion(parcels: DataFrame, remote_m: float = 1000) -> DataFrame:
    """Compute parcel-to-seat distance statistics and the UAA beyond ``remote_m`` for each located holding."""
    parcels = materialize(
        parcels.select(
            "holding_id", "parcel_id", "parish", "area_ha", "uaa_ha", "lon", "lat"
        )
    )
    seats = located_holdings(holding_baseline(parcels)).select(
        "holding_id", *named(seat_lon="lon", seat_lat="lat")
    )
    parcels_with_seat = lookup_join(
        parcels.where("lon IS NOT NULL"), seats, ["holding_id"], "inner"
    )
    distance = distance_m("seat_lon", "seat_lat", "lon", "lat")
    weight = "if(uaa_ha > 0, double(uaa_ha), NULL)"
    return (
        parcels_with_seat.select("*", *named(metres=distance, weight=weight))
        .groupBy("holding_id")
        .agg(
            *named(
                n_located="count(*)",
                mean_distance_m="avg(metres)",
                max_distance_m="max(metres)",
                weighted_distance_m=ratio("sum(weight * metres)", "sum(weight)"),
                remote_uaa_ha=exact_sum("uaa_ha", where=f"metres > {remote_m}"),
            )
        )
    )
