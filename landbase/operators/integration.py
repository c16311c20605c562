"""Integrate overlapping sources into a single set of holdings.

Sources are passed as a mapping from name to parcels, highest priority first. Holdings are matched on
``holding_id`` only, and each takes all its parcels from the highest-priority source that contains it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, isnotnull, when

from landbase.config import BASELINE_COLUMNS
from landbase.functions.columns import to_column_map, named, quoted, make_struct
from landbase.functions.numbers import (
    round_to_eight_places,
    exact_sum,
    round_hectares,
    percent,
    round_half_even,
)
from landbase.functions.sphere import IS_VALID_POSITION
from landbase.functions.text import parse_tax_number
from landbase.operators.seats import (
    build_best_source_baseline,
    holding_baseline,
    summarize_by_place,
)
from landbase.operators.skew import lookup_join
from landbase.operators.surface import (
    PARCEL_TYPES,
    add_missing_parcel_columns,
    drop_null_holdings,
)


def is_from_source(source: str) -> str:
    """Return a SQL predicate that matches rows from the given source."""
    return f"source = {quoted(source)}"


def build_crosswalk(links: DataFrame) -> DataFrame:
    """Map each farm code to a holding using its latest confirmed link."""
    return (
        links.where("same_farm")
        .groupBy("farm_code")
        .agg(*named(holding_id="max_by(holding_id, link_id)"))
    )


def harmonize_source(
    plots: DataFrame, crosswalk: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate conformed plots and resolve their registry holding id, recording the method in ``id_basis``.

    The id comes from ``crosswalk`` ('link'), falling back to the digits of the user-entered tax
    number ('tax_ref'); otherwise it is null ('none'). Invalid coordinates are set to null.
    ``extra_columns`` lists additional columns to pass through.
    """
    linked_ids = crosswalk.where("farm_code IS NOT NULL").selectExpr(
        "farm_code", "holding_id AS linked_id"
    )
    deduplicated = plots.distinct().withColumns(
        to_column_map(typed_id=parse_tax_number("tax_ref"))
    )
    id_basis = "CASE WHEN linked_id IS NOT NULL THEN 'link' WHEN typed_id IS NULL THEN 'none' ELSE 'tax_ref' END"
    return lookup_join(deduplicated, linked_ids, ["farm_code"]).select(
        "parcel_id",
        "farm_code",
        *named(holding_id="coalesce(linked_id, typed_id)", id_basis=id_basis),
        "holding_name",
        "parish",
        "municipality",
        "area_ha",
        *named(
            uaa_ha="coalesce(uaa_ha, 0)",
            lon=f"if({IS_VALID_POSITION}, lon, NULL)",
            lat=f"if({IS_VALID_POSITION}, lat, NULL)",
        ),
        *extra_columns,
    )


def build_farm_register(plots: DataFrame, key: str) -> DataFrame:
    """Aggregate harmonised plots by non-null ``key`` into totals, a seat, and unlinked plot count and UAA."""
    keyed_plots = plots.where(isnotnull(key))
    overrides = to_column_map(
        holding_id=key,
        area_ha=round_hectares("area_ha"),
        uaa_ha=f"coalesce({round_hectares('uaa_ha')}, 0)",
    )
    baseline = holding_baseline(keyed_plots.withColumns(overrides)).select(
        *BASELINE_COLUMNS[:7], "seat_parish", "seat_parcel_id", "lat", "lon"
    )
    is_unlinked = "holding_id IS NULL"
    unlinked_totals = keyed_plots.groupBy(key).agg(
        *named(
            n_unlinked_plots=f"count_if({is_unlinked})",
            unlinked_uaa_ha=exact_sum("uaa_ha", is_unlinked),
        )
    )
    return baseline.withColumnRenamed("holding_id", key).join(unlinked_totals, key)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all parcels that have a holding, tagged with their ``source``, without resolving overlaps."""
    return reduce(
        DataFrame.unionByName, (_tag_with_source(*source) for source in sources.items())
    )


def integrate_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each holding's parcels from its highest-priority source, tagged with that ``source``."""
    return union_by_priority([_tag_with_source(*source) for source in sources.items()])


def union_by_priority(ranked_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, taking each holding's rows only from the first one that contains it."""
    filtered_dfs = [ranked_dfs[0]]
    for i, df in enumerate(ranked_dfs[1:], start=1):
        seen_ids = reduce(
            DataFrame.union,
            (prior_df.select("holding_id") for prior_df in ranked_dfs[:i]),
        )
        filtered_dfs.append(
            lookup_join(df, seen_ids.distinct(), ["holding_id"], "left_anti")
        )
    return reduce(DataFrame.unionByName, filtered_dfs)


def keep_best_source(holdings: DataFrame, priority: Sequence[str]) -> DataFrame:
    """Given one row per source and holding, keep the row from each holding's highest-priority source.

    Computing per-holding metrics for every source and then deduplicating is cheaper than computing
    them from ``integrate_sources``, which has to read the higher-priority sources twice.
    """
    source_rank = expr(
        f"array_position(array({', '.join(map(quoted, priority))}), source)"
    )
    row_number = F.row_number().over(
        Window.partitionBy("holding_id").orderBy(source_rank)
    )
    return holdings.withColumn("place", row_number).where("place = 1").drop("place")


def integrated_baseline(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the baseline of the integrated parcels, including each holding's ``source``."""
    return build_best_source_baseline(
        summarize_by_place(union_sources(sources), ["source", "parish"]), list(sources)
    )


def source_contribution(holdings: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Compute each source's holding count, UAA and share of both (rounded to 0.1%), including empty sources."""

    def build_metrics(condition: str) -> Column:
        return make_struct(
            n_holdings=f"count_if({condition})",
            uaa_ha=exact_sum("uaa_ha", where=condition),
        )

    source_metrics = [
        make_struct(source=quoted(name), own=build_metrics(is_from_source(name)))
        for name in sources
    ]
    totals = holdings.agg(
        *named(sources=array(*source_metrics), total=build_metrics("true"))
    )
    return totals.select(inline("sources"), "total").select(
        "source",
        "own.*",
        *named(
            holdings_pct=round_half_even(
                percent("own.n_holdings", "total.n_holdings"), 1
            ),
            uaa_pct=round_half_even(percent("own.uaa_ha", "total.uaa_ha"), 1),
        ),
    )


def compare_source_overlap(parcels: DataFrame, plots: DataFrame) -> DataFrame:
    """Compare registry parcels with harmonised plots for the holdings present in both."""
    common_columns = ("holding_id", "parish", "uaa_ha")
    combined = parcels.selectExpr(*common_columns, "false AS is_plot").union(
        plots.selectExpr(*common_columns, "true")
    )
    per_parish = (
        drop_null_holdings(combined)
        .groupBy("holding_id", "parish")
        .agg(
            *named(
                n_parcels="count_if(NOT is_plot)",
                registry_uaa_ha=exact_sum("uaa_ha", where="NOT is_plot"),
                n_plots="count_if(is_plot)",
                platform_uaa_ha=exact_sum("uaa_ha", where="is_plot"),
            )
        )
    )
    in_both = "n_parcels > 0 AND n_plots > 0"
    holdings = per_parish.groupBy("holding_id").agg(
        *named(
            n_parcels="sum(n_parcels)",
            registry_uaa_ha=exact_sum("registry_uaa_ha"),
            n_plots="sum(n_plots)",
            platform_uaa_ha=exact_sum("platform_uaa_ha"),
            n_shared_parishes=f"count(parish) FILTER (WHERE {in_both})",
        )
    )
    farm_code_counts = plots.groupBy("holding_id").agg(
        *named(n_farm_codes="count(DISTINCT farm_code)")
    )
    return (
        holdings.where(in_both)
        .join(farm_code_counts, "holding_id")
        .selectExpr(
            "holding_id",
            "n_parcels",
            "registry_uaa_ha",
            "n_plots",
            "platform_uaa_ha",
            f"{round_to_eight_places('platform_uaa_ha - registry_uaa_ha')} AS uaa_gap_ha",
            "n_farm_codes",
            "n_shared_parishes",
        )
    )


def build_holding_universe(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every distinct ``holding_id`` with a presence flag per source and its highest-priority source."""
    tagged_ids = (
        df.select("holding_id", *named(source=quoted(name)))
        for name, df in sources.items()
    )
    flags = {f"in_{name}": f"bool_or({is_from_source(name)})" for name in sources}
    holdings = (
        drop_null_holdings(reduce(DataFrame.union, tagged_ids))
        .groupBy("holding_id")
        .agg(*named(**flags))
    )
    best_source = coalesce(*(when(col(f"in_{name}"), name) for name in sources))
    n_sources = " + ".join(f"int(`{flag}`)" for flag in flags)
    return holdings.withColumns(
        to_column_map(n_sources=n_sources, best_source=best_source)
    )


def _tag_with_source(name: str, parcels: DataFrame) -> DataFrame:
    return drop_null_holdings(add_missing_parcel_columns(parcels)).select(
        *named(source=quoted(name)), *PARCEL_TYPES
    )
