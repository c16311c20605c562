"""Crop mix per holding and sensitivity analysis of doubtful land-cover eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    struct,
)

from landbase.functions.columns import (
    to_column_map,
    named,
    quoted,
    make_struct,
    inline_structs,
)
from landbase.functions.numbers import round_to_eight_places, exact_sum, multiply_area
from landbase.operators.seats import holding_baseline
from landbase.operators.skew import lookup_join
from landbase.operators.surface import drop_null_holdings, drop_null_parcel_keys
from landbase.workspace import materialize

CROP_GROUPS = ("temporary", "protected", "vineyard", "permanent", "pasture", "other")
CROP_AREA_COLUMNS = tuple(f"{group}_ha" for group in CROP_GROUPS)


def crop_group_areas() -> dict[str, str]:
    """Return the ``extra_areas`` predicates that ``roll_up_parcels`` uses to split parcel UAA by crop group."""
    group = f"if(crop_group IN ({', '.join(map(quoted, CROP_GROUPS))}), crop_group, 'other')"
    return {f"{name}_ha": f"is_uaa AND {group} = '{name}'" for name in CROP_GROUPS}


def holding_crop_mix(parcels: DataFrame) -> DataFrame:
    """Compute each holding's UAA by crop group and its largest group, breaking ties alphabetically."""
    sums = {name: exact_sum(name) for name in ("uaa_ha", *CROP_AREA_COLUMNS)}
    when_clauses = " ".join(
        f"WHEN {name}_ha THEN '{name}'" for name in sorted(CROP_GROUPS)
    )
    main_group = f"CASE greatest(0, {', '.join(CROP_AREA_COLUMNS)}) WHEN 0 THEN NULL {when_clauses} END"
    holdings = drop_null_holdings(parcels).groupBy("holding_id").agg(*named(**sums))
    return holdings.withColumns(to_column_map(main_group=main_group))


def compute_eligibility_sensitivity(
    parcels: DataFrame, subparcels: DataFrame, classes: DataFrame
) -> DataFrame:
    """For each doubtful label, find the holdings whose UAA or seat changes if its eligibility is flipped.

    All scenarios run in a single query plan, each restricted to the holdings with area under its label.
    """
    compared_columns = ("uaa_ha", "seat_parish", "seat_parcel_id")
    parcel_columns = ("holding_id", "parcel_id", "parish", "area_ha")
    parcels = drop_null_holdings(parcels).select(*parcel_columns, "uaa_ha", "n_records")
    parcels = materialize(
        parcels.join(_compute_uaa_deltas(subparcels, classes), "parcel_id", "left")
    )
    affected_holdings = parcels.select(
        "holding_id", explode(map_keys("shifts")).alias("cover_label")
    )

    uaa_delta = multiply_area(
        "coalesce(try_element_at(shifts, cover_label), 0)", "n_records"
    )
    versions = [
        make_struct(is_reversed="false", uaa_ha="uaa_ha"),
        make_struct(
            is_reversed="true", uaa_ha=round_to_eight_places(f"uaa_ha + {uaa_delta}")
        ),
    ]
    scenarios = lookup_join(
        parcels, affected_holdings.distinct(), ["holding_id"], "inner"
    )
    baselines = holding_baseline(
        scenarios.select("cover_label", *parcel_columns, inline_structs(versions)),
        by=["cover_label", "is_reversed"],
    )
    outcome = struct(*compared_columns)
    comparison = baselines.groupBy("cover_label", "holding_id").agg(
        *named(
            now=min_by(outcome, "is_reversed"), scenario=max_by(outcome, "is_reversed")
        )
    )
    comparison_exprs = (
        f"{version}.{name} AS {prefix}{name}"
        for name in compared_columns
        for version, prefix in (("now", ""), ("scenario", "scenario_"))
    )
    return comparison.where("now != scenario").selectExpr(
        "cover_label", "holding_id", *comparison_exprs
    )


def _compute_uaa_deltas(subparcels: DataFrame, classes: DataFrame) -> DataFrame:
    """Build a map per parcel from each doubtful label to the change in UAA if its eligibility is flipped."""
    doubtful_classes = classes.where("doubtful").select("cover_label", "eligible")
    delta_agg = named(gain=exact_sum("if(eligible, -sub_area_ha, sub_area_ha)"))
    affected = drop_null_parcel_keys(subparcels).join(
        doubtful_classes, col("land_cover") == col("cover_label")
    )
    delta_map = map_from_entries(collect_list(struct("cover_label", "gain"))).alias(
        "shifts"
    )
    return (
        affected.groupBy("parcel_id", "cover_label")
        .agg(*delta_agg)
        .groupBy("parcel_id")
        .agg(delta_map)
    )
