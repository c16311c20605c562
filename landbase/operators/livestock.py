"""Declared livestock totals and stocking density."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import exact_sum, finite_or_null, ratio
from landbase.operators.skew import lookup_join
from landbase.operators.surface import drop_null_holdings
from landbase.workspace import materialize


def compute_yearly_herds(declarations: DataFrame) -> DataFrame:
    """Sum livestock units per holding and year, using the latest declaration for each species."""
    units = f"greatest({finite_or_null('livestock_units')}, 0)"
    latest_units = named(units=f"max_by({units}, struct(declared_at, declaration_id))")
    per_species = (
        drop_null_holdings(declarations)
        .groupBy("holding_id", "ref_year", "species")
        .agg(*latest_units)
    )
    return per_species.groupBy("holding_id", "ref_year").agg(
        *named(livestock_units="sum(units)")
    )


def livestock_density(herds: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute livestock units per hectare by year and seat parish, using the UAA of all holdings seated there."""
    location_keys = ["seat_municipality", "seat_parish"]
    seats = materialize(baseline.select("holding_id", *location_keys, "uaa_ha"))
    livestock_totals = (
        herds.join(seats, "holding_id", "left")
        .groupBy("ref_year", *location_keys)
        .agg(*named(n_keepers="count(*)", livestock_units="sum(livestock_units)"))
    )
    uaa_totals = (
        seats.where("seat_parish IS NOT NULL")
        .groupBy(*location_keys)
        .agg(*named(uaa_ha=exact_sum("uaa_ha")))
    )
    density = f"if(uaa_ha > 0, {ratio('livestock_units', 'uaa_ha')}, NULL)"
    return lookup_join(livestock_totals, uaa_totals, location_keys).withColumns(
        to_column_map(units_per_ha=density)
    )
