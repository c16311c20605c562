"""Holding-level totals and seat selection.

A holding's *dominant parish* is its top parish by UAA descending, then declared area descending,
then name. Its *seat parcel* is ranked the same way within that parish, so it need not be the
holding's largest. Parcels with a null parish count towards the totals but are never the seat.

``holding_baseline`` computes everything in two aggregations. The other operators expose the
individual steps, to explain how a seat was chosen. Top rows are selected with aggregates, which
benefit from map-side partial aggregation, so a skewed holding with a third of all parcels costs
no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from landbase.config import BASELINE_COLUMNS
from landbase.functions.columns import to_column_map, named, quoted
from landbase.functions.numbers import (
    to_area_parts,
    sum_counts,
    exact_sum,
    non_uaa_area,
    sum_area_parts,
    area_parts_to_double,
    uaa_share,
)
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import lookup_join
from landbase.operators.surface import add_missing_parcel_columns, drop_null_holdings

# Ascending sort keys equivalent to UAA descending, then declared area descending with nulls last.
# The areas are summed exactly, so equal sums give equal doubles regardless of partitioning.
_SIZE_DESC_SORT_KEYS = (
    "-double(uaa_ha)",
    "coalesce(-double(area_ha), double('infinity'))",
)

_AREA_SUMS = {name: exact_sum(name) for name in ("uaa_ha", "area_ha")}
_SUBTOTALS = {
    f"{name}_parts": sum_area_parts(to_area_parts(name)) for name in _AREA_SUMS
}
_COUNTS = {
    "n_parcels": "count(*)",
    # Based on eligible sub-parcels regardless of area; falls back to UAA for sources without sub-parcels.
    "n_uaa_parcels": "count_if(coalesce(n_uaa_subparcels > 0, uaa_ha > 0))",
    "n_subparcels": sum_counts("n_subparcels"),
    "n_uaa_subparcels": sum_counts("n_uaa_subparcels"),
}
_TOTALS = {
    "first_named": "min(struct(parcel_id, holding_name)) FILTER (WHERE holding_name IS NOT NULL)",
    **_AREA_SUMS,
    **_COUNTS,
}
_SEAT_PARISH_FIELDS = (
    "parish AS seat_parish, double(uaa_ha) AS seat_parish_uaa_ha,"
    " double(area_ha) AS seat_parish_area_ha, n_parcels AS seat_parish_n_parcels"
)
_SEAT_PARCEL_FIELDS = "parcel_id AS seat_parcel_id, double(uaa_ha) AS seat_parcel_uaa_ha, municipality AS seat_municipality"


def holding_baseline(
    parcels: DataFrame, borrow: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per holding with the baseline columns, ``seat_municipality`` and ``n_parishes``.

    With ``borrow``, a null label, declared area or position on the seat parcel is filled from the
    next-ranked parcel in the dominant parish that has one. ``by`` lists additional grouping columns.
    """
    parish_summaries = _unpack_top_candidates(
        summarize_by_place(parcels, [*by, "parish"], borrow)
    )
    return _select_baseline_columns(
        parish_summaries.groupBy("holding_id", *by).agg(*named(**_holding_aggs())), by
    )


def summarize_by_place(
    parcels: DataFrame, by: Sequence[str], borrow: bool = True
) -> DataFrame:
    """Aggregate totals and seat candidates by holding and the ``by`` columns."""
    holding_parcels = drop_null_holdings(add_missing_parcel_columns(parcels))
    return holding_parcels.groupBy("holding_id", *by).agg(
        *named(**_TOTALS, **_SUBTOTALS, **_seat_candidate_aggs(borrow))
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of ``summarize_by_place`` to fewer keys without rescanning the parcels."""
    candidate_aggs = {name: f"min({name})" for name in _seat_candidate_aggs()}
    subtotal_aggs = {name: sum_area_parts(name) for name in _SUBTOTALS}
    return summaries.groupBy("holding_id", *by).agg(
        *named(**_merged_total_aggs(), **subtotal_aggs, **candidate_aggs)
    )


def build_best_source_baseline(
    parish_summaries: DataFrame, source_priority: Sequence[str]
) -> DataFrame:
    """Return each holding's baseline row from the highest-priority source that contains it.

    Expects summaries by ``source`` and parish. All sources are totalled in a single aggregation,
    so selecting one needs no extra shuffle.
    """
    aggs_by_source = {
        name: _holding_aggs(f"source = {name}") | {"source": name}
        for name in map(quoted, source_priority)
    }

    def best_source_expr(column: str) -> str:
        cases = (
            f"WHEN bool_or(source = {name}) THEN {aggs[column]}"
            for name, aggs in aggs_by_source.items()
        )
        return f"CASE {' '.join(cases)} END"

    best_aggs = {
        column: best_source_expr(column) for column in ("source", *_holding_aggs())
    }
    return _select_baseline_columns(
        _unpack_top_candidates(parish_summaries)
        .groupBy("holding_id")
        .agg(*named(**best_aggs)),
        ["source"],
    )


def compute_holding_totals(parcels: DataFrame) -> DataFrame:
    """Return each holding's name, areas, UAA share and counts (the first ten baseline columns)."""
    holdings = drop_null_holdings(parcels).groupBy("holding_id").agg(*named(**_TOTALS))
    return holdings.select("*", *_derived_total_columns()).select(
        *BASELINE_COLUMNS[:10]
    )


def roll_up_holding_parishes(parcels: DataFrame) -> DataFrame:
    """Aggregate UAA, declared area and parcel count by holding and exact parish name."""
    with_parish = drop_null_holdings(parcels).where("parish IS NOT NULL")
    return with_parish.groupBy("holding_id", "parish").agg(
        *named(**_AREA_SUMS, n_parcels="count(*)")
    )


def rank_within_holding(df: DataFrame, tiebreaker: str, rank_col: str) -> DataFrame:
    """Rank each holding's rows from 1 by descending UAA and declared area, then by ``tiebreaker``."""
    sort_keys = [*map(expr, _SIZE_DESC_SORT_KEYS), tiebreaker]
    ranked = OrderedGroups.of(df, ["holding_id"], sort_keys).numbered(rank_col).rows()
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def select_dominant_parish(holding_parishes: DataFrame) -> DataFrame:
    """Return each holding's dominant parish and its totals in that parish."""
    dominant_agg = named(best=dominant_parish_value(f"struct({_SEAT_PARISH_FIELDS})"))
    return (
        holding_parishes.groupBy("holding_id")
        .agg(*dominant_agg)
        .select("holding_id", "best.*")
    )


def dominant_parish_value(value: str, among: str = "true") -> str:
    """Build an aggregate over a holding's parish rows that returns ``value`` for the dominant parish, if any."""
    return (
        f"({_top_ranked_agg(value, 'parish', f'parish IS NOT NULL AND {among}')}).value"
    )


def attach_seat_parish(parcels: DataFrame, dominant_parishes: DataFrame) -> DataFrame:
    """Add the holding's dominant parish to each parcel as ``seat_parish``."""
    return lookup_join(
        parcels, dominant_parishes.select("holding_id", "seat_parish"), ["holding_id"]
    )


def seat_candidates(tagged_parcels: DataFrame) -> DataFrame:
    """Keep the parcels located in their holding's ``seat_parish``."""
    return tagged_parcels.where("parish = seat_parish").drop("seat_parish")


def select_seat_parcel(candidates: DataFrame, borrow: bool = True) -> DataFrame:
    """Select each holding's seat parcel from its candidates, with municipality, label, areas and position."""
    seats = _unpack_top_candidates(
        candidates.groupBy("holding_id").agg(*named(**_seat_candidate_aggs(borrow)))
    )
    return seats.select(
        "holding_id",
        "parcel.*",
        "seat_parcel_label",
        "seat_parcel_area_ha",
        "position.*",
    )


def _seat_candidate_aggs(borrow: bool = True) -> dict[str, str]:
    """Build aggregates over parcels that return each seat attribute with its parcel's sort keys."""

    def agg_with_fallback(value: str, required_col: str) -> str:
        return _top_ranked_agg(
            value,
            "parcel_id",
            among=f"{required_col} IS NOT NULL" if borrow else "true",
        )

    return {
        "parcel": _top_ranked_agg(f"struct({_SEAT_PARCEL_FIELDS})", "parcel_id"),
        "seat_parcel_label": agg_with_fallback(
            "parcel_label", required_col="parcel_label"
        ),
        "seat_parcel_area_ha": agg_with_fallback(
            "double(area_ha)", required_col="area_ha"
        ),
        "position": agg_with_fallback("struct(lat, lon)", required_col="lon"),
    }


def _top_ranked_agg(value: str, tiebreaker: str, among: str = "true") -> str:
    """Build an aggregate that returns the sort keys and ``value`` of the top-ranked row matching ``among``."""
    sort_keys = ", ".join([*_SIZE_DESC_SORT_KEYS, tiebreaker])
    return f"min(struct({sort_keys}, {value} AS value)) FILTER (WHERE {among})"


def _unpack_top_candidates(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        to_column_map(**{name: f"{name}.value" for name in _seat_candidate_aggs()})
    )


def _merged_total_aggs(among: str = "true") -> dict[str, str]:
    return {
        "first_named": f"min(first_named) FILTER (WHERE {among})",
        **{
            name: area_parts_to_double(sum_area_parts(f"{name}_parts", among))
            for name in _AREA_SUMS
        },
        **{name: sum_counts(name, among) for name in _COUNTS},
    }


def _holding_aggs(among: str = "true") -> dict[str, str]:
    """Build the aggregates that roll up parish rows to the holding level."""
    # Position is a separate aggregate so that jobs that do not use it can prune the geometry column.
    return {
        **_merged_total_aggs(among),
        "n_parishes": f"count(parish) FILTER (WHERE {among})",
        "seat": dominant_parish_value(
            f"struct({_SEAT_PARISH_FIELDS}, parcel.*)", among
        ),
        "details": dominant_parish_value(
            "struct(seat_parcel_label, seat_parcel_area_ha)", among
        ),
        "position": dominant_parish_value("position", among),
    }


def _select_baseline_columns(holdings: DataFrame, by: Sequence[str]) -> DataFrame:
    flattened = holdings.select(
        "*", "seat.*", "details.*", "position.*", *_derived_total_columns()
    )
    return flattened.select(*by, *BASELINE_COLUMNS, "seat_municipality", "n_parishes")


def _derived_total_columns() -> list[Column]:
    return named(
        holding_name="first_named.holding_name",
        non_uaa_ha=non_uaa_area("area_ha", "uaa_ha"),
        uaa_pct=uaa_share("area_ha", "uaa_ha"),
    )
