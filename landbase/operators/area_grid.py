"""Apportion each parcel's farmed area to the grid cells that its geometry covers.

Geometries are decomposed into trapezoids during the scan. A cell is also a trapezoid, so clipping is column
arithmetic. Geometries are never shuffled: the first aggregation leaves one small row per record and cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import SQUARE_METRES_PER_HECTARE
from landbase.functions.trapezoids import (
    clip_trapezoid,
    intersection_area,
    trapezoid_bounds,
    decompose_into_trapezoids,
)
from landbase.operators.overlay import SLIVER_M2
from landbase.operators.skew import lookup_join, repartition_across_cores
from landbase.operators.surface import drop_null_holdings, drop_null_parcel_keys
from landbase.workspace import materialize, materialize_with_metrics

# Trapezoids spanning more cells than this (e.g. due to an outlier vertex) are split by grid column and repartitioned.
_MAX_CELLS_CLIPPED_IN_PLACE = 4096


def build_farmed_area_grid(
    parcels: DataFrame, records: DataFrame, cell_m: float = 250.0
) -> DataFrame:
    """Return parcel and holding counts, apportioned UAA and geometry area in hectares for each grid cell.

    The UAA of each parcel with a holding is fully apportioned to its pieces by area. Parcels with no pieces
    are aggregated into one row with a null cell, so the grid total equals the UAA of all holdings.
    """
    held_parcels = drop_null_holdings(parcels).select(
        "parcel_id", "holding_id", "uaa_ha"
    )
    parcel_cells = lookup_join(
        held_parcels, clip_parcels_to_grid(records, cell_m), ["parcel_id"]
    )
    return parcel_cells.groupBy("cell_x", "cell_y").agg(
        *named(
            n_parcels="count(*)",
            n_holdings="count(DISTINCT holding_id)",
            uaa_ha="sum(uaa_ha * coalesce(share, 1))",
            drawn_ha=f"sum(piece_m2) / {SQUARE_METRES_PER_HECTARE}",
        )
    )


def clip_parcels_to_grid(records: DataFrame, cell_m: float) -> DataFrame:
    """Return ``piece_m2`` and its ``share`` of the parcel total per parcel key and cell, excluding slivers.

    Each parcel uses the geometry of its first record (by ``objectid``) that has a valid one.
    """
    if not cell_m > 0:
        raise ValueError("Cells need a positive size")
    decomposed = drop_null_parcel_keys(records).select(
        "objectid", "parcel_id", *named(pieces=decompose_into_trapezoids("geom"))
    )
    # A valid zero-area geometry has no trapezoids, but needs a row so it can still be chosen as the first record.
    explode_pieces = "explode(if(array_size(pieces) = 0, array(NULL), pieces)) AS piece"
    clipped, metrics = materialize_with_metrics(
        _sum_area_per_cell(
            _split_small_trapezoids(
                decomposed.selectExpr("objectid", "parcel_id", explode_pieces), cell_m
            ),
            cell_m,
        ),
        n_sprawling="count(sprawling)",
    )
    if metrics["n_sprawling"]:
        oversized = clipped.where("sprawling IS NOT NULL").selectExpr(
            "objectid", "parcel_id", "sprawling AS piece"
        )
        strips = repartition_across_cores(
            _split_by_grid_column(oversized, cell_m)
        ).withColumn("sprawling", lit(None))
        grouped = clipped.unionByName(_sum_area_per_cell(strips, cell_m)).groupBy(
            "objectid", "parcel_id", "cell_x", "cell_y"
        )
        clipped = materialize(grouped.agg(*named(piece_m2="sum(piece_m2)")))

    is_not_sliver = f"piece_m2 > {SLIVER_M2}"
    record_areas = clipped.groupBy("objectid", "parcel_id").agg(
        *named(whole_m2=f"sum(piece_m2) FILTER (WHERE {is_not_sliver})")
    )
    first_records = record_areas.groupBy("parcel_id").agg(
        *named(objectid="min(objectid)", whole_m2="min_by(whole_m2, objectid)")
    )
    pieces = lookup_join(
        clipped.where(is_not_sliver), first_records, ["objectid", "parcel_id"], "inner"
    )
    return pieces.select(
        "parcel_id", "cell_x", "cell_y", "piece_m2", *named(share="piece_m2 / whole_m2")
    )


def _split_small_trapezoids(pieces: DataFrame, cell_m: float) -> DataFrame:
    """Split trapezoids by grid column. Oversized ones are passed through unsplit in the ``sprawling`` column."""
    bbox = trapezoid_bounds("piece")
    n_cells = " * ".join(
        f"(({bbox}.{axis}max - {bbox}.{axis}min) / {cell_m}D + 1)" for axis in "xy"
    )
    is_oversized = f"{n_cells} > {_MAX_CELLS_CLIPPED_IN_PLACE}"
    piece_cols = to_column_map(
        sprawling=f"if({is_oversized}, piece, NULL)",
        piece=f"if({is_oversized}, NULL, piece)",
    )
    return _split_by_grid_column(pieces.withColumns(piece_cols), cell_m)


def _split_by_grid_column(pieces: DataFrame, cell_m: float) -> DataFrame:
    exploded = pieces.withColumns(
        to_column_map(cell_x=_explode_cell_range("piece.x0", "piece.x1", cell_m))
    )
    x_range = f"struct(cell_x * {cell_m}D AS x0, (cell_x + 1) * {cell_m}D AS x1)"
    return exploded.withColumns(
        to_column_map(
            piece=f"if(piece IS NULL, NULL, {clip_trapezoid('piece', x_range)})"
        )
    )


def _sum_area_per_cell(strips: DataFrame, cell_m: float) -> DataFrame:
    bbox = trapezoid_bounds("piece")
    exploded = strips.withColumns(
        to_column_map(
            cell_y=_explode_cell_range(f"{bbox}.ymin", f"{bbox}.ymax", cell_m)
        )
    )
    y_min = f"cell_y * {cell_m}D"
    y_max = f"(cell_y + 1) * {cell_m}D"
    cell = (
        f"struct({y_min} AS low0, {y_min} AS low1, {y_max} AS high0, {y_max} AS high1)"
    )
    grouped = exploded.groupBy("objectid", "parcel_id", "cell_x", "cell_y", "sprawling")
    return grouped.agg(*named(piece_m2=f"sum({intersection_area('piece', cell)})"))


def _explode_cell_range(low: str, high: str, cell_m: float) -> str:
    return (
        f"explode_outer(sequence(floor({low} / {cell_m}D), floor({high} / {cell_m}D)))"
    )
