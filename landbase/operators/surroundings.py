"""Exact radius joins and aggregations. All inputs must have ``lon`` and ``lat`` columns."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named
from landbase.functions.sphere import arc_to_chord_m
from landbase.operators import cubes
from landbase.operators.cubes import (
    POSITION_COLUMNS,
    MAX_DISTANCE_TO_BOX,
    MIN_DISTANCE_TO_BOX,
)
from landbase.operators.skew import lookup_join, rows_per_task, salted_join
from landbase.workspace import materialize

_PARTS_PER_SIDE = 4


def join_within_radius(
    centres: DataFrame, points: DataFrame, radius_m: float, merge_tasks: bool = True
) -> DataFrame:
    """Join each centre to every point within ``radius_m``, keeping the centre's position and adding ``distance_m``.

    One side must be spatially sparse; if both may be dense, use ``aggregate_within_radius``. Both are read
    twice: pass materialized DataFrames. Each centre is shuffled eight times and each point once. Unless a cube
    is a hot key, all pairs for a ``point_cube`` are in one partition, so grouping by it needs no extra shuffle.
    ``merge_tasks`` is passed to ``salted_join``.
    """
    cube_side = cubes.cube_side_for_radius(radius_m)
    indexed_points = cubes.with_cube_key(
        cubes.with_site_coordinates(points), cube_side
    ).drop(*POSITION_COLUMNS)
    candidates = salted_join(
        cubes.explode_probe_cubes(centres, cube_side),
        indexed_points,
        "cube",
        merge_tasks=merge_tasks,
    )
    return cubes.filter_within_distance(
        candidates.withColumns(to_column_map(point_cube="cube")),
        f"{arc_to_chord_m(radius_m)}D",
    )


def aggregate_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    measures: Mapping[str, str],
    owner: str | None = None,
    every_point: bool = True,
) -> DataFrame:
    """Return partial aggregates of ``measures`` over the points within ``radius_m`` of each distinct centre.

    A centre in a sparse area gets one row. Dense areas are recursively subdivided into bounding boxes,
    and a point in range of an entire box is aggregated once for the box instead of once per centre in it;
    such a centre gets a row from each of its boxes. Measures can use ``is_new``, which is true in exactly
    one of a centre's partial aggregates that have points of a given ``owner``. With ``every_point=False``,
    the other partial aggregates exclude that owner's points.

    Both inputs are read several times: pass materialized DataFrames.
    """
    max_chord = f"{arc_to_chord_m(radius_m)}D"
    cube_side = cubes.cube_side_for_radius(radius_m)
    dense_threshold = math.isqrt(rows_per_task(centres)) // 4 + 1

    def aggregate_by(pairs: DataFrame, *keys: str) -> DataFrame:
        return pairs.groupBy(*keys).agg(*named(**measures))

    points = points.withColumns(to_column_map(is_new="true"))
    sparse, dense = cubes.split_sparse_and_dense(
        cubes.with_site_coordinates(centres.select(*POSITION_COLUMNS)),
        cube_side,
        dense_threshold,
    )
    partials = [
        aggregate_by(
            join_within_radius(sparse.select(*POSITION_COLUMNS), points, radius_m),
            *POSITION_COLUMNS,
        )
    ]
    probes = cubes.explode_probe_cubes(points, cube_side).drop(*POSITION_COLUMNS)
    while dense is not None:
        covering_points, probes = _split_by_box_coverage(
            probes, dense, cube_side, max_chord
        )
        cube_side /= _PARTS_PER_SIDE
        box_partials = lookup_join(
            cubes.with_cube_key(dense, cube_side),
            aggregate_by(covering_points, "cube"),
            ["cube"],
            "inner",
        )
        if owner:
            probes = _flag_counted_owners(probes, covering_points, owner)
            probes = materialize(probes if every_point else probes.where("is_new"))
        sparse, dense = cubes.split_sparse_and_dense(dense, cube_side, dense_threshold)
        sparse_pairs = cubes.filter_within_distance(
            salted_join(probes, sparse, "cube"), max_chord
        )
        partials += [
            box_partials.select(*POSITION_COLUMNS, *measures),
            aggregate_by(sparse_pairs, *POSITION_COLUMNS),
        ]
    return reduce(DataFrame.unionByName, partials)


def _split_by_box_coverage(
    points: DataFrame, dense_centres: DataFrame, cube_side: float, max_chord: str
) -> tuple[DataFrame, DataFrame]:
    """Re-key points to sub-cubes of their ``cube``, split by whether the box is fully or partly in range."""
    boxes = materialize(
        cubes.compute_part_boxes(dense_centres, cube_side, cube_side / _PARTS_PER_SIDE)
    )
    in_range = materialize(
        salted_join(points, boxes, "cube")
        .where(f"{MIN_DISTANCE_TO_BOX} <= {max_chord}")
        .withColumns(
            to_column_map(cube="part", covers=f"{MAX_DISTANCE_TO_BOX} <= {max_chord}")
        )
        .select(*points.columns, "covers")
    )
    return in_range.where("covers").drop("covers"), in_range.where("NOT covers").drop(
        "covers"
    )


def _flag_counted_owners(
    points: DataFrame, covering_points: DataFrame, owner: str
) -> DataFrame:
    """Set ``is_new`` to false where another point with the same owner is in range of the entire box."""
    counted_owners = covering_points.selectExpr(
        "cube", owner, "true AS is_counted"
    ).distinct()
    flagged = lookup_join(points, counted_owners, ["cube", owner])
    return flagged.withColumns(
        to_column_map(is_new="is_new AND is_counted IS NULL")
    ).drop("is_counted")
