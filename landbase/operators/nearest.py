"""Exact k-nearest-neighbour search for points on the sphere, at any distance."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, nth_value

from landbase.functions.columns import to_column_map, named
from landbase.functions.sphere import arc_to_chord_m
from landbase.operators import cubes
from landbase.operators.cubes import (
    POSITION_COLUMNS,
    MAX_DISTANCE_TO_BOX,
    MIN_DISTANCE_TO_BOX,
)
from landbase.operators.skew import lookup_join, rows_per_task
from landbase.workspace import materialize

_PARTS_PER_SIDE = 8
_BOX_WIDTH = "greatest(high_x - low_x, high_y - low_y, high_z - low_z)"


def find_nearest_sites(
    queries: DataFrame,
    query_id: str,
    sites: DataFrame,
    site_id: str,
    radii_m: Sequence[float],
    k: int = 1,
    tie_m: float = 0.001,
) -> DataFrame:
    """Join each query to its ``k`` nearest sites, plus any within ``tie_m`` of the k-th distance.

    Both inputs must have ``lon`` and ``lat`` and share no other column names. Adds ``distance_m``.
    Unresolved queries are retried with each radius in ``radii_m``; the last is the maximum search
    distance and the others only affect performance. Among sites with identical coordinates, only the
    ``k`` with the smallest ids are kept, so the caller must break ties by that id. ``queries`` is
    read several times and should be materialized.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*POSITION_COLUMNS).orderBy(site_id)
    )
    representative_sites = sites.withColumn("_place", row_number).where(
        f"_place <= {k}"
    )
    sites = materialize(
        cubes.with_site_coordinates(representative_sites).drop(
            "_place", *POSITION_COLUMNS
        )
    )
    distance_window = Window.partitionBy(query_id).orderBy("distance_m")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff = nth_value("distance_m", k).over(unbounded_window) + tie_m

    def find_nearest_within(radius_m: float) -> DataFrame:
        candidates = reduce(
            DataFrame.unionByName,
            _candidates(queries, query_id, sites, radius_m, k, tie_m),
        )
        return candidates.withColumn("_cutoff", cutoff).where(
            "_cutoff IS NULL OR distance_m <= _cutoff"
        )

    results = []
    for radius_m in radii_m[:-1]:
        results.append(
            materialize(find_nearest_within(radius_m).where(f"_cutoff <= {radius_m}"))
        )
        queries = materialize(queries.join(results[-1], query_id, "left_anti"))
        if queries.isEmpty():
            break
    else:
        results.append(find_nearest_within(radii_m[-1]))
    return reduce(DataFrame.unionByName, results).drop("_cutoff", "reach")


def _candidates(
    queries: DataFrame,
    query_id: str,
    sites: DataFrame,
    radius_m: float,
    k: int,
    tie_m: float,
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate query-site pairs that together include all nearest sites in the radius."""
    side = cubes.cube_side_for_radius(radius_m)
    dense_threshold = math.isqrt(rows_per_task(sites))
    probes = cubes.explode_probe_cubes(queries, side).withColumn(
        "reach", lit(arc_to_chord_m(radius_m))
    )
    sparse, dense = cubes.split_sparse_and_dense(sites, side, dense_threshold)
    yield cubes.filter_within_distance(
        lookup_join(probes, sparse, ["cube"], "inner"), "reach"
    )

    box_width = None if dense is None else side
    while box_width is not None:
        parent_side = side
        side = _choose_part_side(side, box_width)
        boxes = cubes.compute_part_boxes(dense, parent_side, side)
        candidate_parts = materialize(
            _select_candidate_parts(probes, query_id, boxes, k, tie_m)
        )
        is_leaf = (
            lit(True)
            if side < cubes.MIN_CUBE_SIDE_M
            else col("n_left") <= 8 * dense_threshold
        )
        leaf_probes = candidate_parts.where(is_leaf).select(*probes.columns)
        yield cubes.filter_within_distance(
            lookup_join(
                leaf_probes, cubes.with_cube_key(dense, side), ["cube"], "inner"
            ),
            "reach",
        )
        (box_width,) = candidate_parts.where(~is_leaf).agg(F.max("width")).first()
        probes = candidate_parts.where(~is_leaf).select(*probes.columns)


def _choose_part_side(side: float, box_width: float) -> float:
    """Choose a side length that splits a box into several parts. Halving keeps each part inside one cube."""
    halvings = math.ceil(
        math.log2(side * _PARTS_PER_SIDE / max(box_width, cubes.MIN_CUBE_SIDE_M))
    )
    return side / 2**halvings


def _select_candidate_parts(
    queries: DataFrame, query_id: str, boxes: DataFrame, k: int, tie_m: float
) -> DataFrame:
    """Assign each query to the parts of its ``cube`` that may contain its nearest sites, and tighten ``reach``.

    The far corner of the closest bounding boxes that together contain k sites is an upper bound on the
    k-th distance. Adds each box's ``width``, and ``n_left``, the site count across the query's remaining boxes.
    """
    query_window = Window.partitionBy(query_id)
    upper_bound = (
        F.min(expr(f"if(n_closer >= {k}, furthest, NULL)")).over(query_window) + tie_m
    )
    return (
        lookup_join(queries, boxes, ["cube"], "inner")
        .withColumns(
            to_column_map(
                cube="part", nearest=MIN_DISTANCE_TO_BOX, furthest=MAX_DISTANCE_TO_BOX
            )
        )
        .where("nearest <= reach")
        .withColumn("n_closer", F.sum("n_sites").over(query_window.orderBy("furthest")))
        .withColumn("reach", least("reach", upper_bound * cubes.TOLERANCE_FACTOR))
        .where("nearest <= reach")
        .select(
            *queries.columns,
            *named(width=_BOX_WIDTH, n_left=F.sum("n_sites").over(query_window)),
        )
    )
