"""Decompose geometries into disjoint trapezoids, so intersection areas reduce to column arithmetic.

A trapezoid spans ``x0`` to ``x1``. Its bottom edge runs from ``low0`` to ``low1`` and its top edge from
``high0`` to ``high1``. The intersection area of two geometries is the sum over their trapezoid pairs,
so concave rings, holes and shared boundaries need no special clipping logic.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from landbase.functions.columns import Expression
from landbase.functions.faults import find_crossing_edges, compute_error_flags
from landbase.functions.rings import Rings, to_list_array, expand_run_lengths

_TRAPEZOID_FIELDS = ("x0", "x1", "low0", "low1", "high0", "high1")


def decompose_into_trapezoids(geom: Expression) -> Column:
    """Decompose the union of a geometry's polygons, each minus its holes; return null if the geometry is invalid."""
    fields = ",".join(f"{name}:double" for name in _TRAPEZOID_FIELDS)
    return arrow_udf(_decompose_batch, f"array<struct<{fields}>>")(geom)


def trapezoid_area(trapezoid: str) -> str:
    """Return SQL for the area of a trapezoid."""
    heights = (f"({trapezoid}.high{end} - {trapezoid}.low{end})" for end in (0, 1))
    return f"({trapezoid}.x1 - {trapezoid}.x0) * ({' + '.join(heights)}) * 0.5"


def trapezoid_bounds(trapezoid: str) -> str:
    """Return SQL for the bounding box of a trapezoid."""
    ymin = f"least({trapezoid}.low0, {trapezoid}.low1)"
    ymax = f"greatest({trapezoid}.high0, {trapezoid}.high1)"
    return f"struct({trapezoid}.x0 AS xmin, {ymin} AS ymin, {trapezoid}.x1 AS xmax, {ymax} AS ymax)"


def clip_trapezoid(trapezoid: str, other: str) -> str:
    """Return SQL that clips a trapezoid to the x range it shares with another."""
    fields = {
        "x0": f"greatest({trapezoid}.x0, {other}.x0)",
        "x1": f"least({trapezoid}.x1, {other}.x1)",
    }
    for edge, end in product(("low", "high"), (0, 1)):
        fraction = f"({fields[f'x{end}']} - {trapezoid}.x0) / ({trapezoid}.x1 - {trapezoid}.x0)"
        fields[f"{edge}{end}"] = (
            f"{trapezoid}.{edge}0 + ({trapezoid}.{edge}1 - {trapezoid}.{edge}0) * ({fraction})"
        )
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def lies_below(a: str, b: str) -> str:
    """Return SQL testing whether ``a`` lies entirely on or below ``b``'s bottom edge. Both must span the same x range."""
    return f"({a}.high0 <= {b}.low0 AND {a}.high1 <= {b}.low1)"


def intersection_area(a: str, b: str) -> str:
    """Return SQL for the intersection area of two trapezoids that span the same x range."""

    def mean_height_above(edge_a: str, edge_b: str) -> str:
        """Return SQL for the mean height of one edge above another, clamped to 0 wherever it is below."""
        start, end = (f"({a}.{edge_a}{i} - {b}.{edge_b}{i})" for i in (0, 1))
        max_diff = f"greatest({start}, {end})"
        min_diff = f"least({start}, {end})"
        return f"""
            CASE WHEN {max_diff} <= 0 THEN 0
                 WHEN {min_diff} >= 0 THEN ({start} + {end}) * 0.5
                 ELSE {max_diff} * {max_diff} / (2 * ({max_diff} - {min_diff})) END"""

    above_b_bottom = (
        f"{mean_height_above('high', 'low')} - {mean_height_above('low', 'low')}"
    )
    above_b_top = (
        f"{mean_height_above('high', 'high')} - {mean_height_above('low', 'high')}"
    )
    return f"({a}.x1 - {a}.x0) * (({above_b_bottom}) - ({above_b_top}))"


def _decompose_batch(shapes: pa.Array) -> pa.Array:
    """Split each geometry into vertical strips in which no edges end or cross, then pair bottom and top edges."""
    rings = Rings(shapes)
    is_invalid = compute_error_flags(rings).any(axis=1)
    edges = np.flatnonzero(~is_invalid[rings.shape])
    boundaries = _compute_strip_boundaries(rings, edges)

    x_ranges = np.sort([rings.x[edges], rings.x[rings.following[edges]]], axis=0)
    first, last = np.searchsorted(boundaries, rings.shape[edges] + 1j * x_ranges)
    edge_index, strip_offset = expand_run_lengths(last - first)
    edge = edges[edge_index]
    strip = first[edge_index] + strip_offset
    y_sort_key = _interpolate_y(rings, edge, boundaries.imag[strip]) + _interpolate_y(
        rings, edge, boundaries.imag[strip + 1]
    )
    order = np.lexsort((y_sort_key, strip))
    edge, strip = edge[order], strip[order]

    direction = _compute_crossing_directions(rings, rings.ring[edge])
    bottom, top, first, last = _merge_adjacent_strips(
        edge[direction > 0], edge[direction < 0], strip[direction > 0]
    )
    x0 = boundaries.imag[first]
    x1 = boundaries.imag[last + 1]
    corner_ys = [
        _interpolate_y(rings, side, x) for side in (bottom, top) for x in (x0, x1)
    ]
    trapezoids = pa.StructArray.from_arrays([x0, x1, *corner_ys], _TRAPEZOID_FIELDS)
    return to_list_array(
        trapezoids,
        np.bincount(rings.shape[bottom], minlength=len(is_invalid)),
        pa.array(is_invalid),
    )


def _compute_strip_boundaries(rings: Rings, edges: np.ndarray) -> np.ndarray:
    """Return sorted ``shape + 1j * x`` keys for every vertex and every crossing between a geometry's rings."""
    has_multiple_rings = rings.per_shape(rings.size > 0) > 1
    a, b = find_crossing_edges(
        rings, edges[has_multiple_rings[rings.shape[edges]]], within=rings.shape
    )
    x, y = rings.x, rings.y
    (dxa, dxb), (dya, dyb) = (
        [v[rings.following[e]] - v[e] for e in (a, b)] for v in (x, y)
    )
    with np.errstate(all="ignore"):
        fraction = ((x[b] - x[a]) * dyb - (y[b] - y[a]) * dxb) / (dxa * dyb - dya * dxb)
    crossings = x[a] + dxa * np.clip(np.nan_to_num(fraction), 0, 1)
    return np.unique(
        rings.shape[np.append(edges, a)] + 1j * np.append(x[edges], crossings)
    )


def _interpolate_y(rings: Rings, edge: np.ndarray, x: np.ndarray) -> np.ndarray:
    end = rings.following[edge]
    fraction = (x - rings.x[edge]) / (rings.x[end] - rings.x[edge])
    return rings.y[edge] + fraction * (rings.y[end] - rings.y[edge])


def _compute_crossing_directions(rings: Rings, ring_ids: np.ndarray) -> np.ndarray:
    """Classify ring crossings, ordered bottom to top per strip: 1 enters the geometry, -1 exits it, 0 does neither."""
    ring_order = np.argsort(ring_ids, kind="stable")
    ring_direction = np.empty(len(ring_ids), int)
    ring_direction[ring_order] = 1 - 2 * (np.arange(len(ring_ids)) % 2)

    polygon_order = np.argsort(rings.polygon[ring_ids], kind="stable")
    winding_number = np.cumsum(
        np.where(rings.is_shell[ring_ids], ring_direction, -ring_direction)[
            polygon_order
        ]
    )
    polygon_direction = np.empty(len(ring_ids), int)
    polygon_direction[polygon_order] = np.diff(
        (winding_number == 1).astype(int), prepend=0
    )
    return np.diff((np.cumsum(polygon_direction) > 0).astype(int), prepend=0)


def _merge_adjacent_strips(
    bottom: np.ndarray, top: np.ndarray, strip: np.ndarray
) -> tuple:
    """Merge consecutive strips between the same two edges; return each run's bottom, top, first and last strip."""
    order = np.lexsort((strip, top, bottom))
    bottom = bottom[order]
    top = top[order]
    strip = strip[order]
    is_run_start = np.ones(len(strip), bool)
    is_run_start[1:] = (
        (np.diff(bottom) != 0) | (np.diff(top) != 0) | (np.diff(strip) != 1)
    )
    return (
        bottom[is_run_start],
        top[is_run_start],
        strip[is_run_start],
        strip[np.roll(is_run_start, -1)],
    )
