"""Reprojection, centroid, area, bounding box and point-in-polygon functions for geometries.

A geometry is a nested array: polygon, ring, vertex, [x, y]. A polygon's first ring is its shell and
the rest are holes, regardless of winding order. Unclosed rings are treated as closed.

Operations on every vertex of a layer run as Arrow UDFs in the scan stage, so they do not shuffle
geometries. Spark interprets lambdas over nested arrays, which takes about six times as long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    exists,
    forall,
    get,
    size,
    transform,
    try_divide,
)

from landbase.functions.columns import Expression, as_column
from landbase.functions.projection import CoordinateSystem, get_projection
from landbase.functions.rings import Rings, to_list_array

SHAPE_TYPE = "array<array<array<array<double>>>>"

# An area this small relative to the terms of its sum is rounding error and is treated as zero.
_CANCELLATION_TOLERANCE = 1e-14


def reproject(geom: Expression, crs: CoordinateSystem) -> Column:
    """Reproject every vertex of a geometry to WGS84 [lon, lat]."""
    projection = get_projection(crs)
    if projection is None:
        return as_column(geom)

    def to_degrees(shapes: pa.Array) -> pa.Array:
        rings = Rings(shapes)
        with np.errstate(all="ignore"):
            rings.x, rings.y = projection.to_degrees(rings.x, rings.y)
        return rings.to_arrow()

    return arrow_udf(to_degrees, SHAPE_TYPE)(geom)


def centroid(geom: Expression, crs: CoordinateSystem) -> Column:
    """Return the planar centroid, computed after conversion to degrees, as a struct of ``lon`` and ``lat``.

    Falls back to the length-weighted centre of the edges if the area is zero, and to the first vertex
    if the length is zero too. Both fields are null if the geometry is empty or has an invalid vertex.
    """
    projection = get_projection(crs)

    def centroid_in_degrees(shapes: pa.Array) -> pa.Array:
        rings = Rings(shapes)
        with np.errstate(all="ignore"):
            if projection is not None:
                rings.x, rings.y = projection.to_degrees(rings.x, rings.y)
            centroids = _compute_centroids(rings)
        null_mask = (
            rings.is_missing() | rings.has_bad_vertex() | ~np.isfinite(centroids)
        )
        coordinates = [
            pa.array(axis, mask=null_mask) for axis in (centroids.real, centroids.imag)
        ]
        return pa.StructArray.from_arrays(coordinates, ["lon", "lat"])

    return arrow_udf(centroid_in_degrees, "struct<lon:double,lat:double>")(geom)


def planar_area(geom: Expression) -> Column:
    """Return the area of shells minus holes in squared coordinate units; null if empty or a vertex is invalid."""
    return arrow_udf(_planar_area_batch, "double")(geom)


def bounds(geom: Expression) -> Column:
    """Return the bounding box struct (``xmin``, ``ymin``, ``xmax``, ``ymax``); null if empty or a vertex is invalid."""
    return arrow_udf(
        _bounds, "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    )(geom)


def oriented_edges(geom: Expression) -> Column:
    """Return the edges as structs (``x0``, ``y0``, ``x1``, ``y1``), oriented with the interior on the left."""
    return arrow_udf(
        _oriented_edges_batch, "array<struct<x0:double,y0:double,x1:double,y1:double>>"
    )(geom)


def contains(geom: Expression, x: Expression, y: Expression) -> Column:
    """Test whether the point is inside any polygon's shell and outside all of that polygon's holes."""
    x, y = as_column(x), as_column(y)

    def crosses_ray(start: Column, end: Column) -> Column:
        x0 = get(start, 0)
        y0 = get(start, 1)
        x1 = get(end, 0)
        y1 = get(end, 1)
        return ((y0 > y) != (y1 > y)) & (
            x - x0 < try_divide((y - y0) * (x1 - x0), y1 - y0)
        )

    def in_ring(ring: Column) -> Column:
        crossings = F.filter(
            ring, lambda v, i: crosses_ray(v, ring[(i + 1) % size(ring)])
        )
        return array_size(crossings) % 2 == 1

    def in_polygon(rings: Column) -> Column:
        ring_checks = transform(rings, lambda ring, i: in_ring(ring) == (i == 0))
        return (array_size(rings) > 0) & forall(ring_checks, lambda passed: passed)

    return exists(geom, in_polygon)


def _compute_local_edges(rings: Rings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's origin (its ring's first vertex) and both endpoints relative to it, as complex numbers.

    Parcels are tiny relative to their coordinates, so raw shoelace products would suffer catastrophic cancellation.
    """
    points = rings.x + 1j * rings.y
    origin = points[rings.start[rings.ring]]
    return origin, points - origin, points[rings.following] - origin


def _signed_triangle_areas(
    rings: Rings, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each edge's shoelace term, signed so that shells sum to a positive area and holes to a negative one."""
    area = _shoelace_terms(start, end)
    return area * _winding_signs(rings, area)


def _shoelace_terms(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (start.real * end.imag - end.real * start.imag) / 2


def _winding_signs(rings: Rings, shoelace_terms: np.ndarray) -> np.ndarray:
    """Return a sign per edge: 1 if the interior is on its left, -1 if on its right, 0 if its ring has zero area."""
    return (np.sign(rings.per_ring(shoelace_terms)) * np.where(rings.is_shell, 1, -1))[
        rings.ring
    ]


def _compute_centroids(rings: Rings) -> np.ndarray:
    def sum_by_shape(values: np.ndarray) -> np.ndarray:
        return np.bincount(rings.shape, values, rings.n_shapes)

    def weighted_mean(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            sum_by_shape(points.real * weights)
            + 1j * sum_by_shape(points.imag * weights)
        ) / sum_by_shape(weights)

    origin, start, end = _compute_local_edges(rings)
    first_vertex = np.append(origin, np.nan)[
        np.searchsorted(rings.shape, np.arange(rings.n_shapes))
    ]
    offset = origin - first_vertex[rings.shape]
    area = _signed_triangle_areas(rings, start, end)
    length = np.abs(end - start)
    return first_vertex + np.select(
        [
            np.abs(sum_by_shape(area))
            > _CANCELLATION_TOLERANCE * sum_by_shape(np.abs(area)),
            sum_by_shape(length) > 0,
        ],
        [
            weighted_mean(offset + (start + end) / 3, area),
            weighted_mean(offset + (start + end) / 2, length),
        ],
    )


def _planar_area_batch(shapes: pa.Array) -> pa.Array:
    rings = Rings(shapes)
    with np.errstate(all="ignore"):
        _, start, end = _compute_local_edges(rings)
        area = rings.per_shape(
            rings.per_ring(_signed_triangle_areas(rings, start, end))
        )
    return pa.array(
        area, pa.float64(), mask=rings.is_missing() | rings.has_bad_vertex()
    )


def _bounds(shapes: pa.Array) -> pa.Array:
    rings = Rings(shapes)
    extrema = []
    for reducer in (np.fmin, np.fmax):
        for axis in (rings.x, rings.y):
            extrema.append(np.full(rings.n_shapes, np.nan))
            reducer.at(extrema[-1], rings.shape, axis)
    null_mask = pa.array(rings.is_missing() | rings.has_bad_vertex())
    return pa.StructArray.from_arrays(
        extrema, ["xmin", "ymin", "xmax", "ymax"], mask=null_mask
    )


def _oriented_edges_batch(shapes: pa.Array) -> pa.Array:
    rings = Rings(shapes)
    _, start, end = _compute_local_edges(rings)
    winding = _winding_signs(rings, _shoelace_terms(start, end))
    edges = np.flatnonzero((winding != 0) & (start != end))
    endpoints = np.array([edges, rings.following[edges]])
    endpoints = np.where(winding[edges] > 0, endpoints, endpoints[::-1])
    coordinates = [axis[vertex] for vertex in endpoints for axis in (rings.x, rings.y)]
    edge_structs = pa.StructArray.from_arrays(coordinates, ["x0", "y0", "x1", "y1"])
    return to_list_array(
        edge_structs, np.bincount(rings.shape[edges], minlength=rings.n_shapes)
    )
