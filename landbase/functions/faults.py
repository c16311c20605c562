"""Geometry validity checks."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from landbase.functions.columns import Expression
from landbase.functions.rings import Rings, to_list_array, expand_run_lengths

GEOMETRY_ERRORS = (
    "missing",
    "bad_vertex",
    "too_few_points",
    "open_ring",
    "self_crossing",
)

_EDGE_PAIRS_PER_BATCH = 1_000_000
# Relative error bound: a 2 x 2 determinant below this fraction of its terms may have the wrong sign in doubles.
_ORIENTATION_ERROR_BOUND = 4e-16


def find_geometry_errors(geom: Expression) -> Column:
    """Return the names of the geometry's validation errors, or an empty array if it is valid.

    ``missing`` (no vertices) and ``bad_vertex`` (a vertex without two finite coordinates) suppress the other
    errors, which are checked per ring: ``too_few_points`` (fewer than four vertices or three distinct ones),
    ``open_ring`` and ``self_crossing``. Edges that only touch do not count as crossing; winding order is ignored.
    """
    return arrow_udf(_find_geometry_errors_batch, "array<string>")(geom)


def compute_error_flags(rings: Rings) -> np.ndarray:
    """Return a boolean matrix with one row per geometry and one column per entry in ``GEOMETRY_ERRORS``."""
    missing = rings.is_missing()
    bad_vertex = rings.has_bad_vertex()
    has_valid_coords = ~missing & ~bad_vertex
    point = np.nan_to_num(rings.x) + 1j * np.nan_to_num(rings.y)

    differs_from_first = point != point[rings.start[rings.ring]]
    other_point = np.zeros(len(rings.size), complex)
    other_point[rings.ring[differs_from_first]] = point[differs_from_first]
    has_three_distinct = (
        rings.per_ring(differs_from_first & (point != other_point[rings.ring])) > 0
    )
    is_last = rings.following == rings.start[rings.ring]
    crossing_edges, _ = find_crossing_edges(
        rings, np.flatnonzero(has_valid_coords[rings.shape]), within=rings.ring
    )

    ring_errors = (
        (rings.size < 4) | ~has_three_distinct,
        rings.per_ring(is_last & differs_from_first),
        np.bincount(rings.ring[crossing_edges], minlength=len(rings.size)),
    )
    return np.column_stack(
        [
            missing,
            bad_vertex,
            *(has_valid_coords & (rings.per_shape(f) > 0) for f in ring_errors),
        ]
    )


def find_crossing_edges(
    rings: Rings, edges: np.ndarray, within: np.ndarray
) -> np.ndarray:
    """Return a 2 x N array of edge pairs that cross at a point interior to both.

    Edges are identified by the index of their first vertex. A sweep along the x axis compares only
    edges that have the same ``within`` key and overlapping x ranges.
    """
    x = rings.x
    y = rings.y
    following = rings.following
    # Complex numbers sort by their real part first, so they serve as a composite sort key.
    xmin_key = within[edges] + 1j * np.minimum(x, x[following])[edges]
    order = np.argsort(xmin_key, kind="stable")
    edges = edges[order]
    xmax_key = within[edges] + 1j * np.maximum(x, x[following])[edges]
    ranks = np.arange(len(edges))
    n_candidates = np.maximum(np.searchsorted(xmin_key[order], xmax_key) - ranks - 1, 0)
    ymin = np.minimum(y, y[following])
    ymax = np.maximum(y, y[following])

    crossings = []
    batch_ids = np.cumsum(n_candidates) // _EDGE_PAIRS_PER_BATCH
    for batch in np.split(ranks, np.flatnonzero(np.diff(batch_ids)) + 1):
        run_index, offset = expand_run_lengths(n_candidates[batch])
        pairs = edges[np.array([batch[run_index], batch[run_index] + 1 + offset])]
        pairs = pairs[:, (ymin[pairs] < ymax[pairs[::-1]]).all(axis=0)]
        pairs = pairs[:, _straddles(rings, *pairs)]
        crossings.append(pairs[:, _straddles(rings, *pairs[::-1])])
    return np.concatenate(crossings, axis=1)


def _straddles(rings: Rings, line: np.ndarray, edge: np.ndarray) -> np.ndarray:
    return (
        _orientation_sign(rings, line, edge)
        * _orientation_sign(rings, line, rings.following[edge])
        < 0
    )


def _orientation_sign(rings: Rings, edge: np.ndarray, vertex: np.ndarray) -> np.ndarray:
    """Return 1 if the vertex is left of the line through the edge, 0 if exactly on it and -1 if right of it."""
    triangle = np.array([edge, rings.following[edge], vertex])
    x, y = rings.x[triangle], rings.y[triangle]
    det_left = (x[1] - x[0]) * (y[2] - y[0])
    det_right = (y[1] - y[0]) * (x[2] - x[0])
    sign = np.sign(det_left - det_right)
    is_uncertain = np.abs(det_left - det_right) < _ORIENTATION_ERROR_BOUND * (
        np.abs(det_left) + np.abs(det_right)
    )
    for i in np.flatnonzero(is_uncertain & ((x[1] != x[2]) | (y[1] != y[2]))):
        (x0, x1, x2), (y0, y1, y2) = map(Fraction, x[:, i]), map(Fraction, y[:, i])
        exact_det = (x1 - x0) * (y2 - y0) - (y1 - y0) * (x2 - x0)
        sign[i] = (exact_det > 0) - (exact_det < 0)
    return sign


def _find_geometry_errors_batch(shapes: pa.Array) -> pa.Array:
    flags = compute_error_flags(Rings(shapes))
    return to_list_array(
        pa.array(GEOMETRY_ERRORS).take(np.nonzero(flags)[1]), flags.sum(axis=1)
    )
