"""Split geometries into horizontal bands so that point-in-polygon tests only check edges near the point's y.

Each band is itself a geometry, made of the vertices of the edges that overlap it. Any run of omitted edges lies
entirely above or below the band, as does the single edge that replaces it. For ``ymin <= y < ymax`` of its
bounding box, a band therefore contains exactly the same points as the full geometry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from landbase.functions.columns import Expression
from landbase.functions.rings import Rings, to_list_array, expand_run_lengths
from landbase.functions.shapes import SHAPE_TYPE

_BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
_VERTICES_PER_BAND = 32


def split_into_bands(geom: Expression) -> Column:
    """Return the bands from south to north as ``(box, geom)`` structs; empty if any vertex is invalid."""
    bbox_schema = ",".join(f"{field}:double" for field in _BBOX_FIELDS)
    return arrow_udf(
        _split_into_bands_batch,
        f"array<struct<box:struct<{bbox_schema}>,geom:{SHAPE_TYPE}>>",
    )(geom)


def _split_into_bands_batch(shapes: pa.Array) -> pa.Array:
    rings = Rings(shapes)
    valid_vertices = np.flatnonzero(~rings.has_bad_vertex()[rings.shape])
    boundaries = _compute_band_boundaries(rings, valid_vertices)
    band, vertex = _members(rings, valid_vertices, boundaries)
    ring = rings.ring[vertex]

    x, y = rings.x[vertex], rings.y[vertex]
    nested = to_list_array(
        pa.array(np.column_stack([x, y]).ravel()), np.full(len(x), 2)
    )
    offsets = np.arange(len(x))
    for is_start in (
        _find_group_starts(band, ring),
        _find_group_starts(band, rings.polygon[ring]),
        _find_group_starts(band),
    ):
        starts = np.flatnonzero(is_start[offsets])
        nested = to_list_array(nested, np.diff(starts, append=len(offsets)))
        offsets = offsets[starts]
    ymin = boundaries.imag[band[offsets]]
    ymax = boundaries.imag[band[offsets] + 1]
    bbox = [
        np.minimum.reduceat(x, offsets),
        ymin,
        np.maximum.reduceat(x, offsets),
        ymax,
    ]
    band_structs = pa.StructArray.from_arrays(
        [pa.StructArray.from_arrays(bbox, _BBOX_FIELDS), nested], ["box", "geom"]
    )
    return to_list_array(
        band_structs,
        np.bincount(rings.shape[vertex[offsets]], minlength=rings.n_shapes),
    )


def _compute_band_boundaries(rings: Rings, vertices: np.ndarray) -> np.ndarray:
    """Return the band boundaries as sorted ``shape + 1j * y`` keys.

    A band spans at least as many vertices as the average edge does, so even for a comb-shaped geometry the total
    size of the bands stays within a small multiple of the input size.
    """
    sorted_vertices = vertices[np.lexsort((rings.y[vertices], rings.shape[vertices]))]
    vertex_counts = np.bincount(rings.shape[vertices], minlength=rings.n_shapes)
    shape, rank = expand_run_lengths(vertex_counts)
    rank_by_vertex = np.zeros(len(rings.y), int)
    rank_by_vertex[sorted_vertices] = rank
    total_span = np.bincount(
        shape,
        np.abs(rank_by_vertex[rings.following[sorted_vertices]] - rank),
        rings.n_shapes,
    )
    step = np.maximum(total_span[shape] // vertex_counts[shape], _VERTICES_PER_BAND)
    boundary_vertices = sorted_vertices[
        (rank % step == 0) | (rank == vertex_counts[shape] - 1)
    ]
    return np.unique(rings.shape[boundary_vertices] + 1j * rings.y[boundary_vertices])


def _members(
    rings: Rings, vertices: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel band and vertex indices, sorted by band. Holes are only kept in bands that include their shell."""
    preceding = np.argsort(rings.following)
    adjacent_y = rings.y[
        np.array([preceding[vertices], vertices, rings.following[vertices]])
    ]
    start_band = (
        np.searchsorted(
            boundaries,
            rings.shape[vertices] + 1j * adjacent_y.min(axis=0),
            side="right",
        )
        - 1
    )
    end_band = np.searchsorted(
        boundaries, rings.shape[vertices] + 1j * adjacent_y.max(axis=0)
    )
    run_index, offset = expand_run_lengths(end_band - start_band)
    order = np.argsort(start_band[run_index] + offset, kind="stable")
    band = (start_band[run_index] + offset)[order]
    vertex = vertices[run_index[order]]

    is_polygon_start = _find_group_starts(band, rings.polygon[rings.ring[vertex]])
    has_shell = rings.is_shell[rings.ring[vertex[is_polygon_start]]][
        np.cumsum(is_polygon_start) - 1
    ]
    return band[has_shell], vertex[has_shell]


def _find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    return np.diff(keys, prepend=-1).any(axis=0)
