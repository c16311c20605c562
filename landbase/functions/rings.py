"""Flatten Arrow batches of nested geometries into NumPy arrays for vectorised geometry functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Rings:
    """Flattened vertices and rings of an Arrow batch of geometries. Null rings and polygons are treated as empty.

    Per-vertex arrays: ``x``, ``y``, ``ring``, ``shape`` and ``following`` (the index of the next vertex,
    wrapping around at the end of the ring). Per-ring arrays: ``start``, ``size``, ``polygon``, ``ring_shape``
    and ``is_shell``. A vertex with fewer than two coordinates gets NaN for both.
    """

    def __init__(self, shapes: pa.Array):
        polygons = pc.list_flatten(shapes)
        rings = pc.list_flatten(polygons)
        vertices = pc.list_flatten(rings)
        self._levels = (rings, polygons, shapes)
        self.n_shapes = len(shapes)

        self.size = _list_lengths(rings)
        self.start = _starts(self.size)
        self.polygon, index_in_polygon = expand_run_lengths(_list_lengths(polygons))
        self.is_shell = index_in_polygon == 0
        self.ring_shape = expand_run_lengths(_list_lengths(shapes))[0][self.polygon]

        self.ring, index_in_ring = expand_run_lengths(self.size)
        self.shape = self.ring_shape[self.ring]
        self.following = (
            self.start[self.ring] + (index_in_ring + 1) % self.size[self.ring]
        )

        coords = pc.list_flatten(vertices).to_numpy(zero_copy_only=False)
        coord_counts = _list_lengths(vertices)
        x_index = np.where(coord_counts >= 2, _starts(coord_counts), len(coords))
        padded = np.append(coords, [np.nan, np.nan])
        self.x = padded[x_index]
        self.y = padded[x_index + 1]

    def per_ring(self, vertex_values: np.ndarray) -> np.ndarray:
        """Sum per-vertex values by ring."""
        return np.bincount(self.ring, vertex_values, len(self.size))

    def per_shape(self, ring_values: np.ndarray) -> np.ndarray:
        """Sum per-ring values by geometry."""
        return np.bincount(self.ring_shape, ring_values, self.n_shapes)

    def is_missing(self) -> np.ndarray:
        """Return a mask of the geometries that have no vertices."""
        return self.per_shape(self.size) == 0

    def has_bad_vertex(self) -> np.ndarray:
        """Return a mask of the geometries in which some vertex lacks two finite coordinates."""
        return (
            self.per_shape(self.per_ring(~(np.isfinite(self.x) & np.isfinite(self.y))))
            > 0
        )

    def to_arrow(self) -> pa.Array:
        """Rebuild the Arrow array with its original nesting and the current ``x`` and ``y`` values."""
        coords = pa.array(np.column_stack([self.x, self.y]).ravel())
        nested = to_list_array(coords, np.full(len(self.x), 2))
        for level in self._levels:
            nested = to_list_array(nested, _list_lengths(level), level.is_null())
        return nested


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_index = np.repeat(np.arange(len(lengths)), lengths)
    return run_index, np.arange(len(run_index)) - _starts(lengths)[run_index]


def to_list_array(
    values: pa.Array, lengths: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=is_null)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths
